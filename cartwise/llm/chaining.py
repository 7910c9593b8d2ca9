"""Collinear chaining of seed matches between two documents, and alignment along a chain."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# When extending a chain, skip up to _SKIP_WORDS mismatched words if the next AGREEING_WORDS words match.
_SKIP_WORDS = 4
AGREEING_WORDS = 3
_SKIPS = sorted(
    ((i, j) for i in range(_SKIP_WORDS + 1) for j in range(_SKIP_WORDS + 1) if i or j),
    key=lambda skip: (max(skip), abs(skip[0] - skip[1])),
)


class SeedRun(NamedTuple):
    """Consecutive seed matches on one diagonal, i.e. at a constant offset between document and source."""

    start: int
    source_start: int
    length: int

    def as_alignment(self) -> "Alignment":
        """Convert a run of contiguous seeds to an alignment with zero edits."""
        start, source_start, length = self
        return Alignment(start, start + length, source_start, source_start + length, 0)


class Alignment(NamedTuple):
    """Half-open word ranges in a document and its source, with the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        """Sequence identity: the fraction of the longer range that needs no edits."""
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class PrefixMaximum:
    """A Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, initial_value: tuple):
        self._tree = [initial_value] * (size + 1)

    def raise_to(self, slot: int, value: tuple) -> None:
        """Update the zero-based ``slot`` to the maximum of its current value and ``value``."""
        slot, tree = slot + 1, self._tree
        while slot < len(tree) and tree[slot] < value:
            tree[slot] = value
            slot += slot & -slot

    def among_first(self, count: int) -> tuple:
        """Return the maximum value in the first ``count`` slots."""
        best = self._tree[0]
        while count:
            if best < self._tree[count]:
                best = self._tree[count]
            count &= count - 1
        return best


def merge_matches_into_runs(
    matches: list[tuple[int, int]], seed_words: int, max_step: int
) -> list[SeedRun]:
    """Merge sorted (position, source position) matches on the same diagonal, at most ``max_step`` apart."""
    runs, last_run_by_diagonal = [], {}
    for pos, source_pos in matches:
        run = last_run_by_diagonal.get(pos - source_pos)
        if run is not None and pos - run[2] <= max_step:
            run[2] = pos
        else:
            run = last_run_by_diagonal[pos - source_pos] = [pos, source_pos, pos]
            runs.append(run)
    return [
        SeedRun(start, source_start, last_pos + seed_words - start)
        for start, source_start, last_pos in runs
    ]


def score_chains(runs: list[SeedRun], gap_cost: float) -> list[tuple[float, int]]:
    """Return the best score of a chain ending at each run, with its predecessor's index (-1 if none).

    ``runs`` must be sorted by start. A chain's score is the total length of its runs minus ``gap_cost``
    per gap word in either document. The gap penalty separates into one term per run, so a single sweep
    finds the best predecessor with a prefix maximum query over the source ends of earlier runs.
    """
    max_source_start = max((source_start for _, source_start, _ in runs), default=0)
    pending = [
        (start + length, index, source_start + length)
        for index, (start, source_start, length) in enumerate(runs)
        if source_start + length <= max_source_start
    ]
    pending.sort(reverse=True)
    source_ends = sorted({source_end for _, _, source_end in pending})
    prefix_max = PrefixMaximum(len(source_ends), (float("-inf"), -1))
    scores = []
    for start, source_start, length in runs:
        while pending and pending[-1][0] <= start:
            end, index, source_end = pending.pop()
            value = scores[index][0] + gap_cost * (end + source_end)
            prefix_max.raise_to(bisect_left(source_ends, source_end), (value, index))
        value, index = prefix_max.among_first(bisect_right(source_ends, source_start))
        gain = value - gap_cost * (start + source_start)
        scores.append((length + gain, index) if gain > 0 else (length, -1))
    return scores


def chains(runs: list[SeedRun], gap_cost: float) -> Iterator[list[SeedRun]]:
    """Partition the runs into collinear chains, yielding the highest-scoring chain first."""
    if len(runs) == 1:
        yield list(runs)
        return
    if len({run.source_start for run in runs}) == 1:
        yield from ([run] for run in sorted(runs, key=lambda run: -run.length))
        return
    scores = score_chains(runs, gap_cost)
    visited = {-1}
    for index in sorted(range(len(runs)), key=lambda index: -scores[index][0]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(runs[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def span(chain: list[SeedRun]) -> int:
    """Return the number of document words that a chain spans."""
    return chain[-1].start + chain[-1].length - chain[0].start


def edit_distance(first: Sequence[int], second: Sequence[int]) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    if not first or first == second:
        return len(second) - len(first)
    match_masks = {}
    for pos, word in enumerate(first):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    v_plus = mask = (1 << len(first)) - 1
    v_minus = 0
    for word in second:
        equal = match_masks.get(word, 0) | v_minus
        diag_zero = ((equal & v_plus) + v_plus ^ v_plus) | equal
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        v_plus = ((v_plus & diag_zero) << 1 | ~(diag_zero | h_plus)) & mask
        v_minus = h_plus & diag_zero & mask
    return len(second) + v_plus.bit_count() - v_minus.bit_count()


def _measure_extension(words: list[int], source: list[int]) -> tuple[int, int, int]:
    """Match the prefixes of two sequences, allowing short gaps, and return both lengths and the edit distance."""
    pos = source_pos = 0
    while True:
        while (
            pos < len(words)
            and source_pos < len(source)
            and words[pos] == source[source_pos]
        ):
            pos, source_pos = pos + 1, source_pos + 1
        if set(words[pos : pos + _SKIP_WORDS + 1]).isdisjoint(
            source[source_pos : source_pos + _SKIP_WORDS + 1]
        ):
            return pos, source_pos, edit_distance(words[:pos], source[:source_pos])
        for skip, source_skip in _SKIPS:
            lookahead = words[pos + skip : pos + skip + AGREEING_WORDS]
            start = source_pos + source_skip
            if (
                len(lookahead) == AGREEING_WORDS
                and lookahead == source[start : start + AGREEING_WORDS]
            ):
                pos, source_pos = pos + skip, start
                break
        else:
            return pos, source_pos, edit_distance(words[:pos], source[:source_pos])


def _extend_alignment(
    alignment: Alignment, words: list[int], source: list[int], reach: int
) -> Alignment:
    start, end, source_start, source_end, edits = alignment
    left = _measure_extension(
        words[max(start - reach, 0) : start][::-1],
        source[max(source_start - reach, 0) : source_start][::-1],
    )
    right = _measure_extension(
        words[end : end + reach], source[source_end : source_end + reach]
    )
    return Alignment(
        start - left[0],
        end + right[0],
        source_start - left[1],
        source_end + right[1],
        edits + left[2] + right[2],
    )


def align(
    chain: list[SeedRun],
    words: list[int],
    source: list[int],
    reach: int,
    max_gap_edits: int,
) -> list[Alignment]:
    """Align two documents along a chain, extending each alignment by up to ``reach`` words per side.

    The chain is split at any gap whose edit distance exceeds both ``max_gap_edits`` and a third of its
    length, so that original text between two duplicate passages is excluded from both.
    """
    alignments = []
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        segment, source_segment = words[start:end], source[source_start:source_end]
        edits = (
            0
            if segment == source_segment
            else sum(a != b for a, b in zip(segment, source_segment))
        )
        if alignments:
            previous = alignments[-1]
            segment, source_segment = (
                words[previous.end : start],
                source[previous.source_end : source_start],
            )
            limit = max(max_gap_edits, max(len(segment), len(source_segment)) // 3)
            if (
                abs(len(segment) - len(source_segment)) <= limit
                and (gap_edits := edit_distance(segment, source_segment)) <= limit
            ):
                alignments[-1] = Alignment(
                    previous.start,
                    end,
                    previous.source_start,
                    source_end,
                    previous.edits + gap_edits + edits,
                )
                continue
        alignments.append(Alignment(start, end, source_start, source_end, edits))
    return [
        _extend_alignment(alignment, words, source, reach) for alignment in alignments
    ]


def _may_agree_again(words: list[int], source: list[int], max_edits: int) -> bool:
    """Check whether an alignment that starts with a mismatch could reach a valid endpoint.

    Before its first endpoint, an alignment has fewer matches than edits. An endpoint therefore requires
    either three consecutive matches starting within ``2 * max_edits`` words or, for some n, n shared
    words among the first 2n of both sequences.
    """
    window_size = 2 * max_edits + AGREEING_WORDS
    words, source = words[:window_size], source[:window_size]
    if set(words).isdisjoint(source):
        return False
    first_positions = dict(zip(reversed(source), range(len(source) - 1, -1, -1)))
    shared = sorted(
        [
            max(pos, first_positions[word])
            for pos, word in enumerate(words)
            if word in first_positions
        ]
    )
    if any(pos < 2 * count for count, pos in enumerate(shared, 1)):
        return True
    ngrams, source_ngrams = (
        zip(*(seq[offset:] for offset in range(AGREEING_WORDS)))
        for seq in (words, source)
    )
    return len(shared) >= AGREEING_WORDS and not set(ngrams).isdisjoint(source_ngrams)


def extend_exact_match(
    run: SeedRun, words: list[int], source: list[int], reach: int
) -> tuple[int, int]:
    """Extend a run by up to ``reach`` matching words per side and return its start and end."""
    start = run.start
    end = run.start + run.length
    offset = run.source_start - run.start
    min_start = max(start - reach, 0, -offset)
    max_end = min(end + reach, len(words), len(source) - offset)
    while start > min_start and words[start - 1] == source[start + offset - 1]:
        start -= 1
    while end < max_end and words[end] == source[end + offset]:
        end += 1
    return start, end


def resync_window_size(max_edits: int) -> int:
    """Return the number of words after a mismatch within which an alignment must resynchronize."""
    return 2 * max(max_edits, _SKIP_WORDS) + AGREEING_WORDS


def is_dead_end(
    run: SeedRun, words: list[int], source: list[int], min_words: int, max_edits: int
) -> bool:
    """Check whether a run's exact match is shorter than ``min_words`` and cannot resynchronize on either side."""
    (start, end), offset = (
        extend_exact_match(run, words, source, min_words),
        run.source_start - run.start,
    )
    if end - start >= min_words:
        return False
    max_edits, window = max(max_edits, _SKIP_WORDS), resync_window_size(max_edits)
    if _may_agree_again(
        words[end : end + window],
        source[end + offset : end + offset + window],
        max_edits,
    ):
        return False
    left_context = (
        words[max(start - window, 0) : start],
        source[max(start + offset - window, 0) : start + offset],
    )
    return not _may_agree_again(left_context[0][::-1], left_context[1][::-1], max_edits)


def _find_alignment_ends(
    words: list[int], source: list[int], max_edits: int
) -> list[tuple[int, int, int]]:
    """Return the valid endpoints of a prefix alignment as (end, source end, edits) tuples.

    Tracks the furthest-reaching point on each diagonal per edit count (Ukkonen, 1985). An endpoint is
    valid after three consecutive matches, or after at least as many matches as edits since the last one.
    """
    ends = []
    frontier = {0: (0, 0)}
    size = len(words)
    source_size = len(source)
    for edits in range(max_edits + 1):
        next_frontier = {}
        for diagonal, (start, score) in frontier.items():
            pos = start
            limit = min(size, source_size - diagonal)
            if pos > limit:
                continue
            while pos < limit and words[pos] == source[pos + diagonal]:
                pos += 1
            score += pos - start
            if score >= 0 or pos - start >= AGREEING_WORDS:
                ends.append((pos, pos + diagonal, edits))
                score = 0
            if not edits and not _may_agree_again(words[pos:], source[pos:], max_edits):
                return ends
            if edits == max_edits:
                continue
            advance_state = (pos + 1, score - 1)
            insert_state = (pos, score - 1)
            if next_frontier.get(diagonal, ()) < advance_state:
                next_frontier[diagonal] = advance_state
            if next_frontier.get(diagonal - 1, ()) < advance_state:
                next_frontier[diagonal - 1] = advance_state
            if next_frontier.get(diagonal + 1, ()) < insert_state:
                next_frontier[diagonal + 1] = insert_state
        frontier = next_frontier
    return ends


def passage_around(
    anchor: Alignment,
    words: list[int],
    source: list[int],
    min_words: int,
    min_identity: float,
) -> Alignment | None:
    """Return the best alignment containing ``anchor`` that meets the length and identity thresholds.

    Edits may be unevenly distributed within the alignment. Returns None if no alignment qualifies.
    """
    start, end, source_start, source_end, edits = anchor
    reach = 2 * min_words
    max_edits = int(min_words / min_identity) - min_words
    left_context = (
        words[max(start - reach, 0) : start],
        source[max(source_start - reach, 0) : source_start],
    )
    left_ends = _find_alignment_ends(
        left_context[0][::-1], left_context[1][::-1], max_edits
    )
    right_ends = _find_alignment_ends(
        words[end : end + reach], source[source_end : source_end + reach], max_edits
    )
    candidates = (
        Alignment(
            start - left,
            end + right,
            source_start - source_left,
            source_end + source_right,
            edits + left_edits + right_edits,
        )
        for left, source_left, left_edits in left_ends
        for right, source_right, right_edits in right_ends
        if left + end - start + right >= min_words
    )
    # For a verbatim passage, break ties towards the shorter alignment to exclude adjacent chance matches.
    length_sign = 1 if edits or end - start < min_words else -1
    return max(
        (candidate for candidate in candidates if candidate.identity >= min_identity),
        key=lambda candidate: (
            min(
                candidate.end - candidate.start,
                candidate.source_end - candidate.source_start,
            )
            - 2 * candidate.edits,
            length_sign * (candidate.end - candidate.start),
        ),
        default=None,
    )
