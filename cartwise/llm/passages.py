"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Every word k-mer is a seed, with k small enough that every passage contains unedited seeds. Each
   occurrence is joined to the seed's first occurrence in the corpus, so the match count is linear in
   the corpus size rather than quadratic in the number of copies of a passage.
2. Matches are chained per document and source, and all chains that could be part of a passage are aligned.
3. A passage made up entirely of phrases from even earlier documents has no match with the first document
   that contains it. Passage-length windows that contain no new seed, and that step 2 did not match
   exactly, are therefore joined in the same way. This guarantees that no exact duplicate is missed.
4. An edited copy of such a passage has no exact window match either. Seeds left uncovered by step 2 are
   therefore joined to all their earlier occurrences with their contexts, then chained and aligned.

Steps 2 and 4 shuffle words only for seeds that meet the minimum seed density of a passage. The shuffle can
still be many times the corpus size, so both steps run in passes of bounded size, and step 4 prefilters
candidates using sketches.
"""

import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property, partial, reduce
from itertools import compress, groupby, islice, pairwise, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartwise.llm import chaining, screening, sketches
from cartwise.llm.batches import (
    sizes_to_offsets,
    slice_by_bytes,
    to_list_array,
    list_parent_indices,
    flatten_lists,
    pack_records,
    python_values,
    unpack_records,
)
from cartwise.llm.frames import (
    Materializer,
    broadcast_if_small,
    select_id_and_text,
    is_broadcastable,
    scratch_tables,
    stored,
    unique_column_name,
    use_small_arrow_batches,
    sanitize_text,
    deduplicate_by_id,
)
from cartwise.llm.lookups import join_lookup, salted_join
from cartwise.llm.seeds import WORD_CODE_DTYPE, group_seed_matches, unpack_matches
from cartwise.llm.words import (
    merge_spans,
    offsets_to_row_indices,
    pack_words,
    window_hashes,
    find_word_spans,
)
from cartwise.session import get_shuffle_partitions

# Source texts are joined to documents in chunks of this many words, with a few adjacent chunks per row.
_CHUNK_WORDS = 64
_CHUNKS_PER_ROW = 8
# Each pass shuffles about half the corpus size in encoded words, or this many bytes if that is larger.
_MIN_WAVE_BYTES = 128 << 20
# Seeds take about 4/3 of the corpus size, and each pass tokenizes all texts again.
_MAX_SEED_WAVES = 2
_RUN = np.dtype([(name, "<i4") for name in chaining.SeedRun._fields])
_CHAINS = pa.list_(
    pa.struct({"source_id": pa.int64(), "runs": pa.binary(), "apart": pa.bool_()})
)
_WANTED = pa.list_(
    pa.struct({"source_id": pa.int64(), "chunk": pa.int32(), "count": pa.int32()})
)
# Delta encoding: the step from the previous match and the shift to the source are constant along a passage.
_SEEN = np.dtype([("step", "<i4"), ("searchable", "?")])
_ORIGIN = np.dtype([("source_id", "<i8"), ("shift", "<i4")])
_MATCHED = pa.schema(
    {
        "doc_id": pa.int64(),
        "seen": pa.binary(),
        "origins": pa.binary(),
        "chains": _CHAINS,
        "wanted": _WANTED,
    }
)
_BOUNDS = ("start", "end", "source_start", "source_end")
_PASSAGES = pa.list_(
    pa.struct(
        {
            "source_id": pa.int64(),
            **dict.fromkeys(_BOUNDS, pa.int32()),
            "identity": pa.float64(),
        }
    )
)
_WINDOW = np.dtype([("seed", "<i8"), ("place", "<i4"), ("first", "?")])
# A seed's source contexts are split into shards of about this size, and each shard is searched.
_HOLDERS_PER_SHARE = 16_384
# Batch size for comparing a query context with source contexts word by word.
_FEW_HOLDERS = 256
# Size of the first batch. If a context has a passage, it is usually with one of these candidates.
_FIRST_HOLDERS = 16
_CONTEXT = pa.schema(
    dict.fromkeys(("seed", "doc_id", "text_hash"), pa.int64())
    | dict.fromkeys(("shares", "offset", "at"), pa.int32())
    | dict.fromkeys(("words", "covered"), pa.binary())
)
_FOUND = pa.schema(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "passages": _PASSAGES}
)


@cache
def _min_intact_kmers(min_words: int, min_identity: float) -> dict[int, int]:
    """Map each k to the minimum number of unedited k-mers in a passage, omitting k if none are guaranteed."""
    edits = {
        size: int(size * (1 - min_identity) + 1e-9)
        for size in range(min_words, 2 * min_words + 1)
    }
    min_counts = {
        k: min(size - n - (n + 1) * (k - 1) for size, n in edits.items())
        for k in range(1, min_words + 1)
    }
    return {k: count for k, count in min_counts.items() if count > 0}


class MatchConfig(NamedTuple):
    """Thresholds and search settings for repeated passages.

    A passage has at least ``min_words`` words, of which a fraction of at least ``min_identity`` is unedited.
    The seed length is derived from these two. Chaining applies a penalty of ``gap_cost`` per word between
    seeds, and always bridges gaps of up to ``max_gap_edits`` edits.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.05
    max_gap_edits: int = 8

    @property
    def seed_words(self) -> int:
        """The seed length: the longest exact word match guaranteed between a passage and its source."""
        return max(_min_intact_kmers(self.min_words, self.min_identity))

    @property
    def reach(self) -> int:
        """The maximum source length, in words, of a minimum-length passage."""
        return int(self.min_words / self.min_identity)

    @property
    def max_edits(self) -> int:
        """The maximum number of edits in a minimum-length passage."""
        return self.reach - self.min_words

    def least_shared(self, k: int) -> int:
        """Return the minimum number of k-mers that any passage shares with its source."""
        return _min_intact_kmers(self.min_words, self.min_identity).get(k, 0)

    def dense(self, places: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted seed positions that are dense enough to be part of a passage."""
        return screening.dense(
            places,
            self.seed_words,
            self.least_shared(self.seed_words),
            self.min_identity,
        )

    def passage_around(
        self, core: chaining.Alignment, *texts: list[int]
    ) -> chaining.Alignment | None:
        """Return the best passage containing ``core``, given the document's words and the source's words."""
        return chaining.passage_around(core, *texts, self.min_words, self.min_identity)


def _is_group_start(keys: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(keys), bool)
    is_first[np.unique(keys, return_index=True)[1]] = True
    return is_first


def _run_in_passes(
    process: Callable, n_bytes: int, pass_bytes: int, materialize: Materializer
) -> DataFrame:
    """Split a job that shuffles ``n_bytes`` into passes, freeing the shuffle files after each pass.

    ``process`` receives a predicate that tests whether a key belongs to the current pass.
    """
    n_passes = n_bytes // pass_bytes + 1

    def run_pass(pass_index: int) -> DataFrame:
        return materialize(
            process(lambda key: F.pmod(F.xxhash64(key), F.lit(n_passes)) == pass_index)
        )

    return reduce(lambda acc, df: acc.union(df), map(run_pass, range(n_passes)))


def _find_repeated_seeds(seeds: DataFrame, materialize: Materializer) -> DataFrame:
    """For seeds found in multiple documents, join each later occurrence to the first occurrence."""
    origins = seeds.where("first").groupBy("seed")
    origins = origins.agg(
        F.min("doc_id").alias("source_id"),
        F.min_by("place", "doc_id").alias("source_place"),
        F.count("*").alias("n"),
    )
    origins = materialize(origins.where(F.col("n") > 1))
    matches = salted_join(
        seeds, origins.drop("n"), ["seed"], spread_by=["doc_id"], tally=origins
    )
    is_later = (F.col("doc_id") != F.col("source_id")) | (
        F.col("place") != F.col("source_place")
    )
    return matches.where(is_later).select(
        "doc_id", "place", "source_id", "source_place"
    )


def _has_enough_nearby_seeds(matching: MatchConfig, seen: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted match positions that have enough neighbours to be part of a passage."""
    min_seeds = matching.least_shared(matching.seed_words)
    if len(seen) < min_seeds:
        return np.zeros(len(seen), bool)
    is_close = (
        seen[min_seeds - 1 :] - seen[: len(seen) - min_seeds + 1]
        < 2 * matching.min_words
    )
    return np.convolve(is_close, np.ones(min_seeds, bool))


def _meets_seed_density(
    matching: MatchConfig,
    match_keys: np.ndarray,
    source_ids: np.ndarray,
    ranges: tuple,
    max_source_ids: np.ndarray,
) -> np.ndarray:
    """Check whether a passage extended from each (first, last) match range could contain enough seeds.

    A seed's source is the first document containing it. If a passage's source id is at most the range's
    entry in ``max_source_ids``, only seeds whose source ids are within the same limit can count.
    """
    (firsts, lasts), radius = ranges, matching.reach + 2 * matching.min_words
    starts = match_keys.searchsorted(match_keys[firsts] - radius)
    sizes = match_keys.searchsorted(match_keys[lasts] + radius, "right") - starts
    meets_density = np.zeros(len(firsts), bool)
    for batch in slice_by_bytes(sizes * match_keys.itemsize):
        nearby, range_ids = screening.expand_ranges(starts[batch], sizes[batch])
        is_eligible = source_ids[nearby] <= max_source_ids[batch][range_ids]
        nearby = nearby[is_eligible]
        range_ids = range_ids[is_eligible] + batch.start
        is_dense = matching.dense(
            range_ids << 32 | match_keys[nearby].astype(np.uint32)
        )
        meets_density[
            range_ids[
                is_dense & (firsts[range_ids] <= nearby) & (nearby <= lasts[range_ids])
            ]
        ] = True
    return meets_density


def _split_match_ranges(
    matches: np.ndarray, is_contiguous: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first and last match of each contiguous range, and the range index of each match."""
    is_boundary = np.ones(len(matches) + 1, bool)
    is_boundary[1:-1] = ~is_contiguous
    return (
        matches[is_boundary[:-1]],
        matches[is_boundary[1:]],
        is_boundary[:-1].cumsum() - 1,
    )


def _prefilter_matches(
    matching: MatchConfig,
    match_keys: np.ndarray,
    ids: np.ndarray,
    source_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flag matches that could be in a passage, could be in one that fits their context, or are worth chaining.

    ``match_keys`` is sorted, with each match's row in the upper 32 bits and its position in the lower 32.
    """
    is_candidate, searchable, chainable = np.zeros((3, len(match_keys)), bool)
    cross_doc = np.flatnonzero(source_ids != ids)
    is_candidate[cross_doc] = matching.dense(match_keys[cross_doc])

    indices = np.flatnonzero(is_candidate)
    firsts, lasts, range_ids = _split_match_ranges(
        indices, np.diff(match_keys[indices]) == 1
    )
    searchable[indices] = _meets_seed_density(
        matching, match_keys, source_ids, (firsts, lasts), ids[firsts] - 1
    )[range_ids]

    indices = cross_doc[source_ids[cross_doc].argsort(kind="stable")]
    firsts, lasts, range_ids = _split_match_ranges(
        indices, (np.diff(source_ids[indices]) == 0) & (np.diff(ids[indices]) == 0)
    )
    is_viable = np.bincount(range_ids[is_candidate[indices]], minlength=len(firsts)) > 0
    short_ranges = np.flatnonzero(is_viable & (lasts - firsts < 4 * matching.min_words))
    firsts = firsts[short_ranges]
    lasts = lasts[short_ranges]
    is_viable[short_ranges] = _meets_seed_density(
        matching, match_keys, source_ids, (firsts, lasts), source_ids[firsts]
    )
    chainable[indices] = is_viable[range_ids]
    has_enough_seeds = _has_enough_nearby_seeds(matching, match_keys)
    return is_candidate, searchable & has_enough_seeds, chainable & has_enough_seeds


def _get_source_chunk_range(
    matching: MatchConfig, runs: list[chaining.SeedRun]
) -> range:
    """Return the range of source chunks needed to align a chain."""
    start = runs[0].source_start
    end = runs[-1].source_start + runs[-1].length
    radius = matching.reach
    return range(
        max(start - radius, 0) // _CHUNK_WORDS, (end + radius - 1) // _CHUNK_WORDS + 1
    )


def _find_candidate_chains(
    matching: MatchConfig, matches: Iterator[tuple[int, int, int, bool]]
) -> tuple[list, list]:
    """Return the candidate chains, longest first, and the source chunks they require.

    A repeated phrase produces one single-run chain per occurrence. These share one entry, flagged ``apart``.
    """
    seed_words = matching.seed_words
    by_source = defaultdict(list)
    candidate_positions = set()
    entries = []
    for position, source_id, source_position, is_candidate in matches:
        by_source[source_id].append((position, source_position))
        if is_candidate:
            candidate_positions.add(position)
    for source_id, source_matches in by_source.items():
        prev_run = None
        for chain in chaining.chains(
            chaining.merge_matches_into_runs(source_matches, seed_words, seed_words),
            matching.gap_cost,
        ):
            if len(chain) > 1 and any(
                run.start in candidate_positions for run in chain
            ):
                entries.append((-chaining.span(chain), source_id, chain, False))
                prev_run = None
            elif (run := chain[0]).start in candidate_positions:
                if (
                    prev_run
                    and prev_run[1:] == run[1:]
                    and 0 < run.start - prev_run.start <= matching.min_words
                ):
                    entries[-1][2].append(run)
                else:
                    entries.append((-run.length, source_id, chain, True))
                prev_run = run

    chains = []
    chunks = set()
    requests = []
    pack = struct.Struct("3i").pack
    for _, source_id, runs, apart in sorted(entries, key=lambda entry: entry[0]):
        chains.append((source_id, b"".join(starmap(pack, runs)), apart))
        chunks.update(
            [(source_id, chunk) for chunk in _get_source_chunk_range(matching, runs)]
        )
    for source_id, chunk in sorted(chunks):
        first = (
            requests.pop()[1]
            if chunk % _CHUNKS_PER_ROW and (source_id, chunk - 1) in chunks
            else chunk
        )
        requests.append((source_id, first, chunk - first + 1))
    return chains, requests


def _select_run_anchors(
    seed_words: int, match_keys: np.ndarray, source_ids: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """For matches consecutive in both documents, flag the endpoints and enough others to leave no gaps."""
    is_consecutive = (
        (np.diff(match_keys) == 1) & (np.diff(source_ids) == 0) & (np.diff(places) == 1)
    )
    is_anchor = np.ones(len(match_keys), bool)
    is_anchor[1:-1] = ~(is_consecutive[:-1] & is_consecutive[1:]) | (
        places[1:-1] % seed_words == 0
    )
    return is_anchor


def _chain_matches(matching: MatchConfig, group: pa.Table) -> pa.Table:
    ids, source_ids, positions, source_positions = unpack_matches(group).values()
    if not len(ids):
        return _MATCHED.empty_table()
    offsets = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]])
    rows = offsets_to_row_indices(offsets)
    firsts = offsets[:-1]
    match_keys = rows << 32 | positions
    is_candidate, searchable, chainable = _prefilter_matches(
        matching, match_keys, ids, source_ids
    )
    indices = np.flatnonzero(chainable)
    chainable[indices] = _select_run_anchors(
        matching.seed_words,
        match_keys[indices],
        source_ids[indices],
        source_positions[indices],
    )
    anchors = [
        field[chainable]
        for field in (positions, source_ids, source_positions, is_candidate)
    ]
    anchor_offsets = sizes_to_offsets(chainable)[offsets]
    chains = [None] * len(firsts)
    requests = [None] * len(firsts)
    for row in np.flatnonzero(np.bincount(rows[matching.dense(match_keys)])).tolist():
        row_slice = slice(*anchor_offsets[row : row + 2])
        chains[row], requests[row] = _find_candidate_chains(
            matching, zip(*(field[row_slice].tolist() for field in anchors))
        )
    deltas = np.diff(positions, prepend=0)
    deltas[firsts] = positions[firsts]
    packed_positions = pack_records(
        np.rec.fromarrays([deltas, searchable], _SEEN), offsets
    )
    origins = pack_records(
        np.rec.fromarrays([source_ids, source_positions - positions], _ORIGIN), offsets
    )
    return pa.table(
        [ids[firsts], packed_positions, origins, chains, requests], schema=_MATCHED
    )


def _unpack_match_positions(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened match positions, their searchable mask, and the per-document offsets."""
    records, offsets = unpack_records(batch["seen"], _SEEN)
    prefix_sums = sizes_to_offsets(records["step"])
    positions = prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(np.diff(offsets))
    return positions.astype(np.int32), records["searchable"], offsets


def _match_documents(
    texts: DataFrame, matching: MatchConfig, text_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return each document's seed matches sorted by position, plus its chains if it has enough matches."""
    with scratch_tables(texts.sparkSession) as materialize_temp:
        n_passes = min(text_bytes // (2 * _MIN_WAVE_BYTES) + 1, _MAX_SEED_WAVES)
        groups = group_seed_matches(
            texts, matching.seed_words, text_bytes, materialize_temp, n_passes
        )
        return materialize(
            groups.applyInArrow(
                lambda group: _chain_matches(matching, group),
                from_arrow_schema(_MATCHED),
            )
        )


def _encode_words(texts: pa.Array) -> pa.Array:
    return pack_words(texts, lambda hashes: hashes.astype(WORD_CODE_DTYPE))


def _find_exact_spans(
    runs: list[chaining.SeedRun], words: list[int], source: list[int], least: int
) -> Iterator[chaining.Alignment]:
    """Extend each run by up to ``least`` words per side, and yield exact matches of at least that length."""
    for run in runs:
        start, end = chaining.extend_exact_match(run, words, source, least)
        shift = run.source_start - run.start
        if (
            end - start >= least
            and words[start:end] == source[start + shift : end + shift]
        ):
            yield chaining.Alignment(start, end, start + shift, end + shift, 0)


def _find_unresolved_windows(
    matching: MatchConfig, words: np.ndarray, seen: np.ndarray, is_resolved: np.ndarray
) -> np.ndarray:
    """Return seed records for passage-length windows that contain no new seed and are not known duplicates."""
    last_seed_offset = matching.min_words - matching.seed_words
    positions = seen[: max(len(seen) - last_seed_offset, 0)]
    positions = positions[seen[last_seed_offset:] - positions == last_seed_offset]
    positions = positions[~is_resolved[positions]]
    windows = np.empty(len(positions), _WINDOW)
    if len(positions):
        span_words = words[positions[0] : positions[-1] + matching.min_words]
        seeds = window_hashes(span_words, matching.min_words)[positions - positions[0]]
        windows["seed"], windows["place"], windows["first"] = (
            seeds.view(np.int64),
            positions,
            _is_group_start(seeds),
        )
    return windows


def _select_minimal_cover(passages: list[tuple]) -> list[tuple]:
    """Return the smallest subset of the (source, start, end, ...) passages that covers the same words."""
    selected = []
    for passage in sorted(
        passages, key=lambda passage: (passage[1], -passage[2], passage)
    ):
        _, start, end, *_ = passage
        if not selected or end > selected[-1][2]:
            if len(selected) > 1 and start <= selected[-2][2]:
                selected.pop()
            selected.append(passage)
    return selected


def _count_shared_bigrams(words: list[int], source: list[int]) -> int:
    return sum(map(set(pairwise(source)).__contains__, pairwise(words)))


def _has_enough_shared_bigrams(
    matching: MatchConfig,
    runs: list[chaining.SeedRun],
    words: list[int],
    source: list[int],
) -> bool:
    """Check whether the words around a chain share enough bigrams with the source to form a passage."""
    min_bigrams = matching.least_shared(2)
    if any(run.length > min_bigrams for run in runs):
        return True
    nearby = words[
        max(runs[0].start - matching.reach, 0) : runs[-1].start
        + runs[-1].length
        + matching.reach
    ]
    return _count_shared_bigrams(nearby, source) >= min_bigrams


def _find_chain_passages(
    matching: MatchConfig,
    runs: list[chaining.SeedRun],
    words: list[int],
    source: list[int],
) -> list[chaining.Alignment]:
    """Extend a chain's aligned segments into passages, falling back to individual runs where that fails."""
    segments = chaining.align(
        runs, words, source, matching.reach, matching.max_gap_edits
    )
    passages = [
        extended
        for segment in segments
        if (extended := matching.passage_around(segment, words, source))
    ]
    for core in (run.as_alignment() for run in runs):
        if core in segments or any(
            passage.start <= core.start < core.end <= passage.end
            for passage in reversed(passages)
        ):
            continue
        if extended := matching.passage_around(core, words, source):
            passages.append(extended)
    return passages


def _has_uncovered_words(covered: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the sliding windows of ``size`` words that contain an uncovered word."""
    return np.convolve(~covered, np.ones(size, bool), "valid")


def _gather_source_words(
    matching: MatchConfig,
    batch: pa.RecordBatch,
    first_runs: np.ndarray,
    last_runs: np.ndarray,
) -> tuple[screening.Stretches, np.ndarray]:
    """Return the words in each chain's :func:`_get_source_chunk_range` and their offset in the source."""
    chunks = batch["chunks"].flatten()
    chain_source_ids = batch["chains"].flatten().field("source_id").to_numpy()
    ids, inverse = np.unique(chunks.field("source_id").to_numpy(), return_inverse=True)
    pairs, inverse = np.unique(
        list_parent_indices(batch["chunks"]) << 32 | inverse, return_inverse=True
    )
    chunk_keys = inverse << 32 | chunks.field("chunk").to_numpy()
    chunk_keys = chunk_keys[order := chunk_keys.argsort()]
    words, offsets = unpack_records(chunks.field("words").take(order), WORD_CODE_DTYPE)
    key_prefixes = (
        pairs.searchsorted(
            list_parent_indices(batch["chains"]) << 32
            | ids.searchsorted(chain_source_ids)
        )
        << 32
    )
    first_chunk = (
        np.maximum(first_runs["source_start"] - matching.reach, 0) // _CHUNK_WORDS
    )
    last_chunk = (
        last_runs["source_start"] + last_runs["length"] + matching.reach - 1
    ) // _CHUNK_WORDS

    def get_word_offset(chunk: np.ndarray, offset_in_chunk: int) -> np.ndarray:
        row = chunk_keys.searchsorted(key_prefixes | chunk, "right") - 1
        return np.minimum(
            offsets[row]
            + ((key_prefixes | chunk) - chunk_keys[row]) * _CHUNK_WORDS
            + offset_in_chunk,
            offsets[row + 1],
        )

    return (
        screening.Stretches(
            words,
            get_word_offset(first_chunk, 0),
            get_word_offset(last_chunk, _CHUNK_WORDS),
        ),
        first_chunk * _CHUNK_WORDS,
    )


def _filter_viable_chains(
    matching: MatchConfig,
    batch: pa.RecordBatch,
    words: np.ndarray,
    word_offsets: np.ndarray,
) -> dict[int, list[tuple]]:
    """Return each row's chain entries with their source words, dropping isolated runs that can't form a passage.

    Most chains are such runs: a phrase or line shared by two unrelated documents. The remaining runs are array
    rows, in which an isolated run's fields precede the three values from :func:`screening.extend_exact_matches`.
    """
    entries = batch["chains"].flatten()
    rows = list_parent_indices(batch["chains"])
    by_row = defaultdict(list)
    if not len(entries):
        return by_row
    runs, run_offsets = unpack_records(entries.field("runs"), _RUN)
    first_runs = runs[run_offsets[:-1]]
    last_runs = runs[run_offsets[1:] - 1]
    sources, source_offsets = _gather_source_words(
        matching, batch, first_runs, last_runs
    )
    apart = entries.field("apart").to_numpy(zero_copy_only=False)
    isolated = np.flatnonzero(
        apart[entry_indices := offsets_to_row_indices(run_offsets)]
    )
    isolated_entries = entry_indices[isolated]
    texts = screening.Stretches(words, word_offsets[rows], word_offsets[rows + 1])
    run_fields = (
        runs["start"][isolated],
        runs["source_start"][isolated] - source_offsets[isolated_entries],
        runs["length"][isolated],
    )
    extensions = np.zeros((3, len(runs)), np.int32)
    limits = (matching.min_words, matching.max_edits)
    extensions[:, isolated] = screening.extend_exact_matches(
        *run_fields,
        texts.take(isolated_entries),
        sources.take(isolated_entries),
        *limits,
    )
    starts, ends, is_final = extensions
    is_viable = (is_final == 0) | (ends - starts >= matching.min_words)

    viable_runs = np.array(
        [
            runs["start"],
            runs["source_start"] - source_offsets[entry_indices],
            runs["length"],
            *extensions,
        ]
    )
    viable_runs = viable_runs.T[is_viable]
    viable_offsets = sizes_to_offsets(is_viable)[run_offsets]
    viable_entries = np.flatnonzero(np.diff(viable_offsets))
    fields = (
        rows,
        entries.field("source_id").to_numpy(),
        source_offsets,
        apart,
        sources.starts,
        sources.ends,
    )
    for entry, row, *metadata, start, end in zip(
        viable_entries, *(field[viable_entries].tolist() for field in fields)
    ):
        by_row[row].append(
            (
                *metadata,
                sources.words[start:end],
                viable_runs[slice(*viable_offsets[entry : entry + 2])],
            )
        )
    return by_row


def _get_entry_chains(
    matching: MatchConfig,
    runs: list[chaining.SeedRun],
    apart: bool,
    words: list[int],
    source: list[int],
) -> list[list[chaining.SeedRun]]:
    """Return an entry's chains. However often a phrase repeats, the source needs enough shared bigrams too."""
    if not apart or len(runs) == 1:
        return [runs]
    radius = matching.reach + 2 * matching.min_words
    nearby = words[
        max(runs[0].start - radius, 0) : runs[-1].start + runs[-1].length + radius
    ]
    return (
        [[run] for run in runs]
        if _count_shared_bigrams(source, nearby) >= matching.least_shared(2)
        else []
    )


def _align_document(
    matching: MatchConfig,
    words: np.ndarray,
    entries: list[tuple],
    seen: np.ndarray,
    searchable: np.ndarray,
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return a document's passages, unresolved windows, and positions of seeds that may be in other passages.

    Chains in a fully covered region are skipped because they cannot add coverage.
    """
    min_words = matching.min_words
    passages = []
    covered_buffer = bytearray(len(words))
    is_resolved = np.zeros(len(words), bool)
    covered = np.frombuffer(covered_buffer, bool)
    word_list = words.tolist() if entries else []

    def is_region_covered(first_run: Sequence[int], last_run: Sequence[int]) -> bool:
        return (
            covered_buffer.find(
                0,
                max(first_run[0] - min_words, 0),
                last_run[0] + last_run[2] + min_words,
            )
            < 0
        )

    for source_id, offset, apart, source_words, viable_runs in entries:
        viable_runs = viable_runs.tolist()
        if is_region_covered(viable_runs[0], viable_runs[-1]):
            continue
        entry_runs = [chaining.SeedRun(*run[:3]) for run in viable_runs]
        source = source_words.tolist()
        final_spans = {
            position: (start, end)
            for position, _, _, start, end, is_final in viable_runs
            if is_final
        }
        for runs in _get_entry_chains(matching, entry_runs, apart, word_list, source):
            if is_region_covered(runs[0], runs[-1]):
                continue
            (start, end), shift = (
                final_spans.get(runs[0].start, (0, 0)),
                runs[0].source_start - runs[0].start,
            )
            if (
                start < end
                and word_list[start:end] == source[start + shift : end + shift]
            ):
                exact_spans = [
                    chaining.Alignment(start, end, start + shift, end + shift, 0)
                ]
                extended = []
            else:
                exact_spans = list(
                    _find_exact_spans(runs, word_list, source, min_words)
                )
                if not (
                    exact_spans
                    or _has_enough_shared_bigrams(matching, runs, word_list, source)
                ):
                    continue
                extended = _find_chain_passages(matching, runs, word_list, source)
            for span in exact_spans:
                is_resolved[span.start : span.end - min_words + 1] = True
            for alignment in exact_spans + extended:
                start, end, source_start, source_end, _ = alignment
                covered[start:end] = True
                passages.append(
                    (
                        source_id,
                        start,
                        end,
                        source_start + offset,
                        source_end + offset,
                        alignment.identity,
                    )
                )
    unresolved = seen[searchable]
    if passages:
        unresolved = unresolved[
            _has_uncovered_words(covered, matching.seed_words)[unresolved]
        ]
    return (
        _select_minimal_cover(passages),
        _find_unresolved_windows(matching, words, seen, is_resolved),
        unresolved,
    )


def _align_batches(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions, searchable, match_offsets = _unpack_match_positions(batch)
        words, word_offsets = unpack_records(batch["words"], WORD_CODE_DTYPE)
        entries_by_row = _filter_viable_chains(matching, batch, words, word_offsets)
        documents = (
            (
                words[slice(*word_range)],
                entries_by_row[row],
                positions[slice(*match_range)],
                searchable[slice(*match_range)],
            )
            for row, (word_range, match_range) in enumerate(
                zip(pairwise(word_offsets.tolist()), pairwise(match_offsets.tolist()))
            )
        )
        passages, windows, unresolved = zip(
            *(_align_document(matching, *document) for document in documents)
        )
        records = np.frombuffer(
            b"".join(doc_windows.tobytes() for doc_windows in windows), _WINDOW
        )
        seeds = pa.StructArray.from_arrays(
            [records[name].copy() for name in _WINDOW.names], _WINDOW.names
        )
        columns = {
            "passages": pa.array(passages, _PASSAGES),
            "windows": to_list_array(seeds, sizes_to_offsets(list(map(len, windows)))),
            "open": to_list_array(
                np.concatenate(unresolved), sizes_to_offsets(list(map(len, unresolved)))
            ),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **columns}
        )


def _coded(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its hash and encoded words."""
    words = F.arrow_udf(_encode_words, "binary")("text")
    return texts.withColumns({"text_hash": F.xxhash64("text"), "words": words}).drop(
        "text"
    )


def _run_alignment_pass(
    chained: DataFrame,
    encoded: DataFrame,
    matching: MatchConfig,
    materialize: Materializer,
) -> DataFrame:
    """Join each chained document to the source chunks it requires, and align them."""
    requests = chained.select("doc_id", F.inline("wanted"))
    requests_by_source = requests.groupBy(F.col("source_id").alias("doc_id"))
    requests_by_source = materialize(
        requests_by_source.agg(
            F.collect_set(F.struct("chunk", "count")).alias("chunks")
        )
    )
    chunk_bytes = _CHUNK_WORDS * WORD_CODE_DTYPE.itemsize
    join_keys = ["source_id", "chunk", "count"]

    def with_chunk_words(request: Column) -> Column:
        return request.withField(
            "words",
            F.substring(
                "words",
                request["chunk"] * chunk_bytes + 1,
                request["count"] * chunk_bytes,
            ),
        )

    chunks = (
        encoded.join(
            broadcast_if_small(requests_by_source, 32 * F.size("chunks") + 16), "doc_id"
        )
        .select("doc_id", F.inline(F.transform("chunks", with_chunk_words)))
        .toDF(*join_keys, "words")
    )
    if is_broadcastable(requests):
        chunks_by_doc = chunks.join(F.broadcast(requests), join_keys)
    else:
        chunks_by_doc = salted_join(requests, chunks, join_keys, spread_by=["doc_id"])
    chunks_by_doc = chunks_by_doc.drop("count").repartition("doc_id").groupBy("doc_id")
    chunks_by_doc = chunks_by_doc.agg(
        F.collect_list(F.struct("source_id", "chunk", "words")).alias("chunks")
    )
    documents = encoded.join(
        broadcast_if_small(chained.select("doc_id")), "doc_id", "semi"
    )
    documents = documents.join(chained.drop("wanted"), "doc_id").join(
        chunks_by_doc, "doc_id", "left"
    )
    return documents.mapInArrow(
        partial(_align_batches, matching),
        "doc_id long, text_hash long, passages array<struct<source_id: long, start: int, end: int, "
        "source_start: int, source_end: int, identity: double>>, "
        "windows array<struct<seed: long, place: int, first: boolean>>, open array<int>",
    )


def _align_all_chains(
    matched: DataFrame,
    texts: DataFrame,
    matching: MatchConfig,
    pass_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Align the chains of all documents, processing a subset of the documents in each pass."""
    chained = matched.drop("origins").where(F.col("wanted").isNotNull())
    requests = chained.select(F.inline("wanted"))
    with scratch_tables(texts.sparkSession) as materialize_temp:
        required_ids = materialize_temp(
            chained.select("doc_id").union(requests.select("source_id")).distinct()
        )
        encoded = materialize_temp(
            _coded(texts.join(broadcast_if_small(required_ids), "doc_id", "semi"))
        )
        word_bytes = encoded.agg(F.sum(F.length("words"))).first()[0] or 0
        n_chunks = requests.agg(F.sum("count")).first()[0] or 0
        return _run_in_passes(
            lambda is_in_pass: _run_alignment_pass(
                chained.where(is_in_pass("doc_id")), encoded, matching, materialize_temp
            ),
            # A chunk may be shuffled twice: once to join with its requests, and once to group by document.
            word_bytes + 2 * n_chunks * _CHUNK_WORDS * WORD_CODE_DTYPE.itemsize,
            pass_bytes,
            materialize,
        )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, 2_048)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))


def _map_rows(df: DataFrame, transform: Callable, schema: pa.Schema) -> DataFrame:
    """Stream each partition through ``transform``, which takes rows as dicts and yields rows as tuples."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            row for batch in batches for row in python_values(batch.to_struct_array())
        )

    return df.mapInArrow(
        lambda batches: _to_record_batches(transform(iter_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _extract_seed_contexts(
    matching: MatchConfig, documents: Iterator[dict]
) -> Iterator[tuple]:
    """Yield the context words around each seed, with their coverage mask if the seed is unresolved."""
    radius = 2 * matching.min_words
    for document in documents:
        words = np.frombuffer(document["words"], WORD_CODE_DTYPE)
        covered = np.zeros(len(words), bool)
        doc_key = (document["doc_id"], document["text_hash"])
        for passage in document["passages"] or ():
            covered[passage["start"] : passage["end"]] = True
        for seed, n_shards, position, is_unresolved in map(
            dict.values, document["seeds"]
        ):
            start = max(position - radius, 0)
            end = position + matching.seed_words + radius
            coverage_mask = covered[start:end].tobytes() if is_unresolved else None
            yield seed, *doc_key, n_shards, start, position - start, words[
                start:end
            ].tobytes(), coverage_mask


class _SeedContextIndex:
    """An n-gram index over the source contexts of one seed, which are ordered by document id."""

    def __init__(self, matching: MatchConfig, rows: list[dict]):
        self.matching, self.rows = matching, rows
        self.gram = min(chaining.AGREEING_WORDS, matching.seed_words)
        self.centre = 2 * matching.min_words
        self.width = 2 * self.centre + matching.seed_words
        self.ids = [row["doc_id"] for row in rows]
        self.starts = np.array([self.centre - row["at"] for row in rows])
        self.sizes = np.array(
            [len(row["words"]) // WORD_CODE_DTYPE.itemsize for row in rows]
        )
        self.bounds = sizes_to_offsets(self.sizes)
        centred = b"".join(self._centred(row, b"\0") for row in rows)
        self.words = np.frombuffer(centred, WORD_CODE_DTYPE).reshape(
            len(rows), self.width
        )
        self.pairs = screening.hash_bigram_occurrences(self.words)

    def _centred(self, row: dict, padding: bytes) -> bytes:
        """Pad a context's words to a fixed width, with the seed at the centre."""
        left_padding = padding * (self.centre - row["at"]) * WORD_CODE_DTYPE.itemsize
        return (left_padding + row["words"]).ljust(
            self.width * WORD_CODE_DTYPE.itemsize, padding
        )

    @cached_property
    def _index(self) -> np.ndarray:
        """Sorted n-gram keys packed with their positions. Built lazily, as most seeds never need them."""
        index = self._keys(b"".join(row["words"] for row in self.rows))
        index |= np.arange(len(index), dtype=np.uint32)
        index.sort()
        return index

    @cached_property
    def _landmarks(self) -> np.ndarray:
        """Index entries to scan. Runs of one repeated word are sampled at both ends and at a fixed stride."""
        is_consecutive = (np.diff(self._index) == 1) & ~np.isin(
            self._index[1:].astype(np.uint32), self.bounds
        )
        interior = np.flatnonzero(is_consecutive[:-1] & is_consecutive[1:]) + 1
        is_sampled = np.ones(len(self._index), bool)
        is_sampled[interior] = interior % (4 * self.matching.max_edits + 1) == 0
        return np.flatnonzero(is_sampled)

    def _not_met_before(self, row: dict, numbers: np.ndarray) -> np.ndarray:
        """Drop candidates that also share the unresolved seed one word earlier, as they are checked there."""
        words = np.frombuffer(row["words"], WORD_CODE_DTYPE)
        seed_pos = row["at"]
        size = self.matching.seed_words
        if (
            not seed_pos
            or all(row["covered"][seed_pos - 1 : seed_pos - 1 + size])
            or words[seed_pos - 1] == words[seed_pos + size - 1]
        ):
            return numbers
        differs = self.words[numbers, self.centre - 1] != words[seed_pos - 1]
        return numbers[differs | (self.starts[numbers] == self.centre)]

    def _keys(self, words: bytes) -> np.ndarray:
        """Return each n-gram's hash in the upper 32 bits, leaving the lower 32 for its position."""
        return window_hashes(
            np.frombuffer(words, WORD_CODE_DTYPE), self.gram
        ) << np.uint64(32)

    def _candidates(self, row: dict, covered: np.ndarray) -> np.ndarray:
        """Return earlier sources that may cover more of a context, ranking those with rare shared n-grams first.

        A candidate must share an n-gram that is not yet covered, and one outside any span too short to be
        a passage, so a common line alone produces no candidates. The more selective filter is used.
        """
        keys = self._keys(row["words"])
        earlier_end = self.bounds[bisect_left(self.ids, row["doc_id"])]
        index = self._index
        starts = index.searchsorted(keys)
        ends = index.searchsorted(keys | np.uint64(earlier_end))
        counts = ends - starts
        width = min(self.matching.min_words - self.gram, len(keys))
        prefix_sums = sizes_to_offsets(counts)
        outside_counts = counts.copy()
        peak_start = (
            prefix_sums[width:] - prefix_sums[: len(prefix_sums) - width]
        ).argmax()
        outside_counts[peak_start : peak_start + width] = 0
        counts = min(
            outside_counts,
            counts * _has_uncovered_words(covered, self.gram),
            key=np.sum,
        )
        if not len(query_positions := np.flatnonzero(counts)):
            return query_positions
        # Deduplicate the context's n-grams so that each is looked up once.
        starts, firsts, inverse = np.unique(
            starts[query_positions], return_index=True, return_inverse=True
        )
        counts = counts[query_positions[firsts]]
        tolerance = 2 * self.matching.max_edits
        first, last = self._landmarks.searchsorted([starts, starts + counts])
        entries, ngram_ids = screening.expand_ranges(first, last - first)
        positions = index[self._landmarks[entries]].astype(np.uint32)
        candidates = self.bounds.searchsorted(positions, "right") - 1
        is_near = np.zeros((len(starts), self.width + 2 * tolerance), bool)
        is_near[
            inverse[:, None],
            query_positions[:, None]
            + np.arange(2 * tolerance + 1)
            + (self.centre - row["at"]),
        ] = True
        in_band = is_near[
            ngram_ids,
            positions - self.bounds[candidates] + self.starts[candidates] + tolerance,
        ]
        frequency_buckets = np.frexp(counts)[1] // 4
        ranked = np.zeros((frequency_buckets.max() + 1, len(self.rows)), bool)
        ranked[frequency_buckets[ngram_ids[in_band]], candidates[in_band]] = True
        return self._not_met_before(row, np.flatnonzero(ranked) % len(self.rows))

    def _promising(
        self, query_words: np.ndarray, prefix_length: int, numbers: np.ndarray
    ) -> Iterator[tuple[bytes, int]]:
        """Yield the signature and index of each candidate that may cover the next uncovered word.

        Words absent from the query are interchangeable in an alignment, so equal signatures align identically.
        """
        centre = self.centre
        matching = self.matching
        slots = np.zeros(1 << 16, np.int32)
        slots[query_words.astype(np.uint16)] = np.arange(1, self.width + 1)
        prefix = slice(centre, centre + prefix_length)
        query_slots = slots[query_words.astype(np.uint16)]
        numbers = numbers[
            (self.words[numbers, prefix] == query_words[prefix]).all(axis=1)
        ]
        seen = set()
        for batch in np.split(
            numbers, range(_FIRST_HOLDERS, len(numbers), _FEW_HOLDERS)
        ):
            words = self.words[batch]
            starts = self.starts[batch]
            is_shared = (source_slots := slots.take(words.astype(np.uint16))) > 0
            right_margins = is_shared[:, ::-1].argmax(axis=1) - (
                self.width - starts - self.sizes[batch]
            )
            margins = np.minimum(
                [is_shared.argmax(axis=1) - starts, right_margins],
                matching.max_edits + 1,
            )
            signatures, new_signatures = (
                np.hstack([words * is_shared, margins.T.astype(WORD_CODE_DTYPE)]),
                {},
            )
            for i, signature in enumerate(map(np.ndarray.tobytes, signatures)):
                if signature not in seen:
                    seen.add(signature)
                    new_signatures[i] = signature
            has_slot = np.zeros((len(new_signatures), self.width + 1), bool)
            np.put_along_axis(
                has_slot, source_slots[list(new_signatures)], True, axis=1
            )
            shared = has_slot[:, query_slots]
            has_window = screening.has_candidate_window(
                shared, centre, matching.min_words, matching.min_identity
            )
            yield from (
                (new_signatures[i], batch[i])
                for i in compress(new_signatures, has_window)
            )

    def _aligned(self, row: dict, source_row: dict) -> chaining.Alignment | None:
        """Align two contexts at their shared seed and return the resulting passage, if any."""
        matching = self.matching
        size = self.matching.seed_words
        seed_pos = row["at"]
        words, source = (
            np.frombuffer(context["words"], WORD_CODE_DTYPE).tolist()
            for context in (row, source_row)
        )
        if _count_shared_bigrams(words, source) < matching.least_shared(2):
            return None
        seeds, source_seeds = (
            zip(*(sequence[step:] for step in range(size)))
            for sequence in (words, source)
        )
        source_positions = dict(zip(source_seeds, range(len(source))))
        matches = {
            position: source_positions[seed]
            for position, seed in enumerate(seeds)
            if seed in source_positions
        }
        runs = chaining.merge_matches_into_runs(
            sorted((matches | {seed_pos: source_row["at"]}).items()), size, size
        )
        seed_run = max(
            run
            for run in runs
            if run.source_start - source_row["at"] == run.start - seed_pos <= 0
        )
        chain = next(
            chain
            for chain in chaining.chains(runs, matching.gap_cost)
            if seed_run in chain
        )
        limits = matching.min_words, matching.max_edits
        if len(chain) == 1 and chaining.is_dead_end(seed_run, words, source, *limits):
            return None
        segments = chaining.align(
            chain, words, source, matching.reach, matching.max_gap_edits
        )
        cores = [
            segment for segment in segments if segment.start <= seed_pos < segment.end
        ]
        for core in dict.fromkeys([*cores, seed_run.as_alignment()]):
            if extended := matching.passage_around(core, words, source):
                return extended
        return None

    def _passages(
        self, row: dict, query_words: np.ndarray, has_enough_bigrams: np.ndarray
    ) -> Iterator[tuple]:
        """Yield passages that add coverage to a context, using only sources with enough shared bigrams."""
        covered = np.frombuffer(row["covered"], bool).copy()
        seen_signatures = set()
        while not (suffix_covered := covered[row["at"] :]).all():
            candidates = self._candidates(row, covered)
            if not len(candidates := candidates[has_enough_bigrams[candidates]]):
                return
            for signature, candidate in self._promising(
                query_words, int(suffix_covered.argmin()) + 1, candidates
            ):
                if signature in seen_signatures:
                    continue
                seen_signatures.add(signature)
                passage = self._aligned(row, source_row := self.rows[candidate])
                if passage and not covered[passage.start : passage.end].all():
                    covered[passage.start : passage.end] = True
                    offsets = (
                        row["offset"],
                        row["offset"],
                        source_row["offset"],
                        source_row["offset"],
                    )
                    yield source_row["doc_id"], *map(
                        sum, zip(passage, offsets)
                    ), passage.identity
                    break
            else:
                return

    def search(
        self, rows: list[dict], counter: screening.SharedBigramCounter
    ) -> Iterator[tuple]:
        """Yield (doc_id, text_hash, passages) for each query context that gains coverage from earlier sources.

        Few contexts share enough bigrams with any source to form a passage. Only those are
        looked up in the index.
        """
        n_earlier = np.array([bisect_left(self.ids, row["doc_id"]) for row in rows])
        centred = b"".join(self._centred(row, b"\xff") for row in rows)
        words = np.frombuffer(centred, WORD_CODE_DTYPE).reshape(len(rows), self.width)
        source_bigrams = self.pairs[: n_earlier.max()]
        has_enough_bigrams = counter.shared(
            screening.hash_bigram_occurrences(words), source_bigrams
        ) >= self.matching.least_shared(2)
        has_enough_bigrams &= np.arange(len(source_bigrams)) < n_earlier[:, None]
        for row, query_words, source_mask in compress(
            zip(rows, words, has_enough_bigrams), has_enough_bigrams.any(axis=1)
        ):
            if not len(self._not_met_before(row, np.flatnonzero(source_mask))):
                continue
            if passages := _select_minimal_cover(
                list(self._passages(row, query_words, source_mask))
            ):
                yield row["doc_id"], row["text_hash"], passages


def _search_seed_contexts(
    matching: MatchConfig, rows: Iterator[dict]
) -> Iterator[tuple]:
    """Search each consecutive (seed, shard) group. Its source contexts must precede its query contexts."""
    counter = screening.SharedBigramCounter(
        4 * matching.min_words + matching.seed_words
    )
    for _, group in groupby(rows, itemgetter("seed", "share")):
        unique_sources = {}
        for is_source, contexts in groupby(group, lambda row: row["covered"] is None):
            if is_source:
                for row in contexts:
                    unique_sources.setdefault((row["at"], row["words"]), row)
            elif unique_sources:
                index = _SeedContextIndex(matching, list(unique_sources.values()))
                while batch := list(islice(contexts, counter.AT_ONCE)):
                    yield from index.search(batch, counter)


def _explode_seed_occurrences(
    only_open: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per match, flagging whether it is unresolved (``open``) and starts a run (``leads``)."""
    for batch in batches:
        (positions, _, offsets), (unresolved, unresolved_offsets) = (
            _unpack_match_positions(batch),
            flatten_lists(batch["open"]),
        )
        origins = unpack_records(batch["origins"], _ORIGIN)[0]
        source_ids = origins["source_id"].copy()
        source_positions = positions + origins["shift"]
        rows = offsets_to_row_indices(offsets)
        is_unresolved, continues_run = np.zeros((2, len(positions)), bool)
        is_unresolved[
            (rows << 32 | positions).searchsorted(
                offsets_to_row_indices(unresolved_offsets) << 32 | unresolved
            )
        ] = True
        is_contiguous = (
            (np.diff(rows) == 0)
            & (np.diff(positions) == 1)
            & (np.diff(source_ids) == 0)
            & ~np.diff(is_unresolved)
        )
        # A seed that always follows the same seed would only produce duplicate candidate pairs.
        continues_run[1:] = is_contiguous & (np.diff(source_positions) == 1)
        # A run of one repeated word has the same seed at every position, so only its endpoints are aligned.
        is_same_seed = np.concatenate(
            [[False], is_contiguous & (np.diff(source_positions) == 0), [False]]
        )
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            "place": positions,
            "open": is_unresolved,
            "leads": ~continues_run,
        }
        columns |= {"source_id": source_ids, "source_place": source_positions}
        keep_mask = ~(is_same_seed[:-1] & is_same_seed[1:])
        yield pa.record_batch(columns).filter(
            pa.array(keep_mask & is_unresolved if only_open else keep_mask)
        )


def _find_unresolved_seed_occurrences(
    matched: DataFrame, aligned: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the matches of all seeds that are unresolved in at least one document."""

    def explode_occurrences(documents: DataFrame, only_open: bool = False) -> DataFrame:
        schema = "doc_id long, place int, open boolean, leads boolean, source_id long, source_place int"
        matches = documents.mapInArrow(
            partial(_explode_seed_occurrences, only_open), schema
        )
        origin_columns = "source_id", "source_place"
        return matches.withColumn("seed", F.xxhash64(*origin_columns)).drop(
            *origin_columns
        )

    with scratch_tables(matched.sparkSession) as materialize_temp:
        doc_matches = matched.select("doc_id", "seen", "origins")
        doc_matches = materialize_temp(
            doc_matches.join(aligned.select("doc_id", "open"), "doc_id", "left")
        )
        unresolved_seeds = materialize_temp(
            explode_occurrences(doc_matches.where(F.size("open") > 0), only_open=True)
            .select("seed")
            .distinct()
        )
        return materialize(
            join_lookup(
                explode_occurrences(doc_matches),
                unresolved_seeds,
                ["seed"],
                spread_by=["doc_id"],
            )
        )


def _collect_seeds_by_document(occurrences: DataFrame, seeds: DataFrame) -> DataFrame:
    """Collect ``seeds`` per document, skipping documents after the last one in which a seed is unresolved."""
    occurrences = join_lookup(
        occurrences,
        seeds.select("seed", "last_open", "shares"),
        ["seed"],
        spread_by=["doc_id"],
    )
    by_document = occurrences.where(F.col("doc_id") <= F.col("last_open")).groupBy(
        "doc_id"
    )
    return by_document.agg(
        F.collect_list(F.struct("seed", "shares", "place", "open")).alias("seeds")
    )


def _with_encoded_words(
    listed: DataFrame, texts: DataFrame, encode: Callable, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return ``listed`` joined to the encoded texts, and the number of contexts its seeds produce."""
    n_contexts = (
        listed.select(F.inline("seeds"))
        .selectExpr("sum(1 + if(open, shares, 0))")
        .first()[0]
        or 0
    )
    encoded = encode(
        texts.join(broadcast_if_small(listed.select("doc_id")), "doc_id", "semi")
    )
    return materialize(encoded.join(listed, "doc_id")), n_contexts


def _filter_seeds_for_pass(documents: DataFrame, is_in_pass: Callable) -> DataFrame:
    filtered = documents.withColumn(
        "seeds", F.filter("seeds", lambda occurrence: is_in_pass(occurrence["seed"]))
    )
    return filtered.where(F.size("seeds") > 0)


def _filter_candidate_seeds(
    occurrences: DataFrame,
    seeds: DataFrame,
    texts: DataFrame,
    matching: MatchConfig,
    pass_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return seeds that pass the sketch prefilter, with their ``last_open``. Multi-shard seeds bypass it."""
    radius = 2 * matching.min_words
    min_bigrams = matching.least_shared(2)

    def compute_sketches(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", sketches.sketch("text").alias("sketch"))

    with scratch_tables(texts.sparkSession) as materialize_temp:
        seeds_by_doc = materialize_temp(
            _collect_seeds_by_document(occurrences, seeds.where("shares = 1"))
        )
        documents, n_contexts = _with_encoded_words(
            seeds_by_doc, texts, compute_sketches, materialize_temp
        )

        def prefilter(is_in_pass: Callable) -> DataFrame:
            pass_documents = _filter_seeds_for_pass(documents, is_in_pass)
            return sketches.find_candidate_seeds(
                pass_documents, matching.seed_words, radius, min_bigrams, n_contexts
            )

        candidates = _run_in_passes(
            prefilter,
            n_contexts * (2 * radius + matching.seed_words),
            pass_bytes,
            materialize,
        )
    sharded_seeds = seeds.where("shares > 1").select("seed", "last_open", "shares")
    return sharded_seeds.unionByName(candidates.withColumn("shares", F.lit(1)))


def _align_unresolved_seeds(
    matched: DataFrame,
    aligned: DataFrame,
    texts: DataFrame,
    matching: MatchConfig,
    pass_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Align unresolved seeds with their earlier occurrences, except the first, which chaining already checked."""
    with scratch_tables(texts.sparkSession) as materialize_temp:
        occurrences = _find_unresolved_seed_occurrences(
            matched, aligned, materialize_temp
        )
        seeds = occurrences.groupBy("seed").agg(
            F.bool_or("leads").alias("leads"),
            F.min("doc_id").alias("earliest"),
            F.max(F.when(F.col("open"), F.col("doc_id"))).alias("last_open"),
            F.ceil(F.count("*") / _HOLDERS_PER_SHARE).cast("int").alias("shares"),
        )
        seeds = materialize_temp(
            seeds.where(F.col("leads") & (F.col("earliest") < F.col("last_open")))
        )
        seeds = _filter_candidate_seeds(
            occurrences, seeds, texts, matching, pass_bytes, materialize_temp
        )
        seeds_by_doc = materialize_temp(
            _collect_seeds_by_document(occurrences, seeds).join(
                aligned.select("doc_id", "passages"), "doc_id", "left"
            )
        )
        documents, n_contexts = _with_encoded_words(
            seeds_by_doc, texts, _coded, materialize
        )

    def search(is_in_pass: Callable) -> DataFrame:
        return _searched_wave(_filter_seeds_for_pass(documents, is_in_pass), matching)

    context_bytes = (
        4 * matching.min_words + matching.seed_words
    ) * WORD_CODE_DTYPE.itemsize
    return _run_in_passes(search, n_contexts * context_bytes, pass_bytes, materialize)


def _searched_wave(documents: DataFrame, matching: MatchConfig) -> DataFrame:
    """Repartition the seed contexts by seed and shard, and search them for passages."""
    contexts = _map_rows(documents, partial(_extract_seed_contexts, matching), _CONTEXT)
    # Copy -1 is a source in one shard. Unresolved contexts are also replicated to every shard as queries.
    copies = F.sequence(
        F.lit(-1), F.when(F.col("covered").isNull(), -1).otherwise(F.col("shares") - 1)
    )
    is_query = F.col("copy") >= 0
    shard = F.when(is_query, F.col("copy")).otherwise(
        F.pmod(F.xxhash64("words"), F.col("shares"))
    )
    partitioned = (
        contexts.withColumn("copy", F.explode(copies))
        .withColumns({"share": shard, "covered": F.when(is_query, F.col("covered"))})
        .repartition(get_shuffle_partitions(documents.sparkSession), "seed", "share")
        .sortWithinPartitions("seed", "share", "copy", "doc_id", "offset", "at")
    )
    results = _map_rows(partitioned, partial(_search_seed_contexts, matching), _FOUND)
    return results.select("doc_id", "text_hash", F.inline("passages"))


def _merge_windows_into_passages(matches: DataFrame, min_words: int) -> DataFrame:
    """Merge matching windows that are consecutive in both documents."""
    matches = matches.where(F.col("doc_id") != F.col("source_id"))
    diagonal = ["doc_id", "source_id", F.col("place") - F.col("source_place")]
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy(*diagonal).orderBy("place")
    )
    bounds = [F.min("place"), F.max("place") + min_words]
    bounds += [F.min("source_place"), F.max("source_place") + min_words]
    merged = matches.withColumn("stretch", run_id).groupBy(*diagonal, "stretch")
    merged = merged.agg(*(bound.alias(name) for bound, name in zip(bounds, _BOUNDS)))
    return merged.select("doc_id", "source_id", *_BOUNDS, F.lit(1.0).alias("identity"))


def _drop_covered_passages(passages: DataFrame, min_words: int) -> DataFrame:
    """Drop passages covered by others. A run of one repeated word would otherwise yield a passage per word.

    Among passages that start in the same bucket of ``min_words`` words, the first and last cover the rest.
    """
    tiebreakers = F.desc("identity"), "source_id", "source_start", "source_end"
    window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), *tiebreakers)
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    uncontained = passages.withColumn("reached", F.zeroifnull(prev_max_end)).where(
        F.col("end") > F.col("reached")
    )
    bucket = F.floor(F.col("start") / min_words)
    is_inner = F.coalesce(
        F.lag(bucket).over(window) == F.lead(bucket).over(window), F.lit(False)
    )
    return (
        uncontained.withColumn("inner", is_inner)
        .where(~F.col("inner"))
        .select(*passages.columns)
    )


def _prepare_texts(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return one valid text per id, and the total size of the texts in bytes.

    The texts are read many times, so UTF-8 is validated once here and repaired only if any text is invalid.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    texts = documents.select(F.col("doc_id").cast("long"), text).where(
        F.col("doc_id").isNotNull()
    )
    n_bytes, is_valid = texts.agg(
        F.sum(F.octet_length("text")), F.bool_and(F.is_valid_utf8("text"))
    ).first()
    return (
        deduplicate_by_id(texts if is_valid else select_id_and_text(texts)),
        n_bytes or 0,
    )


def find_repeated_passages(
    documents: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the passages of each ``text`` that also appear in a document with a smaller ``doc_id``.

    Text is split on ASCII whitespace, with A to Z lowercased. Each output row has ``doc_id``, the
    ``text_hash`` of its text, word positions ``start`` and ``end`` (zero-based, end exclusive), the matching
    positions in ``source_id``, and the alignment's ``identity``. Passages may overlap. Exact duplicates are
    fully covered; near duplicates are aligned from any one of their unedited seeds and end in matching words.

    Repeats within a single document are ignored. Null, empty and short texts have no passages, and rows
    with a null id are skipped. For duplicate ids, only the smallest text is used. Empty input
    produces an empty DataFrame, and other columns are ignored.
    """
    if matching.min_words < 1 or not 0 < matching.min_identity <= 1:
        raise ValueError(
            "A passage needs at least one word, and an identity above 0 and at most 1"
        )
    use_small_arrow_batches(documents.sparkSession)
    texts, text_bytes = _prepare_texts(documents)
    pass_bytes = max(text_bytes // 2, _MIN_WAVE_BYTES)
    with scratch_tables(documents.sparkSession) as materialize:
        matched = _match_documents(texts, matching, text_bytes, materialize)
        aligned = _align_all_chains(matched, texts, matching, pass_bytes, materialize)
        windows = _find_repeated_seeds(
            aligned.select("doc_id", F.inline("windows")), materialize
        )
        exact_passages = _merge_windows_into_passages(windows, matching.min_words)
        exact_passages = exact_passages.join(
            aligned.select("doc_id", "text_hash"), "doc_id"
        )
        passages = aligned.select(
            "doc_id", "text_hash", F.inline("passages")
        ).unionByName(exact_passages)
        fallback_passages = _align_unresolved_seeds(
            matched, aligned, texts, matching, pass_bytes, materialize
        )
        return stored(
            _drop_covered_passages(
                passages.unionByName(fallback_passages), matching.min_words
            )
        )


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]
) -> str:
    parts, cursor = [], 0
    for start, end in spans:
        left = ends[start - 1] if start else 0
        right = starts[end] if end < len(starts) else len(text)
        before = text[left : starts[start]]
        after = text[ends[end - 1] : right]
        separator = after if b"\n" in after else before
        parts += [text[cursor:left], separator if start and end < len(starts) else b""]
        cursor = right
    return b"".join([*parts, text[cursor:]]).decode()


def _remove_batch_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    results, flat_passages = [], passages.flatten()
    bounds = zip(
        python_values(flat_passages.field("start")),
        python_values(flat_passages.field("end")),
    )
    for text, count in zip(
        *map(python_values, (texts.cast(pa.large_binary()), passages.value_lengths()))
    ):
        if count is None:
            results.append((None, 0))
            continue
        spans = merge_spans(list(islice(bounds, count)))
        results.append(
            (
                _remove_spans(text, *find_word_spans(text), spans),
                sum(end - start for start, end in spans),
            )
        )
    return pa.array(
        results, pa.struct({"text": pa.string(), "n_removed_words": pa.int64()})
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove :func:`find_repeated_passages` results from ``text``, and add ``passages`` and ``n_removed_words``.

    The whitespace on one side of a passage is preserved, preferring a line break. Texts without
    passages, including nulls, are unchanged; fully duplicated texts become empty. Identical rows get
    identical results. Other columns pass through, but any named like an output column are overwritten.
    """
    fields = F.struct(
        "start", "end", "source_id", "source_start", "source_end", "identity"
    )
    by_text = passages.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(fields)).alias("passages")
    )
    match_column = unique_column_name(documents, "found")
    cleaned_column = unique_column_name(documents, "cut")
    row_bytes = 64 * F.size("passages").cast("long")
    by_text = broadcast_if_small(by_text, row_bytes).select(
        F.struct("*").alias(match_column)
    )

    def get_match_field(field: str) -> Column:
        return F.col(match_column)[field]

    join_condition = (F.col("doc_id") == get_match_field("doc_id")) & (
        F.xxhash64(sanitize_text()) == get_match_field("text_hash")
    )
    remove_udf = F.arrow_udf(
        _remove_batch_passages, "text string, n_removed_words long"
    )
    output_columns = {
        "text": F.coalesce(F.col(cleaned_column)["text"], "text"),
        "n_removed_words": F.col(cleaned_column)["n_removed_words"],
        "passages": F.coalesce(get_match_field("passages"), F.array()),
    }
    return (
        documents.join(by_text, join_condition, "left")
        .withColumn(
            cleaned_column,
            remove_udf(
                F.when(get_match_field("passages").isNotNull(), sanitize_text()),
                get_match_field("passages"),
            ),
        )
        .withColumns(output_columns)
        .drop(match_column, cleaned_column)
    )
