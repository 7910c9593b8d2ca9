"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def words(text, fold_case=True):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        text.translate(_ASCII_LOWERCASE_TABLE) if fold_case else text,
    )


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def shingles(text, size):
    tokens = words(text)
    return set(windows(tokens, min(size, len(tokens)))) if tokens else set()


def components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_groups(texts, size):
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left and 0.79 * len(left) <= len(right) <= 1.26 * len(left)
        if 100 * (overlap := len(left & right))
        >= 80 * (len(left) + len(right) - overlap)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), group)
        for doc_id, group in components(shingle_sets, edges).items()
    }


def find_duplicate_word_positions(texts, size=50):
    """Return each document's word positions covered by windows that also occur in a document with a lower id."""
    seen, positions = set(), {}
    for doc_id in sorted(texts):
        hashes = list(map(hash, windows(words(texts[doc_id]), size)))
        positions[doc_id] = {
            i + offset
            for i, window in enumerate(hashes)
            if window in seen
            for offset in range(size)
        }
        seen.update(hashes)
    return positions


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def quality_counts(text):
    text = text or ""
    tokens = words(text, fold_case=False)
    lines = [line for line in text.split("\n") if words(line)]
    window_counts = Counter(windows(tokens, 5))
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows(tokens, 5))
        if window_counts[window] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_contamination(texts, items):
    """Return each document's word count, matched word count and sorted matching benchmark item ids."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        tokens = alphanumeric_words(text)
        for window in windows(tokens, min(13, len(tokens))) if tokens else ():
            inverted_index[window].add(item_id)
    results = {}
    window_sizes = set(map(len, inverted_index))
    for doc_id, text in texts.items():
        tokens = alphanumeric_words(text)
        hits = [
            (start, window)
            for size in window_sizes
            for start, window in enumerate(windows(tokens, size))
            if window in inverted_index
        ]
        hit_positions = {
            start + offset for start, window in hits for offset in range(len(window))
        }
        item_ids = {
            str(item)
            for _, window in hits
            for item in inverted_index[window]
            if item is not None
        }
        results[doc_id] = len(tokens), len(hit_positions), sorted(item_ids)
    return results


def compute_cross_entropies(background, target, order, word_prior, context_prior):
    """Return each background document's leave-one-out cross-entropy (bits per token) under both models."""

    def extract_ngrams(text):
        tokens = [None, *words(text), None]
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(min(order, i + 1))]
            for i in range(1, len(tokens))
        ]

    def count_ngrams(texts):
        return Counter(
            ngram
            for text in texts
            for token_ngrams in extract_ngrams(text)
            for ngram in token_ngrams
        )

    def count_tokens(counts):
        return sum(count for ngram, count in counts.items() if len(ngram) == 1)

    models = [
        (corpus, count_ngrams(corpus.values())) for corpus in (target, background)
    ]
    token_totals = [count_tokens(counts) for _, counts in models]
    vocab_size = len(
        {ngram for _, counts in models for ngram in counts if len(ngram) == 1}
    )
    entropies = defaultdict(list)
    for (corpus, counts), n_tokens in zip(models, token_totals):
        scale = token_totals[0] / max(n_tokens, 1)
        for doc_id, text in background.items():
            doc_counts = count_ngrams([text] if doc_id in corpus else [])
            total = (
                scale * (n_tokens - count_tokens(doc_counts)) + word_prior * vocab_size
            )
            bits = []
            for unigram, *higher_order_ngrams in extract_ngrams(text):
                prob = (
                    scale * (counts[unigram] - doc_counts[unigram]) + word_prior
                ) / total
                for ngram in higher_order_ngrams:
                    context_total = (
                        scale * (counts[ngram[:-1]] - doc_counts[ngram[:-1]])
                        + context_prior
                    )
                    prob = (
                        scale * (counts[ngram] - doc_counts[ngram])
                        + context_prior * prob
                    ) / context_total
                bits.append(-math.log2(prob))
            entropies[doc_id].append(sum(bits) / len(bits))
    return entropies
