"""Prune seeds whose occurrences share too few bigrams to form a passage, using one-byte-per-word sketches.

The number of chance phrase matches grows faster than the corpus. Equal words hash to equal bytes, so a sketch
can only overestimate the overlap between two texts and never causes false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartwise.llm.batches import sizes_to_offsets, pack_records, unpack_records
from cartwise.llm.screening import SharedBigramCounter, hash_bigram_occurrences
from cartwise.llm.words import offsets_to_row_indices, pack_words
from cartwise.session import get_shuffle_partitions

_SKETCH_DTYPE = np.dtype("u1")
_CONTEXTS_PER_GROUP = 8_192
_GROUPS_PER_TASK = 16
_CANDIDATE_SEED_SCHEMA = pa.schema({"seed": pa.int64(), "last_open": pa.int64()})


def _encode_words_as_bytes(texts: pa.Array) -> pa.Array:
    return pack_words(texts, lambda hashes: np.maximum(hashes.astype(_SKETCH_DTYPE), 1))


def sketch(text_column: str) -> Column:
    """Hash each word of a text column to one byte. Zero is reserved for padding at either end of a text."""
    return F.arrow_udf(_encode_words_as_bytes, "binary")(text_column)


def _extract_seed_contexts(
    seed_words: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches, seeds = batch["sketch"].to_pylist(), batch["seeds"].flatten()
        rows = offsets_to_row_indices(
            sizes_to_offsets(batch["seeds"].value_lengths().to_numpy())
        )
        starts = (
            sizes_to_offsets([len(codes) + reach for codes in sketches])[rows]
            + seeds.field("place").to_numpy()
        )
        padded = np.frombuffer(bytes(reach).join([b"", *sketches, b""]), _SKETCH_DTYPE)
        for offset in range(0, len(rows), _CONTEXTS_PER_GROUP):
            chunk = slice(offset, offset + _CONTEXTS_PER_GROUP)
            words = sliding_window_view(padded, 2 * reach + seed_words)[starts[chunk]]
            columns = {name: seeds.field(name)[chunk] for name in ("seed", "open")}
            columns["doc_id"] = batch["doc_id"].take(rows[chunk])
            yield pa.record_batch(
                columns | {"words": pack_records(words, np.arange(len(words) + 1))}
            )


def _encode_bigrams(words: np.ndarray) -> np.ndarray:
    return words[:, :-1].astype(np.uint16) << 8 | words[:, 1:]


def _find_last_candidate(
    min_shared: int,
    ids: np.ndarray,
    is_open: np.ndarray,
    words: np.ndarray,
    table: np.ndarray,
) -> int | None:
    """Return the id of the last open occurrence sharing ``min_shared`` bigrams with an earlier document, if any.

    The inputs are one seed's occurrences, sorted by id. ``table`` is a zeroed scratch buffer. Each of its
    entries packs several counters, so a single sum covers several open contexts.
    """
    bigrams = _encode_bigrams(words)
    counters = table.view(np.min_scalar_type(bigrams.shape[1])).reshape(len(table), -1)
    open_rows = np.flatnonzero(is_open)[::-1]
    chunk_size = counters.shape[1]
    for offset in range(0, len(open_rows), chunk_size):
        chunk = open_rows[offset : offset + chunk_size]
        query_bigrams = bigrams[chunk].astype(np.intp)
        counters[query_bigrams, np.arange(len(chunk))[:, None]] = query_bigrams > 0
        shared_counts = (
            table.take(bigrams[: chunk[0]])
            .sum(axis=1)
            .view(counters.dtype)
            .reshape(-1, chunk_size)
        )
        table[query_bigrams] = 0
        is_match = (shared_counts[:, : len(chunk)] >= min_shared) & (
            ids[: chunk[0], None] < ids[chunk]
        )
        for i in is_match.any(axis=0).nonzero()[0]:
            # Recheck as a multiset intersection: a bigram counts only as often as it occurs in both contexts.
            query = words[chunk[i]].astype(np.uint32)
            sources = words[: chunk[0]][is_match[:, i]].astype(np.uint32)
            is_query_bigram = np.zeros(len(table), bool)
            is_query_bigram[hash_bigram_occurrences(query[query > 0])] = True
            if (
                is_query_bigram.take(hash_bigram_occurrences(sources)).sum(axis=1).max()
                >= min_shared
            ):
                return int(ids[chunk[i]])
    return None


def _screen_seed_group(min_shared: int, group: pa.Table) -> pa.Table:
    """Return a group's candidate seeds. Most seeds are rare, so the first bigram count is batched across seeds."""
    group = group.sort_by([("seed", "ascending"), ("doc_id", "ascending")])
    seeds, ids, is_open = (
        group[name].to_numpy() for name in ("seed", "doc_id", "open")
    )
    words = unpack_records(group["words"], _SKETCH_DTYPE)[0].reshape(len(group), -1)
    table = np.zeros(1 << 16, "u8")
    bigrams = _encode_bigrams(words)
    counter = SharedBigramCounter(words.shape[1])
    seed_starts = seeds.searchsorted(seeds)
    pending = np.flatnonzero(is_open & (ids > ids[seed_starts]))
    last_open_by_seed = {}
    while len(pending):
        pending, chunk = pending[: -counter.AT_ONCE], pending[-counter.AT_ONCE :]
        # Padding must not count as a match, so replace it with a bigram the context already contains.
        queries = bigrams[chunk]
        source_slice = slice(seed_starts[chunk[0]], chunk[-1])
        is_match = (
            counter.shared(
                np.where(queries > 0, queries, queries.max(axis=1)[:, None]),
                bigrams[source_slice],
            )
            >= min_shared
        )
        is_match &= (seeds[source_slice] == seeds[chunk, None]) & (
            ids[source_slice] < ids[chunk, None]
        )
        has_match = is_match.any(axis=1)
        for start in sorted(set(seed_starts[chunk[has_match]].tolist())):
            is_candidate = has_match & (seed_starts[chunk] == start)
            rows = np.union1d(
                chunk[is_candidate],
                source_slice.start + np.flatnonzero(is_match[is_candidate].any(axis=0)),
            )
            last_id = _find_last_candidate(
                min_shared,
                ids[rows],
                np.isin(rows, chunk[is_candidate]),
                words[rows],
                table,
            )
            if last_id is not None:
                last_open_by_seed[int(seeds[start])], pending = (
                    last_id,
                    pending[: pending.searchsorted(start)],
                )
    return pa.table(
        [list(last_open_by_seed), list(last_open_by_seed.values())],
        schema=_CANDIDATE_SEED_SCHEMA,
    )


def find_candidate_seeds(
    documents: DataFrame,
    seed_words: int,
    reach: int,
    min_shared: int,
    n_occurrences: int,
) -> DataFrame:
    """Find each ``seed`` with an open occurrence that may share ``min_shared`` bigrams with an earlier one.

    ``documents`` needs ``doc_id``, a :func:`sketch` column and ``seeds``, an array of structs with ``seed``,
    ``place`` and an ``open`` flag. Bigrams are counted within ``reach`` words of the seed, and ``last_open``
    is the largest qualifying document id. All occurrences of a seed must fit in one task. ``n_occurrences``
    is only used to choose the number of tasks.
    """
    min_tasks = n_occurrences // (_CONTEXTS_PER_GROUP * _GROUPS_PER_TASK)
    n_tasks = max(get_shuffle_partitions(documents.sparkSession), min_tasks)
    schema = "seed long, open boolean, doc_id long, words binary"
    return (
        documents.mapInArrow(partial(_extract_seed_contexts, seed_words, reach), schema)
        .withColumn("group", F.pmod(F.hash("seed"), F.lit(n_tasks * _GROUPS_PER_TASK)))
        .repartition(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _screen_seed_group(min_shared, group),
            from_arrow_schema(_CANDIDATE_SEED_SCHEMA),
        )
    )
