"""Join every word k-mer (seed) in a corpus to its first occurrence, without shuffling one row per word.

Each task reads its texts in blocks. A seed's first occurrence in a block is sent to that seed's shard, packed
with the block's other seeds for the shard at about nine bytes each. The shard then picks the first across blocks.
Occurrences in the block's other documents are matched to it by a salted join, so frequent seeds do not skew shards.
Matches are also packed for the shuffle back to their documents, where a seed repeated within a document
inherits the match of its first position.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from cartwise.llm.batches import (
    sizes_to_offsets,
    pack_records,
    rebatch_by_text_bytes,
    unpack_records,
)
from cartwise.llm.frames import Materializer
from cartwise.llm.lookups import salted_join
from cartwise.llm.words import mix64, offsets_to_row_indices, split_words, window_hashes
from cartwise.session import get_shuffle_partitions

WORD_CODE_DTYPE = np.dtype("<u4")

_SEEDS_PER_BLOCK = 400_000
_SHARD_TEXT_BYTES = 4 << 20
_SHARDS_PER_TASK = 8
_GROUP_TEXT_BYTES = 2 << 20
# A seed's first occurrence in a block is unique (_ALONE), recurs only in the same document (_AGAIN), or recurs
# in another document (_SHARED). A later occurrence is either the first in another document (_REPEAT) or a
# duplicate of an earlier position in its own document (_ECHO).
_ALONE, _AGAIN, _SHARED, _REPEAT, _ECHO = range(5)
# A seed's most significant byte barely varies within a shard, so it is compressed along with the position.
_SEED_DTYPE = np.dtype([("rest", "V7"), ("highest", "u1")])
_POSITION_DTYPE = np.dtype(
    [("id_step", "<i8"), ("place", "<i4"), ("kind", "u1"), ("highest", "u1")]
)
_PACKED_SEEDS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "seeds": pa.binary(), "positions": pa.binary()}
)
_MATCH_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("source_id", "<i8"), ("place", "<i4"), ("source_place", "<i4")]
)
_MATCH_SCHEMA = pa.schema(
    {name: pa.from_numpy_dtype(_MATCH_DTYPE[name]) for name in _MATCH_DTYPE.names}
)
_PACKED_MATCHES_SCHEMA = pa.schema({"group": pa.int64(), "matches": pa.binary()})
_SHARD_RESULT_SCHEMA = pa.schema(
    [pa.field("seed", pa.int64()), *_MATCH_SCHEMA, *_PACKED_MATCHES_SCHEMA]
)


def _assign_partitions(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Map each hash to a partition using its lower 32 bits."""
    return (
        hashes.astype(np.uint32) * np.array([n_partitions], np.uint64) >> 32
    ).astype(np.min_scalar_type(n_partitions))


def _iter_seed_blocks(
    seed_words: int, wave: int, waves: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield one wave's seeds, document ids and word positions, in blocks of whole documents."""
    parts, n_seeds = [], 0
    for batch in rebatch_by_text_bytes(batches):
        words = split_words(batch["text"])
        seeds = window_hashes(words.hashes.astype(WORD_CODE_DTYPE), seed_words)
        positions = np.flatnonzero(_assign_partitions(seeds, waves) == wave)
        rows = offsets_to_row_indices(positions.searchsorted(words.bounds))
        in_bounds = positions + seed_words <= words.bounds[1:][rows]
        positions = positions[in_bounds]
        rows = rows[in_bounds]
        seeds = seeds[positions]
        parts.append(
            (seeds, batch["doc_id"].to_numpy()[rows], positions - words.bounds[rows])
        )
        n_seeds += len(seeds)
        if n_seeds >= _SEEDS_PER_BLOCK:
            block = list(map(np.concatenate, zip(*parts)))
            parts = []
            n_seeds = 0
            yield block
    if n_seeds:
        yield list(map(np.concatenate, zip(*parts)))


def _is_group_start(keys: np.ndarray) -> np.ndarray:
    """Flag the first element of each run of equal keys in a sorted array."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return is_start


def _find_duplicate_seeds(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicated seeds, grouped by seed, and a mask of each seed's first occurrence."""
    # Sorting values is much faster than argsort, so first rule out most seeds by their upper bits.
    index_bits = np.uint64(len(seeds).bit_length())
    keys = np.sort(
        seeds.view(np.uint64) >> index_bits << index_bits
        | np.arange(len(seeds), dtype=np.uint64)
    )
    is_start = _is_group_start(keys >> index_bits)
    candidates = (
        keys[~(is_start & np.roll(is_start, -1))] & np.uint64(2 ** int(index_bits) - 1)
    ).view(np.int64)
    by_seed = candidates[seeds[candidates].argsort(kind="stable")]
    is_start = _is_group_start(seeds[by_seed])
    duplicates = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
    is_start = is_start[duplicates]
    return np.sort(is_start.cumsum() << 32 | by_seed[duplicates]) & 0xFFFFFFFF, is_start


def _pack_seed_block(
    shards: int, seeds: np.ndarray, ids: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    if (ids[1:] < ids[:-1]).any():
        by_id = ids.argsort(kind="stable")
        seeds = seeds[by_id]
        ids = ids[by_id]
        positions = positions[by_id]
    dups, is_start = _find_duplicate_seeds(seeds)
    first_rows = dups[is_start]
    last_rows = dups[np.roll(is_start, -1)]
    is_new_doc = is_start | _is_group_start(ids[dups])
    kinds = np.full(len(seeds), _ALONE, np.uint8)
    shard_ids = _assign_partitions(seeds >> np.uint64(32), shards)
    kinds[dups] = np.where(is_new_doc, _REPEAT, _ECHO)
    kinds[first_rows] = np.where(ids[first_rows] == ids[last_rows], _AGAIN, _SHARED)
    shard_ids[dups[~is_start]] = _assign_partitions(
        mix64(ids[dups[~is_start]].view(np.uint64)), shards
    )
    # A within-document duplicate does not need its seed, so store the position it duplicates instead.
    seeds[dups[~is_new_doc]] = positions[dups[is_new_doc]][
        is_new_doc.cumsum()[~is_new_doc] - 1
    ]

    order = shard_ids.argsort(kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(_is_group_start(shard_ids[order]))
    records = np.empty(len(order), _POSITION_DTYPE)
    seeds = seeds[order].view(_SEED_DTYPE)
    records["place"], records["kind"] = positions[order], kinds[order]
    records["highest"] = seeds["highest"]
    records["id_step"][1:] = np.diff(ids)
    records["id_step"][starts] = ids[starts]
    # Consecutive position records share most of their bytes, so transpose them for better compression.
    record_bytes = records.view(np.uint8).reshape(-1, _POSITION_DTYPE.itemsize)
    codec = pa.Codec("zstd")
    columns = [
        shard_ids[order[starts]].astype(np.int64),
        pack_records(seeds["rest"], np.append(starts, len(order))),
        [
            codec.compress(shard_bytes.T.ravel(), asbytes=True)
            for shard_bytes in np.split(record_bytes, starts[1:])
        ],
    ]
    return pa.record_batch(columns, schema=_PACKED_SEEDS_SCHEMA)


def _pack_seed_blocks(
    blocks: Callable, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        yield _pack_seed_block(shards, *block)


def _unpack_shard(shard: pa.Table) -> tuple[np.ndarray, ...]:
    low_bytes, offsets = unpack_records(shard["seeds"], _SEED_DTYPE["rest"])
    codec, sizes = pa.Codec("zstd"), np.diff(offsets)
    byte_planes = [
        np.frombuffer(
            codec.decompress(packed, size * _POSITION_DTYPE.itemsize), np.uint8
        ).reshape(-1, size)
        for packed, size in zip(shard["positions"].to_pylist(), sizes.tolist())
    ]
    records = np.hstack(byte_planes).T.ravel().view(_POSITION_DTYPE)
    seeds = np.empty(len(low_bytes), _SEED_DTYPE)
    seeds["rest"], seeds["highest"] = low_bytes, records["highest"]
    cumulative_deltas = sizes_to_offsets(records["id_step"])
    ids = cumulative_deltas[1:] - cumulative_deltas[offsets[:-1]].repeat(sizes)
    return seeds.view(np.int64), ids, records["place"].copy(), records["kind"].copy()


def _pack_matches_by_group(groups: int, *fields: np.ndarray) -> pa.Table:
    """Pack matches, given as one array per field, into one row per document group."""
    group_ids = _assign_partitions(mix64(fields[0].view(np.uint64)), groups)
    order = group_ids.argsort(kind="stable")
    matches = np.empty(len(group_ids), _MATCH_DTYPE)
    for name, field in zip(_MATCH_DTYPE.names, fields, strict=True):
        matches[name] = field[order]
    starts = np.flatnonzero(_is_group_start(group_ids[order]))
    columns = group_ids[order[starts]].astype(np.int64), pack_records(
        matches, np.append(starts, len(order))
    )
    return pa.table(list(columns), schema=_PACKED_MATCHES_SCHEMA)


def _pack_matches(
    groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _pack_matches_by_group(
            groups, *(batch[name].to_numpy() for name in _MATCH_DTYPE.names)
        ).to_batches()


def _match_shard(groups: int, shard: pa.Table) -> pa.Table:
    """Return a shard's packed matches, plus its rows for both sides of the salted join.

    Unresolved repeats have a null ``source_id``, and the sources that repeats join to have a null ``doc_id``.
    Within-document duplicates, and first occurrences that may have them, are packed as self-matches.
    """
    seeds, ids, positions, kinds = _unpack_shard(shard)
    block_first_rows = np.flatnonzero(kinds < _REPEAT)
    dups, is_start = _find_duplicate_seeds(seeds[block_first_rows])
    dups = block_first_rows[dups]
    group_indices = is_start.cumsum() - 1
    is_first = (
        ids[dups]
        == np.minimum.reduceat(ids[dups], np.flatnonzero(is_start))[group_indices]
    )
    source_rows = np.arange(len(seeds))
    is_match = (kinds == _SHARED) | (kinds == _ECHO)
    source_rows[dups] = dups[is_first][group_indices]
    is_match[dups] = ~is_first | (kinds[dups] != _ALONE)

    match_rows = np.flatnonzero(is_match)
    repeat_rows = np.flatnonzero(kinds == _REPEAT)
    source_positions = np.where(
        kinds[match_rows] == _ECHO,
        seeds[match_rows],
        positions[source_rows[match_rows]],
    )
    lookup_rows = np.unique(source_rows[kinds == _SHARED])
    parts = [
        _SHARD_RESULT_SCHEMA.empty_table(),
        _pack_matches_by_group(
            groups,
            ids[match_rows],
            ids[source_rows[match_rows]],
            positions[match_rows],
            source_positions,
        ),
        pa.table(
            {
                "seed": seeds[repeat_rows],
                "doc_id": ids[repeat_rows],
                "place": positions[repeat_rows],
            }
        ),
        pa.table(
            {
                "seed": seeds[lookup_rows],
                "source_id": ids[lookup_rows],
                "source_place": positions[lookup_rows],
            }
        ),
    ]
    return pa.concat_tables(parts, promote_options="default").combine_chunks()


def group_seed_matches(
    texts: DataFrame,
    seed_words: int,
    text_bytes: int,
    materialize: Materializer,
    waves: int = 1,
) -> GroupedData:
    """Return packed seed matches in groups that each cover a few megabytes of documents.

    See :func:`find_seed_matches` for the arguments. Decode each group with :func:`unpack_matches`.
    """
    n_tasks = max(
        get_shuffle_partitions(texts.sparkSession),
        text_bytes // (_SHARD_TEXT_BYTES * _SHARDS_PER_TASK),
    )
    n_groups = max(n_tasks, text_bytes // _GROUP_TEXT_BYTES)
    schema = from_arrow_schema(_SHARD_RESULT_SCHEMA)

    def match_wave(wave: int) -> DataFrame:
        pack = partial(
            _pack_seed_blocks,
            partial(_iter_seed_blocks, seed_words, wave, waves),
            n_tasks * _SHARDS_PER_TASK,
        )
        shards = texts.mapInArrow(
            pack, from_arrow_schema(_PACKED_SEEDS_SCHEMA)
        ).repartition(n_tasks, "shard")
        return materialize(
            shards.groupBy("shard").applyInArrow(
                lambda shard: _match_shard(n_groups, shard), schema
            )
        )

    shard_results = reduce(lambda acc, df: acc.union(df), map(match_wave, range(waves)))
    repeats = shard_results.where("doc_id IS NOT NULL").select(
        "seed", "doc_id", "place"
    )
    sources = shard_results.where("source_id IS NOT NULL").select(
        "seed", "source_id", "source_place"
    )
    joined = salted_join(repeats, sources, ["seed"], spread_by=["doc_id"]).drop("seed")
    packed = joined.mapInArrow(
        partial(_pack_matches, n_groups), from_arrow_schema(_PACKED_MATCHES_SCHEMA)
    )
    packed = packed.union(
        shard_results.where("matches IS NOT NULL").select(*_PACKED_MATCHES_SCHEMA.names)
    )
    return packed.repartition(n_tasks, "group").groupBy("group")


def unpack_matches(group: pa.Table) -> dict[str, np.ndarray]:
    """Unpack one group from :func:`group_seed_matches` into columns sorted by ``doc_id`` and ``place``."""
    matches = unpack_records(group["matches"], _MATCH_DTYPE)[0]
    keys = np.unique(matches["doc_id"], return_inverse=True)[1] << 32 | matches["place"]
    order = keys.argsort()
    keys, (ids, source_ids, positions, source_positions) = keys[order], (
        matches[name][order] for name in _MATCH_DTYPE.names
    )
    match_rows = np.arange(len(keys))
    has_source = ids != source_ids
    within_doc_dups = np.flatnonzero(~has_source & (positions != source_positions))
    first_keys = (
        keys[within_doc_dups]
        - positions[within_doc_dups]
        + source_positions[within_doc_dups]
    )
    match_rows[within_doc_dups] = keys.searchsorted(first_keys)
    has_source[within_doc_dups] = keys[match_rows[within_doc_dups]] == first_keys
    match_rows = match_rows[has_source]
    return dict(
        zip(
            _MATCH_DTYPE.names,
            (
                ids[has_source],
                source_ids[match_rows],
                positions[has_source],
                source_positions[match_rows],
            ),
        )
    )


def find_seed_matches(
    texts: DataFrame,
    seed_words: int,
    text_bytes: int,
    materialize: Materializer,
    waves: int = 1,
) -> DataFrame:
    """For each k-mer shared by several documents, match its occurrences in later documents to the first one.

    ``doc_id`` must be unique. ``text_bytes``, the total text size, is only used to choose the number of shards.
    Each of the ``waves`` scans the texts and shuffles a subset of the seeds, so only that subset is on disk.
    """
    groups = group_seed_matches(texts, seed_words, text_bytes, materialize, waves)
    return groups.applyInArrow(
        lambda group: pa.table(unpack_matches(group)), from_arrow_schema(_MATCH_SCHEMA)
    )
