"""Group near-duplicate documents with MinHash LSH, verifying every edge by exact Jaccard similarity.

1. Documents with identical shingle sets are collapsed into one node, regardless of the number of copies.
2. Each LSH bucket forms a star graph: its smallest node id is the centre and is compared with every
   other member. This adds at most one candidate edge per node per band, regardless of bucket size.
3. Two leaves may be similar even if the centre is not similar to both. Each comparison therefore stores
   the leaf's symmetric difference from the centre, which is enough to compute the exact similarity of
   any two leaves. Leaves outside their star's main group are compared with all of its leaves, in tiles
   of bounded size that return only the edges that merge groups.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    flatten_lists,
    rebatch_by_text_bytes,
)
from cartwise.llm.components import connected_components
from cartwise.llm.frames import (
    Materializer,
    broadcast_if_small,
    select_id_and_text,
    scratch_tables,
    stored,
    use_small_arrow_batches,
    deduplicate_by_id,
)
from cartwise.llm.lookups import join_lookup, salted_join
from cartwise.llm.minhash import compute_lsh_buckets, build_shingle_sets
from cartwise.llm.words import offsets_to_row_indices

# Fixed overhead, in shingles, added to a leaf's difference size to get its weight. Also bounds the rows per tile.
_LEAF_WEIGHT = 256
_COLUMNS_PER_BATCH = 4096


def _compute_sketches(
    shingle_words: int, bands: int, band_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "buckets": to_list_array(
                    compute_lsh_buckets(shingle_sets, bands, band_rows).ravel(),
                    bands * np.arange(len(shingle_sets) + 1),
                ),
            }
        )


def _meets_jaccard_threshold(
    size_sums: np.ndarray, diff_sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    """Check set pairs against the Jaccard threshold, given their summed sizes and symmetric difference sizes."""
    intersection_sizes = (size_sums - diff_sizes) // 2
    return (intersection_sizes > 0) & (
        100 * intersection_sizes >= min_percent * (intersection_sizes + diff_sizes)
    )


def _compare_candidate_pairs(
    shingle_words: int, min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, "leaf_text"):
        encoded_centres = batch["centre_text"].dictionary_encode()
        distinct_centre_sets = build_shingle_sets(
            encoded_centres.dictionary, shingle_words
        )
        centre_sets = [
            distinct_centre_sets[index] for index in encoded_centres.indices.to_pylist()
        ]
        leaf_sets = build_shingle_sets(batch["leaf_text"], shingle_words)
        differences = [
            np.setxor1d(*pair, assume_unique=True)
            for pair in zip(centre_sets, leaf_sets)
        ]
        centre_sizes, leaf_sizes, diff_sizes = (
            np.array([len(shingles) for shingles in sets])
            for sets in (centre_sets, leaf_sets, differences)
        )
        yield pa.record_batch(
            {
                "star": pa.array(
                    [
                        xxhash.xxh3_64_intdigest(shingles) >> 1
                        for shingles in distinct_centre_sets
                    ]
                ).take(encoded_centres.indices),
                "centre": batch["centre"],
                "leaf": batch["leaf"],
                "linked": _meets_jaccard_threshold(
                    centre_sizes + leaf_sizes, diff_sizes, min_percent
                ),
                "size": leaf_sizes,
                "weight": diff_sizes + _LEAF_WEIGHT,
                "difference": to_list_array(
                    np.concatenate(differences).view(np.int64),
                    sizes_to_offsets(diff_sizes),
                ),
            }
        )


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce the edges to at most one per node while preserving the connected components."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "root": nodes[roots]})


def _find_tile_edges(min_percent: int, tile: pa.Table) -> pa.Table:
    """Find edges between groups by comparing a tile's query (``asking``) and candidate (``asked``) leaves.

    The symmetric difference of two leaves is the XOR of their symmetric differences from the centre.
    """
    diff_shingles, offsets = flatten_lists(tile["difference"])
    query_idx, candidate_idx = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("asking", "asked")
    )
    _, inverse, counts = np.unique(
        diff_shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    row_idx = offsets_to_row_indices(offsets)[is_shared]
    col_idx = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]

    diff_overlaps = np.zeros((len(query_idx), len(candidate_idx)), np.int64)
    for start in range(0, np.count_nonzero(counts > 1), _COLUMNS_PER_BATCH):
        in_batch = (col_idx >= start) & (col_idx < start + _COLUMNS_PER_BATCH)
        incidence_matrix = np.zeros(
            (len(tile), col_idx[in_batch].max() - start + 1), np.float32
        )
        incidence_matrix[row_idx[in_batch], col_idx[in_batch] - start] = 1
        diff_overlaps += (
            incidence_matrix[query_idx] @ incidence_matrix[candidate_idx].T
        ).astype(np.int64)

    sizes = tile["size"].to_numpy()
    diff_sizes = np.diff(offsets)
    groups = tile["group"].to_numpy()
    pair_diff_sizes = (
        diff_sizes[query_idx, None] + diff_sizes[candidate_idx] - 2 * diff_overlaps
    )
    is_similar = _meets_jaccard_threshold(
        sizes[query_idx, None] + sizes[candidate_idx], pair_diff_sizes, min_percent
    )
    src, dst = np.nonzero(
        is_similar & (groups[query_idx, None] != groups[candidate_idx])
    )
    return _build_spanning_forest(groups[query_idx[src]], groups[candidate_idx[dst]])


def _build_star_edges(nodes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the distinct candidate edges from each LSH bucket's ``centre`` to every other member (``leaf``)."""
    members = nodes.select(
        F.col("node").alias("leaf"), F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("leaf").alias("centre"), F.count("*").alias("n")
    )
    centres = materialize(buckets.filter(F.col("n") > 1))
    edges = salted_join(
        members, centres.drop("n"), ["bucket"], spread_by=["leaf"], tally=centres
    )
    return materialize(
        edges.filter(F.col("leaf") != F.col("centre"))
        .select("centre", "leaf")
        .distinct()
    )


def _with_texts(
    edges: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Join both endpoint texts to each edge, scanning the corpus once and keeping only texts with an edge."""
    endpoint_ids = materialize(
        edges.select(F.explode(F.array("centre", "leaf")).alias("doc_id")).distinct()
    )
    texts = materialize(texts.join(broadcast_if_small(endpoint_ids), "doc_id", "semi"))
    texts = deduplicate_by_id(texts, also_equal=["text"])
    with_leaf_text = edges.join(texts.toDF("leaf", "leaf_text"), "leaf")
    centre_texts = texts.toDF("centre", "centre_text")
    key_counts = edges.withColumn("n", F.lit(1))
    return salted_join(
        with_leaf_text, centre_texts, ["centre"], spread_by=["leaf"], tally=key_counts
    )


def _find_same_id_edges(df: DataFrame) -> DataFrame:
    """Return edges between the nodes of different texts that share a ``doc_id``."""
    min_component_id = F.min("component_id").over(Window.partitionBy("doc_id"))
    return (
        df.select("doc_id", "component_id")
        .distinct()
        .select("component_id", min_component_id)
    )


def _relabel_with_components(
    df: DataFrame, column: str, components: DataFrame, member: str = "doc_id"
) -> DataFrame:
    """Replace the node ids in ``column`` with component ids. ``member`` distinguishes rows of the same node."""
    joined = join_lookup(
        df,
        components.toDF(column, "component"),
        [column],
        spread_by=[member],
        how="left",
    )
    return joined.withColumn(column, F.coalesce("component", column)).drop("component")


def _find_leaf_edges(
    leaves: DataFrame, min_percent: int, tile_shingles: int, materialize: Materializer
) -> DataFrame:
    """Return edges that connect every pair of groups with similar leaves in the same star."""
    group_weights = leaves.groupBy("star", "group").agg(F.sum("weight").alias("weight"))
    stars = group_weights.groupBy("star").agg(
        F.max_by("group", "weight").alias("main_group"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("rows"),
        F.ceil(F.sum("weight") / tile_shingles).alias("columns"),
    )
    leaves = join_lookup(
        leaves,
        materialize(stars.filter(F.col("rows") > 0)),
        ["star"],
        spread_by=["leaf"],
    )

    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    num_columns = F.col("columns")
    tile_row = F.when(
        F.col("group") != F.col("main_group"), F.pmod(F.xxhash64("leaf"), "rows")
    )
    tile_column = F.pmod(F.xxhash64("leaf"), num_columns)
    query_tiles = F.array_compact(
        F.transform(
            index_range("columns"), lambda column: tile_row * num_columns + column
        )
    )
    candidate_tiles = F.transform(
        index_range("rows"), lambda row: row * num_columns + tile_column
    )
    tiles = leaves.withColumn(
        "tile", F.explode(F.array_union(query_tiles, candidate_tiles))
    ).select(
        *("star", "tile", "group", "size", "difference"),
        tile_row.eqNullSafe(F.floor(F.col("tile") / num_columns)).alias("asking"),
        (tile_column == F.col("tile") % num_columns).alias("asked"),
    )
    return tiles.groupBy("star", "tile").applyInArrow(
        lambda tile: _find_tile_edges(min_percent, tile), "node long, root long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 40,
    band_rows: int = 6,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Each document is represented by its
    shingle set; one with fewer than ``shingle_words`` words has a single shingle. Two documents match if
    their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the smallest id in
    the connected component, and the document with that id is marked ``kept``. There are no false
    positives. A pair with similarity s shares no LSH bucket with probability
    ``(1 - s ** band_rows) ** bands``, by default 5 in a million at s = 0.8.
    ``tile_shingles`` only controls how much data a task compares at once.

    A null, empty or blank text has no shingles and matches nothing. A row with a null id matches
    nothing, has a null component and is kept. Rows that have shingles and share an id are treated as one
    document with the matches of all its texts, but each still gets an output row. Empty input produces
    empty output, and other columns are ignored.
    """
    if min(shingle_words, bands, band_rows) < 1 or not 0 < min_percent <= 100:
        raise ValueError("Sizes must be positive, and min_percent from 1 to 100")
    use_small_arrow_batches(documents.sparkSession)
    texts = select_id_and_text(documents)
    with scratch_tables(documents.sparkSession) as materialize:
        sketches = materialize(
            texts.mapInArrow(
                partial(_compute_sketches, shingle_words, bands, band_rows),
                "doc_id long, n_shingles long, digest binary, buckets array<long>",
            )
        )
        is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        nodes = materialize(
            sketches.filter(is_matchable)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("buckets").alias("buckets"),
            )
        )
        compared_pairs = materialize(
            _with_texts(
                _build_star_edges(nodes, materialize), texts, materialize
            ).mapInArrow(
                partial(_compare_candidate_pairs, shingle_words, min_percent),
                "star long, centre long, leaf long, linked boolean, "
                "size long, weight long, difference array<long>",
            )
        )
        duplicate_nodes = nodes.filter(F.col("copies") > 1).select("digest", "node")
        docs = sketches.filter(is_matchable)
        docs = join_lookup(
            docs,
            duplicate_nodes,
            ["digest"],
            spread_by=["doc_id"],
            how="left",
            extra_bytes=F.lit(16),
        )
        docs = docs.select(
            "doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("component_id")
        )

        edges = (
            compared_pairs.filter("linked")
            .select("centre", "leaf")
            .union(_find_same_id_edges(docs))
        )
        groups = connected_components(edges, materialize)
        leaves = _relabel_with_components(
            compared_pairs.withColumn("group", F.col("leaf")),
            "group",
            groups,
            member="centre",
        )
        merged = connected_components(
            _find_leaf_edges(leaves, min_percent, tile_shingles, materialize),
            materialize,
        )

        docs = _relabel_with_components(
            _relabel_with_components(docs, "component_id", groups),
            "component_id",
            merged,
        )
        unmatchable_docs = sketches.filter(~is_matchable).selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id"
        )
        return stored(
            unmatchable_docs.unionByName(docs).withColumn(
                "kept", F.expr("doc_id <=> component_id")
            )
        )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    duplicate_ids = (
        find_near_duplicate_groups(documents, **options)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    deduped = deduplicate_by_id(documents, also_equal=["text"]).join(
        broadcast_if_small(duplicate_ids), "doc_id", "anti"
    )
    return deduped.to(documents.schema.toNullable())
