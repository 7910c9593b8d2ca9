"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target and a background n-gram model are trained on their full corpora. To keep them comparable, they
share the same order, smoothing and vocabulary (the union of both corpora), and the background counts
are scaled to the target's size. Scoring is leave-one-out: a document's own counts are excluded.

The models grow with the corpus, so they are never broadcast. Documents are tokenised into blocks.
Each block sends the counts of its distinct n-grams to shards, which aggregate them and return the
totals. A frequent n-gram is therefore shuffled once per block, however often it occurs.

With very many shards, each would receive a tiny message from every block, so the counts go through a
tree aggregation instead. Each intermediate node (a "relay") sums one n-gram key range for one group of
senders (a "team"), forwards the partial sums in narrower ranges, and routes the totals back. No task's
input grows with the corpus.
"""

import math
import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    flatten_lists,
    segment_sums,
    rebatch_by_text_bytes,
)
from cartwise.llm.frames import (
    Materializer,
    scratch_tables,
    stored,
    use_small_arrow_batches,
    sanitize_text,
)
from cartwise.llm.words import HASH_STEP, mix64, offsets_to_row_indices, split_words

# Serves as both the start-of-document context and the end-of-document token to predict.
_BOUNDARY_TOKEN = np.uint64(1)
_MODELS = ("target", "background")
_MESSAGE_SCHEMA = "shard long, sender binary, team long, keys binary, target binary, background binary"
_REPLY_SCHEMA = (
    "shard long, sender binary, target binary, background binary, n_words long"
)


class Smoothing(NamedTuple):
    """``P(w) = (c(w) + word_prior) / (N + word_prior * V)`` for a vocabulary of V words, and
    ``P(w | h) = (c(h w) + context_prior * P(w | shorter h)) / (c(h) + context_prior)``.
    """

    order: int = 2
    word_prior: float = 0.5
    context_prior: float = 1000.0


class _CorpusTotals(NamedTuple):
    vocabulary: int
    target_tokens: int
    background_tokens: int


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that small values compress well."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: pa.Scalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(byte_planes.T).view("<u8").ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _build_block_row(chunks: list[tuple[pa.RecordBatch, np.ndarray]]) -> pa.RecordBatch:
    documents = pa.concat_batches([documents for documents, _ in chunks])
    vocabulary, token_ids = np.unique(
        np.concatenate([tokens for _, tokens in chunks]), return_inverse=True
    )
    list_columns = {
        name: to_list_array(documents[name], [0, len(documents)])
        for name in documents.column_names
    }
    return pa.record_batch(
        {
            "block": [uuid.uuid4().bytes],
            **list_columns,
            "words": [_pack_sorted(vocabulary)],
            "tokens": [_pack(token_ids)],
        }
    )


def _tokenise(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = []
    for batch in rebatch_by_text_bytes(batches):
        words = split_words(batch["text"])
        documents = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.diff(words.bounds) + 1)
        )
        chunks.append(
            (documents, np.insert(words.hashes, words.bounds[1:], _BOUNDARY_TOKEN))
        )
        if sum(len(tokens) for _, tokens in chunks) >= block_tokens:
            yield _build_block_row(chunks)
            chunks = []
    if chunks:
        yield _build_block_row(chunks)


class _Block:
    """A block's distinct n-gram ``keys`` and, per order, the index of the key ending at each token."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int):
        self.bounds = sizes_to_offsets(flatten_lists(row["n_tokens"])[0])
        self.document = offsets_to_row_indices(self.bounds)
        self.in_target = flatten_lists(row["in_target"])[0][self.document]
        self.in_background = flatten_lists(row["in_background"])[0][self.document]
        # A document's first token follows a boundary token, so wrap around to the one that ends it.
        self.previous = np.arange(len(self.document)) - 1
        self.previous[self.bounds[:-1]] = self.bounds[1:] - 1
        self.history = np.arange(len(self.document)) - self.bounds[self.document] + 1

        hashes = tokens = _unpack(row["words"][0]).cumsum()[_unpack(row["tokens"][0])]
        # Unigram keys are odd and higher-order keys are even, so the shards can count the vocabulary.
        keys = [tokens | np.uint64(1)]
        for context_len in range(1, order):
            hashes = mix64(hashes[self.previous] * HASH_STEP + tokens)
            keys.append(
                np.where(self.history >= context_len, hashes << np.uint64(1), 0)
            )
        self.keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        self.key_at = inverse.reshape(order, -1)

    def counts(self, token_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram that end at a token selected by ``token_mask``."""
        return np.bincount(self.key_at[:, token_mask].ravel(), minlength=len(self.keys))

    def own_counts(self, key_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        _, inverse, counts = np.unique(
            self.document * len(self.keys) + key_indices,
            return_inverse=True,
            return_counts=True,
        )
        return counts[inverse]


def _messages(
    sender: pa.Scalar,
    sender_group: pa.Scalar,
    keys: np.ndarray,
    counts: list[np.ndarray],
    shards: int,
) -> pa.RecordBatch:
    """Range-partition sorted keys and both models' counts into one row per non-empty shard."""
    shard_ids, starts = np.unique(
        (keys >> np.uint64(32)) * shards >> np.uint64(32), return_index=True
    )
    columns = {
        "shard": shard_ids.astype(np.int64),
        "sender": pa.repeat(sender, len(shard_ids)),
        "team": pa.repeat(sender_group, len(shard_ids)),
        "keys": [_pack_sorted(part) for part in np.split(keys, starts[1:])],
    }
    for model, model_counts in zip(_MODELS, counts):
        columns[model] = [_pack(part) for part in np.split(model_counts, starts[1:])]
    return pa.record_batch(columns)


def _concat_counts(rows: pa.Table, model: str) -> np.ndarray:
    return np.concatenate([_unpack(packed) for packed in rows[model]])


class _Inbox:
    """The messages received by one shard or relay, and their distinct ``keys``."""

    def __init__(self, messages: pa.Table):
        keys_per_message = [_unpack(packed).cumsum() for packed in messages["keys"]]
        self._messages = messages
        self._cuts = sizes_to_offsets([len(keys) for keys in keys_per_message])[1:-1]
        self.keys, self._key_at = np.unique(
            np.concatenate(keys_per_message), return_inverse=True
        )

    def sums(self) -> list[np.ndarray]:
        """Sum each key's counts across all senders, separately for each model."""
        return [
            np.bincount(self._key_at, _concat_counts(self._messages, model))
            for model in _MODELS
        ]

    def replies(self, totals: list[np.ndarray], n_words: int) -> pa.Table:
        """Build one reply per message with the totals for its keys. Only the first carries ``n_words``."""
        columns = {name: self._messages[name] for name in ("shard", "sender")}
        for model, model_totals in zip(_MODELS, totals):
            columns[model] = [
                _pack(part) for part in np.split(model_totals[self._key_at], self._cuts)
            ]
        return pa.table({**columns, "n_words": [n_words, *[0] * len(self._cuts)]})


def _count_block_ngrams(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = _Block(row, order)
        counts = [block.counts(block.in_target), block.counts(block.in_background)]
        yield _messages(row["block"][0], row["team"][0], block.keys, counts, shards)


def _aggregate_counts(messages: pa.Table) -> pa.Table:
    inbox = _Inbox(messages)
    return inbox.replies(inbox.sums(), np.count_nonzero(inbox.keys % 2))


def _forward_messages(shards: int, messages: pa.Table) -> pa.Table:
    inbox = _Inbox(messages)
    return pa.table(
        _messages(
            messages["relay"][0], messages["team"][0], inbox.keys, inbox.sums(), shards
        )
    )


def _route_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
    replies = replies.sort_by("shard")
    totals = [_concat_counts(replies, model) for model in _MODELS]
    return _Inbox(messages).replies(totals, replies["n_words"].to_numpy().sum())


def _aggregate_corpus_counts(
    messages: DataFrame,
    shards: int,
    n_groups: int,
    fan_out: int,
    materialize: Materializer,
) -> DataFrame:
    """Tree-aggregate the counts and return one reply per message with the corpus-wide totals for its keys."""
    if n_groups == 1:
        return materialize(
            messages.groupBy("shard").applyInArrow(_aggregate_counts, _REPLY_SCHEMA)
        )
    relay_key = F.concat_ws("/", "shard", F.pmod("team", F.lit(n_groups))).cast(
        "binary"
    )
    by_relay = materialize(messages.withColumn("relay", relay_key)).groupBy("relay")
    forwarded = by_relay.applyInArrow(
        lambda group: _forward_messages(shards * fan_out, group), _MESSAGE_SCHEMA
    )
    replies = _aggregate_corpus_counts(
        forwarded, shards * fan_out, n_groups // fan_out, fan_out, materialize
    )
    return materialize(
        by_relay.cogroup(replies.groupBy("sender")).applyInArrow(
            _route_replies, _REPLY_SCHEMA
        )
    )


def _plan_aggregation_tree(shards: int, max_fan_out: int) -> tuple[int, int]:
    """Return the uniform fan-out and first-level sender group count of the shallowest tree covering the shards."""
    levels = 1
    while max_fan_out**levels < shards:
        levels += 1
    fan_out = min(math.ceil(shards ** (1 / levels)), max_fan_out)
    return fan_out, fan_out ** (levels - 1)


def _score_block(
    smoothing: Smoothing, totals: _CorpusTotals, row: pa.Table, replies: pa.Table
) -> pa.Table:
    block, replies = _Block(row, smoothing.order), replies.sort_by("shard")
    doc_lengths = np.diff(block.bounds)
    doc_counts = [block.own_counts(indices) for indices in block.key_at]

    def compute_cross_entropy(
        model: str, token_mask: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        scale = totals.target_tokens / max(n_tokens, 1)
        key_totals = _concat_counts(replies, model).astype(np.float64)
        counts = [
            scale * (key_totals[indices] - token_mask * held_out)
            for indices, held_out in zip(block.key_at, doc_counts)
        ]
        corpus_size = scale * (n_tokens - token_mask * doc_lengths[block.document])
        probs = (counts[0] + smoothing.word_prior) / (
            corpus_size + smoothing.word_prior * totals.vocabulary
        )
        for context_len in range(1, smoothing.order):
            context_counts = (
                counts[context_len - 1][block.previous] + smoothing.context_prior
            )
            interpolated = (
                counts[context_len] + smoothing.context_prior * probs
            ) / context_counts
            probs = np.where(block.history >= context_len, interpolated, probs)
        return -segment_sums(np.log2(probs), block.bounds) / doc_lengths

    scores = {
        "doc_id": row["doc_id"][0].values,
        "n_tokens": doc_lengths,
        "target_entropy": compute_cross_entropy(
            "target", block.in_target, totals.target_tokens
        ),
        "background_entropy": compute_cross_entropy(
            "background", block.in_background, totals.background_tokens
        ),
    }
    return pa.table(scores).filter(row["in_background"][0].values)


def cross_entropy_difference(
    documents: DataFrame,
    target: Column | DataFrame,
    smoothing: Smoothing = Smoothing(),
    block_tokens: int = 500_000,
    shard_tokens: int = 1_000_000,
    max_fan_out: int = 1024,
) -> DataFrame:
    """Score each (``doc_id``, ``text``) row. A lower ``score`` means it is more similar to the target.

    The background corpus is all of ``documents``. ``target`` is either a filter condition on them or a
    separate DataFrame with a ``text`` column. Text is split on ASCII whitespace, A to Z are lowercased,
    and one end-of-document token is appended. The result has ``doc_id``, ``n_tokens``, ``target_entropy``
    and ``background_entropy`` (in bits per token), and their difference as ``score``. ``block_tokens``
    and ``shard_tokens`` only control memory per task, at about 200 bytes per token, and ``max_fan_out``
    limits how many destinations a block or relay writes to. None of the three affects the scores.

    Null or empty text has only the end-of-document token, and a null condition counts as false. Rows
    with null or duplicate ids are each counted and scored; identical rows get identical scores. With an
    empty target, both models are uniform and all scores are 0. Empty input gives an empty result, and
    other columns are ignored.
    """
    if smoothing.order < 1 or max_fan_out < 2:
        raise ValueError("The order must be at least 1, and max_fan_out at least 2")
    use_small_arrow_batches(documents.sparkSession)

    def build_corpus(
        df: DataFrame, doc_id: Column, in_target: Column, in_background: bool
    ) -> DataFrame:
        return df.select(
            doc_id.cast("long").alias("doc_id"),
            F.coalesce(in_target, F.lit(False)).alias("in_target"),
            F.lit(in_background).alias("in_background"),
            sanitize_text().alias("text"),
        )

    if isinstance(target, DataFrame):
        corpus = build_corpus(documents, F.col("doc_id"), F.lit(False), True)
        corpus = corpus.unionByName(
            build_corpus(target, F.lit(None), F.lit(True), False)
        )
    else:
        corpus = build_corpus(documents, F.col("doc_id"), target, True)

    with scratch_tables(documents.sparkSession) as materialize:
        blocks = materialize(
            corpus.mapInArrow(
                partial(_tokenise, block_tokens),
                "block binary, doc_id array<long>, in_target array<boolean>, in_background array<boolean>, "
                "n_tokens array<long>, words binary, tokens binary",
            )
        )
        doc_lengths = blocks.select(
            F.inline(F.arrays_zip("n_tokens", "in_target", "in_background"))
        )
        conditions = F.lit(True), F.col("in_target"), F.col("in_background")
        token_counts = doc_lengths.agg(
            *(
                F.zeroifnull(F.sum(F.when(cond, F.col("n_tokens"))))
                for cond in conditions
            )
        )
        total_tokens, *tokens_per_model = token_counts.first()
        shards = max(
            math.ceil(total_tokens * max(smoothing.order - 1, 1) / shard_tokens), 1
        )
        fan_out, n_groups = _plan_aggregation_tree(shards, max_fan_out)
        messages = blocks.withColumn("team", F.xxhash64("block")).mapInArrow(
            partial(_count_block_ngrams, smoothing.order, fan_out), _MESSAGE_SCHEMA
        )
        replies = _aggregate_corpus_counts(
            messages, fan_out, n_groups, fan_out, materialize
        )
        totals = _CorpusTotals(
            replies.agg(F.sum("n_words")).first()[0] or 0, *tokens_per_model
        )
        scores = (
            blocks.groupBy("block")
            .cogroup(replies.groupBy("sender"))
            .applyInArrow(
                lambda row, block_replies: _score_block(
                    smoothing, totals, row, block_replies
                ),
                "doc_id long, n_tokens long, target_entropy double, background_entropy double",
            )
        )
        return stored(
            scores.withColumn(
                "score", F.col("target_entropy") - F.col("background_entropy")
            )
        )
