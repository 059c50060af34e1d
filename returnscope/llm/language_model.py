"""Score texts with an unpruned n-gram model trained on the corpus itself.

The model grows with the corpus, so it is never loaded into a single process. Documents are packed
into token blocks, and each block requests the totals of its distinct n-grams from ``corpus_counts``.
It then builds the part of the backoff automaton reachable from its texts and scores them in one
pass. N-grams are identified by 63-bit hashes.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm import arrays
from returnscope.llm.automaton import BackoffAutomaton, NGrams, Smoothing
from returnscope.llm.corpus_counts import (
    REQUEST_SCHEMA,
    ShardingConfig,
    resolve_count_requests,
    build_count_requests,
)
from returnscope.llm.documents import sanitized_text
from returnscope.llm.shuffles import stored, stored_briefly
from returnscope.operators.reshape import union_all

# Bound task memory by limiting the text per block, the n-grams requested from a shard, and the
# number of blocks that send requests to it.
BLOCK_BYTES = 6 * 2**20
NGRAMS_PER_SHARD = 2**19
BLOCKS_PER_REGION = 2**14

_END_TOKEN = 0
_BLOCK_SCHEMA = (
    "doc_ids array<long>, learns array<boolean>, words binary, tokens binary"
)
_SCORE_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    shard_grams: int = NGRAMS_PER_SHARD,
    region_blocks: int = BLOCKS_PER_REGION,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``is_training``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens),
    and the text's log10 probability under the unigram (``base_score``) and full (``score``) models.

    A null or empty text has only the end token. Every row is counted and scored regardless of its
    id, and a null ``is_training`` is treated as false. Without training rows, every token is out of
    vocabulary and scores are 0. Texts are scored in full regardless of length, and other columns
    are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(is_training, F.lit(False)).alias("learns"),
        sanitized_text().alias("text"),
    )
    packed = texts.mapInArrow(
        partial(_pack_token_blocks, block_bytes),
        f"{_BLOCK_SCHEMA}, n_all long, n_train long",
    )
    with ExitStack() as stack:
        blocks_with_ids = packed.withColumn("block", F.monotonically_increasing_id())
        blocks = stack.enter_context(stored_briefly(blocks_with_ids))
        corpus_stats = blocks.agg(
            F.count("*"), F.zeroifnull(F.sum("n_all")), F.sum("n_train")
        )
        n_blocks, n_tokens, n_train = corpus_stats.first()
        n_regions = n_blocks // region_blocks + 1
        sharding = ShardingConfig(n_regions, n_tokens // (n_regions * shard_grams) + 1)
        totals = [
            stack.enter_context(
                stored_briefly(_count_corpus_ngrams(blocks, length, sharding))
            )
            for length in range(1, smoothing.order + 1)
        ]
        vocab_size = totals[0].agg(F.sum("n_distinct")).first()[0]

        def score(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_block(
                TokenBlock(block.to_pylist()[0]),
                responses,
                smoothing,
                n_train,
                vocab_size,
            )

        cogrouped = blocks.groupBy("block").cogroup(union_all(totals).groupBy("sender"))
        return stored(cogrouped.applyInArrow(score, _SCORE_SCHEMA))


class TokenBlock:
    """A batch of documents concatenated into one token stream, prefixed with an extra end token."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.learns = np.array(row["learns"])
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = np.frombuffer(zstandard.decompress(row["tokens"]), np.int32)
        self.ends = np.flatnonzero(self.tokens == _END_TOKEN)

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram end positions and hashes. An end token may only be first or last in an n-gram."""
        positions = np.arange(max(length - 1, 1), len(self.tokens))
        for lag in range(1, length - 1):
            positions = positions[self.tokens[positions - lag] != _END_TOKEN]
        return (
            positions,
            arrays.rolling_hashes(self.words[self.tokens], length)[
                positions - length + 1
            ]
            >> 1,
        )


def _pack_token_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in map(
            batch.__getitem__, arrays.iter_slices(batch["text"], block_bytes)
        ):
            words, offsets = arrays.tokenize_lowercase(docs["text"])
            words = words.dictionary_encode()
            # Words are never empty, so the empty string can represent the end token.
            hashes = arrays.hashes(
                pa.concat_arrays([pa.array([b""]), words.dictionary])
            )
            tokens = np.insert(words.indices.to_numpy() + 1, offsets, _END_TOKEN)
            token_counts = np.diff(offsets) + 1
            yield pa.record_batch(
                {
                    "doc_ids": arrays.lists(docs["doc_id"], [0, len(docs)]),
                    "learns": arrays.lists(docs["learns"], [0, len(docs)]),
                    "words": [hashes.tobytes()],
                    "tokens": [zstandard.compress(tokens.tobytes())],
                    "n_all": [token_counts.sum()],
                    "n_train": [
                        token_counts @ docs["learns"].to_numpy(zero_copy_only=False)
                    ],
                }
            )


def _count_corpus_ngrams(
    blocks: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the corpus-wide counts of each block's n-grams, per shard and ordered by hash."""
    requests = blocks.mapInArrow(
        partial(_build_ngram_requests, length, sharding.n_shards), REQUEST_SCHEMA
    )
    return resolve_count_requests(requests, sharding).withColumn(
        "length", F.lit(length)
    )


def _build_ngram_requests(
    length: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(len(batch)):
            row = batch.slice(index, 1).to_pylist()[0]
            block = TokenBlock(row)
            positions, keys = block.grams(length)
            is_training = np.repeat(block.learns, np.diff(block.ends))[positions - 1]
            flagged_keys = np.sort(keys << 1 | is_training)
            group_starts = np.flatnonzero(arrays.run_start_mask(flagged_keys >> 1))
            keys = flagged_keys[group_starts] >> 1
            counts = np.add.reduceat(flagged_keys & 1, group_starts)
            yield build_count_requests(
                row["block"], keys, counts.astype(np.int32), n_shards
            )


def _score_block(
    block: TokenBlock,
    responses: pa.Table,
    smoothing: Smoothing,
    n_train: int,
    vocab_size: int,
) -> pa.Table:
    sorted_responses = responses.sort_by(
        [("length", "ascending"), ("shard", "ascending")]
    )
    totals, _ = arrays.unpack_binary(
        sorted_responses["totals"].combine_chunks(), np.int64
    )
    unigram_keys, unigram_ids = np.unique(block.words >> 1, return_inverse=True)
    labels = unigram_ids.astype(np.int32)[block.tokens]
    counts = totals[: len(unigram_keys)]
    unigram_probs = smoothing.unigram(counts, n_train, vocab_size)
    ngrams = _higher_order_ngrams(
        block, labels, totals[len(unigram_keys) :], smoothing.order
    )
    automaton = BackoffAutomaton(counts, unigram_probs, ngrams, labels[0], smoothing)

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, block.ends[:-1])

    return pa.table(
        {
            "doc_id": pa.array(block.doc_ids, pa.int64()),
            "is_training": block.learns,
            "n_tokens": np.diff(block.ends),
            "n_known": sum_per_document(np.sign(counts)[labels[1:]]),
            "train_tokens": np.full(len(block.learns), n_train),
            "base_score": sum_per_document(np.log10(unigram_probs)[labels[1:]]),
            "score": sum_per_document(automaton.log_probabilities(labels[1:])),
        }
    )


def _higher_order_ngrams(
    block: TokenBlock, labels: np.ndarray, totals: np.ndarray, order: int
) -> Iterator[NGrams]:
    """Assign ids to the block's n-grams in request order and yield them with their corpus counts."""
    ngram_id_by_end = labels
    for length in range(2, order + 1):
        positions, keys = block.grams(length)
        sort_order = np.argsort(keys)
        positions = positions[sort_order]
        is_new_key = arrays.run_start_mask(keys[sort_order])
        distinct_ends = positions[is_new_key]
        counts = totals[: len(distinct_ends)]
        totals = totals[len(distinct_ends) :]
        yield NGrams(
            counts,
            labels[distinct_ends],
            ngram_id_by_end[distinct_ends - 1],
            ngram_id_by_end[distinct_ends],
        )
        ngram_id_by_end = np.zeros_like(labels)
        ngram_id_by_end[positions] = np.cumsum(is_new_key) - 1
