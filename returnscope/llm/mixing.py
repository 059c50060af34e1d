"""Mix sources to target weights, as shuffled shards that are each an unbiased sample of the mix.

Each source's documents are put in seeded random order and repeated as needed to reach its target.
This stream is split into blocks with a fixed word count, giving an exact block quota per source. A
binary tree over the shards splits the quotas with one multivariate hypergeometric draw per node, so
shard composition matches a global shuffle. Each shard then reads its own range of every source's
block permutation and shuffles it. Planning moves only block indices; texts are joined on demand.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnscope.llm.arrays import (
    apply_in_slices,
    parent_indices,
    concat_ranges,
    mix64,
    unpack_binary,
    word_spans,
)
from returnscope.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    sanitized_text,
)
from returnscope.llm.shuffles import stored
from returnscope.operators.reshape import create_literal_dataframe

Weights = Mapping[str | None, float]

FEISTEL_ROUNDS = 6
STRIPES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling ``share`` of all words, using each source at most ``max_repeats`` times.

    A source's last document is truncated to meet the target word count. With ``whole_documents`` it
    is included or dropped, whichever is closer, so the error is at most half the document's size.
    """

    share: float = 1.0
    max_repeats: int = 1
    whole_documents: bool = False
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 42


class MixPlan(NamedTuple):
    """The sampling plan for a mix, without texts. Both tables identify documents by ``key``.

    ``documents`` has ``source``, ``size``, ``source_size``, ``target`` and the duplicate row count
    ``n_rows``. ``placements`` has one row per sampled copy: ``n_words``, the truncation flag
    ``is_cut``, the ``shard``, and ``position``, a non-contiguous sort key within the shard.
    """

    documents: DataFrame
    placements: DataFrame


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixtureConfig = MixtureConfig()
) -> MixPlan:
    """Plan which documents to sample, how often and into which shards.

    The result is deterministic regardless of partitioning. Sizes are word counts. Null is a valid
    source, and sources without a weight are not sampled, nor are null, empty or blank texts. Ids
    may be null or duplicated; rows with the same id, source and text are sampled together. A text
    longer than a block is assigned entirely to the block it starts in. Other columns are ignored,
    and empty input returns an empty plan.
    """
    spark = docs.sparkSession
    sources = sorted(weights, key=lambda name: (name is None, name))
    source_rows = [
        {"listed": name, "source_no": index} for index, name in enumerate(sources)
    ]
    # Both broadcast tables have one row per entry of ``weights``.
    source_lookup_df = F.broadcast(
        create_literal_dataframe(spark, source_rows, "listed string, source_no bigint")
    )
    n_words = apply_in_slices(_sizes, sanitized_text(), "bigint")
    doc_sizes_df = stored(
        docs.select(_mix_key().alias("key"), n_words.alias("size"))
        .groupBy("key", "size")
        .agg(F.count("*").alias("n_rows"))
        .join(source_lookup_df, F.col("key.source").eqNullSafe(F.col("listed")), "left")
        .drop("listed")
    )
    group_words = F.col("size") * F.col("n_rows")
    source_sizes = dict(
        doc_sizes_df.groupBy("source_no").agg(F.sum(group_words)).collect()
    )
    total_target = Fraction(config.share) * sum(source_sizes.values())
    sizes_by_name = {
        name: source_sizes.get(index, 0) for index, name in enumerate(sources)
    }
    targets = allocate_source_targets(
        sizes_by_name, weights, total_target, config.max_repeats
    )
    target_rows = [
        {
            "source_no": index,
            "source_size": size,
            "target": float(target),
            "goal": round(target),
        }
        for index, (size, target) in enumerate(
            zip(sizes_by_name.values(), map(targets.get, sources))
        )
    ]
    schema = "source_no bigint, source_size bigint, target double, goal bigint"
    targets_df = F.broadcast(create_literal_dataframe(spark, target_rows, schema))

    offsets_df = _with_stream_offsets(
        doc_sizes_df.filter("size > 0").withColumn("words", group_words), config.seed
    )
    quotas = np.array(
        [-(-row["goal"] // config.block_words) for row in target_rows], np.int64
    )
    position = F.col("slot") * config.block_words + F.col("start") % config.block_words
    placements_df = (
        _select_copies(offsets_df.join(targets_df, "source_no"), config)
        .join(_assign_blocks_to_shards(spark, quotas, config), ["source_no", "block"])
        .select("key", "n_words", "is_cut", "shard", position.alias("position"))
    )
    documents_df = doc_sizes_df.join(targets_df, "source_no", "left").fillna(
        {"target": 0.0}
    )
    columns = ("key", "key.source", "size", "source_size", "target", "n_rows")
    return MixPlan(documents_df.select(*columns), placements_df)


def mix_documents(
    docs: DataFrame, weights: Weights, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the ordered mix: ``shard``, ``position`` and the sampled row as ``document``."""
    keyed_df = docs.select(_mix_key().alias("key"), F.struct("*").alias("document"))
    words = F.regexp_extract_all(
        "document.text", F.lit(f"\\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.array_join(F.slice(words, 1, F.col("n_words").cast("int")), "")
    text = F.when(F.col("is_cut"), truncated_text).otherwise(F.col("document.text"))
    return (
        keyed_df.join(plan_mix(docs, weights, config).placements, "key")
        .select(
            "shard",
            "position",
            F.col("document").withField("text", text).alias("document"),
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )


def allocate_source_targets(
    sizes: Mapping, weights: Weights, total: Fraction, max_repeats: int
) -> dict:
    """Allocate ``total`` by weight, redistributing any capped source's shortfall proportionally."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights[name] > 0
    }
    remaining_weight = sum(positive_weights.values())
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[name] = min(
            total * positive_weights[name] / remaining_weight, max_repeats * sizes[name]
        )
        total = total - targets[name]
        remaining_weight = remaining_weight - positive_weights[name]
    return targets


def shard_draw_ranges(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and count of this shard's draws for each source.

    Each tree node's draw is seeded by its shard range, so shards can traverse the tree
    independently and still get the same result at shared nodes.
    """
    low = 0
    high = n_shards
    starts = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        middle = (low + high) // 2
        n_left = int(counts.sum()) * (middle - low) // (high - low)
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), counts, n_left
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, n_samples: int
) -> np.ndarray:
    """Draw ``n_samples`` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. Bernoulli sampling also gives a uniform subset of
    roughly the right size, and is repeated to subsample an excess or fill a shortfall.
    """
    sampled_counts = np.zeros_like(counts)
    while n_samples:
        proposal = rng.binomial(counts, n_samples / counts.sum())
        if proposal.sum() > n_samples:
            counts = proposal
        else:
            sampled_counts = sampled_counts + proposal
            counts = counts - proposal
            n_samples = n_samples - proposal.sum()
    return sampled_counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    Uses cycle walking: a Feistel network over the next power of four is applied until the result
    is in range.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _mix_key() -> Column:
    return F.struct(document_key().alias("document"), "source")


def _sizes(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(word_spans(*unpack_binary(texts))[2]))


def _with_stream_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``words`` in each source's random order.

    Documents are ordered by a hash, whose leading bits split any source into balanced stripes.
    Prefix sums run within stripes and then over stripe totals, so no task processes a whole source.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_hash = F.xxhash64("key", F.lit(seed))
    stripe = F.shiftright(
        sort_hash, 64 - (STRIPES_PER_PARTITION * n_partitions).bit_length()
    )
    striped_df = df.withColumn("stripe", stripe)
    group_keys = ["source_no", "stripe"]

    def sum_preceding_words(
        partition_keys: list[str], *order_by: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(partition_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("words").over(window))

    totals_df = striped_df.groupBy(group_keys).agg(F.sum("words").alias("words"))
    stripe_offsets_df = totals_df.select(
        *group_keys, sum_preceding_words(["source_no"], "stripe").alias("before")
    )
    offset_in_stripe = sum_preceding_words(group_keys, sort_hash, "key")
    return striped_df.join(stripe_offsets_df, group_keys).withColumn(
        "before", F.col("before") + offset_in_stripe
    )


def _select_copies(offsets_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each sampled copy with its ``start`` offset and ``block`` in the source's stream."""
    epoch = F.explode(F.sequence(F.lit(0), F.lit(config.max_repeats - 1)))
    start = F.col("epoch") * F.col("source_size") + F.col("before")
    remaining_words = F.round((F.col("goal") - start) / F.col("n_rows")).cast("bigint")
    if config.whole_documents:
        n_words = F.when(2 * remaining_words >= F.col("size"), F.col("size"))
    else:
        n_words = F.least(remaining_words, "size")
    return (
        offsets_df.withColumn("epoch", epoch)
        .withColumns({"start": start, "block": F.floor(start / config.block_words)})
        .withColumns({"n_words": n_words, "is_cut": n_words < F.col("size")})
        .filter("n_words > 0")
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, config: MixtureConfig
) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every ``block`` of every source."""
    n_shards = -(-int(quotas.sum()) // config.shard_blocks)
    generate_assignments = partial(
        _generate_shard_assignments, quotas, n_shards, config.seed
    )
    schema = "shard long, slot long, source_no long, block long"
    # Hint a sort-merge join: Spark estimates the size from the few shard ids and would broadcast.
    return spark.range(n_shards).mapInArrow(generate_assignments, schema).hint("merge")


def _generate_shard_assignments(
    quotas: np.ndarray, n_shards: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = np.random.default_rng(seed).integers(
        2**64, size=len(quotas), dtype=np.uint64
    )
    for batch in batches:
        for shard in batch["id"].to_pylist():
            starts, counts = shard_draw_ranges(quotas, shard, n_shards, seed)
            sources = parent_indices(counts)
            rng = np.random.default_rng([seed, shard, shard + 1])
            yield pa.record_batch(
                {
                    "shard": np.full(len(sources), shard),
                    "slot": rng.permutation(len(sources)),
                    "source_no": sources,
                    "block": permute_indices(
                        concat_ranges(starts, counts), quotas[sources], keys[sources]
                    ),
                }
            )
