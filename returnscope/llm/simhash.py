"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Distinct fingerprints are compared exactly, one pair of tiles at a time, using XOR and popcount.
Two filters prune most comparisons without false negatives. First, fingerprints within the radius
differ in at most ``radius`` bit blocks, so only those with matching blocks are tiled together
(Manku et al., 2007). Second, their popcounts differ by at most the radius, so tiles are filled in
popcount order and tile pairs whose popcounts are too far apart are skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.llm.arrays import (
    apply_in_slices,
    tokenize_lowercase,
    parent_indices,
    concat_ranges,
    unpack_binary,
)
from returnscope.llm.components import connected_components, local_connected_components
from returnscope.llm.documents import document_key, filter_documents, sanitized_text
from returnscope.llm.shuffles import join_totals, stored, stored_briefly

HASH_SEED = 42

# A task reduces its buffered links to a spanning forest when the buffer reaches this size.
MAX_BUFFERED_LINKS = 2**20


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: ``shingle_words`` words per shingle, maximum Hamming distance ``radius``.

    The other fields only affect performance. More ``spare_blocks`` give more but smaller groups:
    two give ten masks of at least 25 bits, or about one tile per group at 30 billion fingerprints.
    """

    shingle_words: int = 3
    radius: int = 3
    spare_blocks: int = 2
    tile_size: int = 1024

    def masks(self) -> list[int]:
        """Return signed 64-bit masks. Linked fingerprints are equal under at least one mask."""
        n_blocks = self.radius + self.spare_blocks
        boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
        block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
        unsigned_masks = map(sum, combinations(block_masks, self.spare_blocks))
        return [mask - 2**64 * (mask >> 63) for mask in unsigned_masks]


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    of its ids are null. A text shorter than a shingle is treated as one shingle. Null, empty and
    blank texts get fingerprint 0 and are linked normally. Duplicate rows get identical results.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    fingerprint = apply_in_slices(
        partial(fingerprints, config.shingle_words), sanitized_text(), "bigint"
    )
    hashed_df = stored(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    parents_df = connected_components(
        find_near_duplicate_links(hashed_df.select("fingerprint").distinct(), config)
    )
    clustered_df = hashed_df.join(
        parents_df.toDF("fingerprint", "root"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    min_keys_df = clustered_df.groupBy("root").agg(F.min("key").alias("first"))
    return join_totals(clustered_df, min_keys_df, "root").select(
        "key",
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping each component's row with the smallest ``doc_id`` unchanged."""
    return filter_documents(docs, find_near_duplicates(docs, config), "is_first")


def fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    words, word_offsets = tokenize_lowercase(texts)
    word_bytes, byte_offsets = unpack_binary(
        pc.binary_join_element_wise(words, b"", b" ")
    )
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_ids = parent_indices(n_shingles)
    first_words = concat_ranges(word_offsets[:-1], n_shingles)
    ends = (
        byte_offsets[
            np.minimum(first_words + shingle_words, word_offsets[1:][text_ids])
        ]
        - 1
    )
    shingles = map(
        word_bytes.tobytes().__getitem__,
        map(slice, byte_offsets[first_words].data, ends.data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )

    # Building a histogram per byte first takes 8 passes over the hashes instead of 64.
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, np.newaxis], axis=1).astype(
        float
    )
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, np.newaxis]
    return pa.array(np.packbits(majority, axis=1).view("<i8").ravel())


def find_near_duplicate_links(
    distinct_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return ``node``-``parent`` edges that give the same components as all matching pairs."""
    with stored_briefly(_build_tiles(distinct_df, config)) as tiles_df:
        candidates_df = tiles_df.withColumn(
            "tile", F.explode(F.sequence("tile", "reach"))
        )
        pairs_df = candidates_df.join(
            tiles_df.select("group", "tile", F.col("members").alias("others")),
            ["group", "tile"],
        )
        # Tile pairs are small but expensive to compare, so partition by row count, not data size.
        n_partitions = int(
            distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned_df = pairs_df.select("members", "others").repartition(
            n_partitions, "members", "others"
        )
        # A task's spanning forest depends on row order, so materialise it before any shuffle.
        return stored(
            repartitioned_df.mapInArrow(
                partial(_compare_fingerprints, config.radius), "node long, parent long"
            )
        )


def _build_tiles(distinct_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return ``members`` and ``reach`` (the last candidate tile) per ``group`` and ``tile``.

    Tiles are assigned from row counts per group and popcount, so no task has to load a whole group.
    """
    fingerprint = F.col("fingerprint")
    blocking_keys = F.array(*(fingerprint.bitwiseAND(mask) for mask in config.masks()))
    entries_df = distinct_df.select(
        "fingerprint", F.posexplode(blocking_keys).alias("mask", "bits")
    ).select(
        "fingerprint",
        F.struct(
            F.xxhash64("mask", "bits").alias("group"),
            F.bit_count(fingerprint).alias("population"),
        ).alias("cell"),
    )
    window = Window.partitionBy("cell.group").orderBy("cell.population")
    running_count = F.sum("count").over(window)
    candidate_end = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, config.radius)
    )
    n_candidates = F.sum("count").over(
        window.rangeBetween(-config.radius, config.radius)
    )
    cells_df = (
        entries_df.groupBy("cell")
        .count()
        .withColumns(
            {
                "through": running_count,
                "in_reach": candidate_end,
                "n_near": n_candidates,
            }
        )
        .filter("n_near > 1")
    )
    position = F.col("through") - 1 - F.pmod(F.xxhash64(fingerprint), F.col("count"))
    return (
        entries_df.join(cells_df, "cell")
        .groupBy("cell.group", F.floor(position / config.tile_size).alias("tile"))
        .agg(
            F.sort_array(F.collect_list(fingerprint)).alias("members"),
            F.floor((F.max("in_reach") - 1) / config.tile_size).alias("reach"),
        )
    )


def _compare_fingerprints(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_links, n_buffered = [], 0
    for batch in batches:
        for left_tile, right_tile in zip(batch["members"], batch["others"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, np.newaxis] ^ right).view(np.uint64))
            rows, columns = np.nonzero(distances <= radius)
            buffered_links.append((left[rows], right[columns]))
            n_buffered += len(rows) + 1
            if n_buffered >= MAX_BUFFERED_LINKS:
                yield _build_spanning_forest(buffered_links)
                buffered_links, n_buffered = [], 0
    if buffered_links:
        yield _build_spanning_forest(buffered_links)


def _build_spanning_forest(
    links: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    endpoints = local_connected_components(*map(np.concatenate, zip(*links)))
    return pa.record_batch(list(endpoints), names=["node", "parent"])
