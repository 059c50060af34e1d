"""Find documents whose texts are equal once every run of white space is one blank.

Texts are cut into chunks, which are hashed in parallel as polynomials in their bytes. Such hashes
compose, ``H(ab) = H(a) + base ** len(a) * H(b)``, so a fingerprint does not depend on the chunking.
Equal fingerprints only make candidates: each is compared chunk by chunk with the first of its
group, and those that differ are grouped again. No hash collision can merge two texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.arrays import apply_in_slices, lists, unpack_binary
from returnscope.llm.documents import (
    WHITESPACE_PATTERN,
    document_key,
    explode_copies,
    filter_documents,
    sanitized_text,
)
from returnscope.llm.shuffles import join_totals, stored, stored_briefly
from returnscope.operators.reshape import union_all


@dataclass(frozen=True)
class HashConfig:
    """One polynomial per prime. Primes below 2**31 keep all products within 64 bits."""

    chunk_bytes: int = 2**16
    base: int = 1_000_000_007
    primes: tuple[int, ...] = (2_147_483_647, 2_147_483_629)


def normalized_text() -> Column:
    """The text with every run of white space as one blank; single blanks need no rewriting."""
    return F.regexp_replace(
        sanitized_text(), f"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<! ))", " "
    )


def find_exact_duplicates(
    docs: DataFrame, hashing: HashConfig = HashConfig()
) -> DataFrame:
    """For every row: ``key``, ``doc_id``, ``keep_id``, ``group_size`` and whether it is ``kept``.

    Of equal texts the smallest ``doc_id`` is kept, and a null id only if there is no other. Null
    and empty texts are equal. A repeated row counts each time and is kept at most once. Texts of
    any length are compared whole, other columns are ignored, and no rows give none.
    """
    members = _verify_duplicate_groups(docs, hashing)
    sizes = members.groupBy("leader").agg(F.sum("n_rows").alias("group_size"))
    return explode_copies(join_totals(members, sizes, "leader")).select(
        "key",
        "key.doc_id",
        F.col("leader.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("key") == F.col("leader")) & (F.col("copy") == 1)).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, hashing: HashConfig = HashConfig()
) -> DataFrame:
    """The rows of ``docs`` that ``find_exact_duplicates`` keeps, unchanged."""
    return filter_documents(docs, find_exact_duplicates(docs, hashing), "kept")


def compute_fingerprints(
    docs: DataFrame, hashing: HashConfig = HashConfig()
) -> DataFrame:
    """Every document's ``key``, its ``fingerprint`` and the ``n_rows`` that repeat it."""
    texts = docs.select(document_key().alias("key"), "text")
    is_huge = F.zeroifnull(F.octet_length("text")) > hashing.chunk_bytes
    spread = _split_into_chunks(texts.filter(is_huge), hashing).repartition(
        "key", "chunk_no"
    )
    hashed = (
        _split_into_chunks(texts.filter(~is_huge), hashing)
        .unionByName(spread)
        .select("key", "chunk_no", _chunk_hashes(hashing).alias("part"))
    )
    parts = F.sort_array(F.collect_set(F.struct("chunk_no", "part")))["part"]
    return hashed.groupBy("key").agg(
        _combine_chunk_hashes(parts, hashing).alias("fingerprint"),
        F.count_if(F.col("chunk_no") == 0).alias("n_rows"),
    )


def _verify_duplicate_groups(docs: DataFrame, hashing: HashConfig) -> DataFrame:
    """Every ``key`` with its ``n_rows`` and its ``leader``, the first key with the same text."""
    pending = _with_group_leaders(stored(compute_fingerprints(docs, hashing)))
    # Stored alone, the candidates have a known size, and few of them need no shuffle of all texts.
    candidates = stored(pending.filter("n_alike > 1").select("key"))
    texts = docs.select(document_key().alias("key"), "text")
    contested = texts.join(candidates, "key", "left_semi")
    settled = []
    with stored_briefly(
        _split_into_chunks(contested.dropDuplicates(["key"]), hashing)
    ) as chunks:
        while not (
            different := stored(_find_hash_collisions(pending, chunks))
        ).isEmpty():
            settled.append(pending.join(different, "key", "left_anti"))
            pending = _with_group_leaders(pending.join(different, "key", "left_semi"))
    return union_all([*settled, pending]).select("key", "n_rows", "leader")


def _with_group_leaders(prints: DataFrame) -> DataFrame:
    groups = prints.groupBy("fingerprint").agg(
        F.min("key").alias("leader"), F.count("*").alias("n_alike")
    )
    return stored(
        join_totals(
            prints.select("key", "fingerprint", "n_rows"), groups, "fingerprint"
        )
    )


def _find_hash_collisions(pending: DataFrame, chunks: DataFrame) -> DataFrame:
    """Fingerprints hold the length, so a candidate has exactly the chunk numbers of its leader."""
    followers = (
        pending.filter("key != leader").select("key", "leader").join(chunks, "key")
    )
    leading = chunks.toDF("leader", "chunk_no", "expected")
    return (
        followers.join(leading, ["leader", "chunk_no"])
        .filter("chunk != expected")
        .select("key")
    )


def _split_into_chunks(texts: DataFrame, hashing: HashConfig) -> DataFrame:
    """The normalised bytes in numbered chunks; an empty text has one empty chunk."""
    size = F.lit(hashing.chunk_bytes)
    starts = F.sequence(F.lit(1), F.greatest(F.length("data"), F.lit(1)), size)
    chunks = F.transform(starts, lambda start: F.substring("data", start, size))
    return texts.select("key", normalized_text().cast("binary").alias("data")).select(
        "key", F.posexplode(chunks).alias("chunk_no", "chunk")
    )


def _chunk_hashes(hashing: HashConfig) -> Column:
    """A chunk's ``length``, and per prime its hash and its shift, ``base ** length``."""
    primes = np.array(hashing.primes)
    powers = np.ones((len(primes), 1), np.int64)
    while powers.shape[1] <= hashing.chunk_bytes:
        step = powers[:, -1] * hashing.base % primes
        powers = np.hstack(
            [powers, powers * step[:, np.newaxis] % primes[:, np.newaxis]]
        )

    def hash_chunks(chunks: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(chunks)
        each = np.split(data, offsets[1:-1])
        sums = np.array([powers[:, : len(chunk)] @ chunk for chunk in each])
        lengths = np.diff(offsets)
        per_chunk = np.arange(len(offsets)) * len(primes)
        hashes = (sums % primes).ravel()
        shifts = powers[:, lengths].T.ravel()
        columns = [lengths, lists(hashes, per_chunk), lists(shifts, per_chunk)]
        return pa.StructArray.from_arrays(columns, ["length", "hashes", "shifts"])

    layout = "length bigint, hashes array<bigint>, shifts array<bigint>"
    return apply_in_slices(hash_chunks, F.col("chunk"), layout)


def _combine_chunk_hashes(parts: Column, hashing: HashConfig) -> Column:
    """The length and hashes of a whole text, from those of its chunks by Horner's rule."""
    zero = F.lit(0).cast("bigint")

    def polynomial(index: int, prime: int) -> Column:
        def prepend(rest: Column, part: Column) -> Column:
            return (part["hashes"][index] + part["shifts"][index] * rest) % prime

        return F.aggregate(F.reverse(parts), zero, prepend).alias(f"hash_{index}")

    length = F.aggregate(parts["length"], zero, lambda total, size: total + size).alias(
        "length"
    )
    return F.struct(
        length, *(polynomial(*numbered) for numbered in enumerate(hashing.primes))
    )
