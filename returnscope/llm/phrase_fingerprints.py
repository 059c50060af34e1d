"""Fingerprints for estimating compression-based similarity between texts.

A Lempel-Ziv (LZ78) parse splits a text into phrases, each the shortest one not seen before. The
smallest phrase hashes form the fingerprint, and two fingerprints estimate the Jaccard similarity of
the phrase sets (Raff and Nicholas, 2017). It needs no tokenization, so it suits any writing system.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.arrays import run_start_mask
from returnscope.llm.documents import sanitized_text

SIGNATURE_SIZE = 128


def with_signatures(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add ``signature``: the ``size`` smallest 32-bit phrase hashes, in ascending order.

    Each row is parsed independently and in full, regardless of its id, without a shuffle. Identical
    texts have identical signatures, and a null or empty text has an empty one. An existing
    ``signature`` column is overwritten, and empty input returns an empty DataFrame.
    """
    return docs.withColumn("signature", compute_signature(sanitized_text(), size))


def compute_signature(text: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Compute the signature of a non-null text."""

    @F.arrow_udf("array<int>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        phrase_sets = (lz78_phrases(text.as_buffer().to_pybytes()) for text in texts)
        return pa.array(
            [_smallest_hashes(phrases, size) for phrases in phrase_sets],
            pa.list_(pa.int32()),
        )

    return signature_udf(text)


def estimate_jaccard_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity, from 0 to 1, using two signatures of the given ``size``.

    The estimate is the fraction of the union's smallest hashes present in both signatures, or 1 for
    two empty texts. Its standard error is at most ``0.5 / sqrt(size)``.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    shared = F.array_intersect(sample, F.array_intersect(left, right))
    return F.when(F.size(sample) == 0, 1.0).otherwise(F.size(shared) / F.size(sample))


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight lowercase hex digits per hash."""
    hex_hashes = F.transform(
        signature, lambda value: F.right(F.hex(value + F.lit(2**33)), F.lit(8))
    )
    return F.lower(F.array_join(hex_hashes, ""))


def lz78_phrases(data: bytes) -> set[bytes]:
    """Return the LZ78 dictionary of ``data``.

    Every prefix of a phrase is also a phrase, so the search for the next one can start at any
    length. It starts from the previous match length and extends or shrinks the candidate.
    """
    seen, start, end, size = {b""}, 0, 0, len(data)
    while start < size:
        phrase = data[start:end]
        if phrase in seen:
            while end < size:
                end += 1
                if (phrase := data[start:end]) not in seen:
                    break
        else:
            while (prefix := data[start : end - 1]) not in seen:
                phrase, end = prefix, end - 1
        seen.add(phrase)
        start, end = end, end + len(phrase) - 1
    seen.remove(b"")
    return seen


def _smallest_hashes(phrases: set[bytes], size: int) -> np.ndarray:
    hashes = np.sort(
        np.fromiter(map(xxhash.xxh32_intdigest, phrases), np.uint32).view(np.int32)
    )
    return hashes[run_start_mask(hashes)][:size].copy()
