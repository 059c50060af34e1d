"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage consumes the previous stage's output, and all but the last preserve the input columns,
including any extra ones. IDs may be null or duplicated, null text is treated as empty, and every
stage accepts an empty table. See each operator's docstring for details.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from returnscope.llm import quality, sentence_pieces
from returnscope.llm.documents import (
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from returnscope.llm.exact_duplicates import drop_exact_duplicates
from returnscope.llm.mixing import mix_documents
from returnscope.llm.queries import (
    MIXTURE,
    PIECE_BPE,
    assign_round_robin_weights,
    round_trip_digests,
)
from returnscope.llm.shuffles import stored
from returnscope.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on ``labels`` and drop rows scoring below 0.5; keep all if no labels."""
    model = quality.fit_quality_model(docs, read_labels(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences; keep one row with the smallest ID."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster (SimHash distance <= 3 bits)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, at most twice each, into shuffled shards to match source weights.

    Null is treated as a separate source. Documents with no words are dropped.
    """
    mixture = replace(MIXTURE, whole_documents=True)
    return mix_documents(docs, assign_round_robin_weights(docs), mixture).select(
        "document.*"
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ``ids``, with digests of the IDs and the decoded text."""
    decoded = sentence_pieces.round_trip(docs, resolve_tokenizer_path(PIECE_BPE))
    return decoded.select("doc_id", *round_trip_digests(), "source", "ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_distinct_texts),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
