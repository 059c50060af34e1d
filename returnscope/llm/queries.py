"""Corpus jobs that apply each operator to the full ``documents`` table in ``data_dir``."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm import (
    mixing,
    personal_data,
    quality,
    sentence_pieces,
    token_counts,
)
from returnscope.llm.documents import (
    document_key,
    explode_copies,
    is_held_out,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
    sanitized_text,
)
from returnscope.llm.exact_duplicates import find_exact_duplicates, normalized_text
from returnscope.llm.language_model import score_documents
from returnscope.llm.phrase_fingerprints import signature_to_hex, with_signatures
from returnscope.llm.repeated_passages import remove_repeated_passages
from returnscope.llm.simhash import find_near_duplicates
from returnscope.runtime.actions import collect_bounded

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE = mixing.MixtureConfig(share=1.5, max_repeats=2)

# A mixture stores one weight per source, so guard against an id column being used as the source.
MAX_SOURCES = 1_000_000


def document_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer: str = BYTE_BPE, limit: int = 512
) -> DataFrame:
    """Count each document's tokens and find the longest prefix within the token limit."""
    docs = read_documents(spark, data_dir)
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(tokenizer), limit
    ).select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "fit_chars",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near-duplicate in an earlier document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        (F.size("passages") > 0).alias("has_duplicate"),
        "n_removed_words",
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        "text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on four fifths of the corpus."""
    scores_df = score_documents(read_documents(spark, data_dir), ~is_held_out(5))
    other_columns = scores_df.drop("doc_id", "is_training").columns
    return scores_df.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), *other_columns
    )


def phrase_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Lempel-Ziv phrase fingerprint."""
    signatures_df = with_signatures(read_documents(spark, data_dir))
    return signatures_df.select(
        "doc_id", signature_to_hex(F.col("signature")).alias("fingerprint")
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, *, model: str = PIECE_BPE
) -> DataFrame:
    """Encode and decode each document with a SentencePiece model, and hash both results."""
    decoded_df = sentence_pieces.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(model)
    )
    return decoded_df.select("doc_id", *round_trip_digests())


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    docs = read_documents(spark, data_dir)
    digest = F.sha2(normalized_text(), 256).alias("text_sha256")
    digests_df = docs.select(document_key().alias("key"), digest).distinct()
    return find_exact_duplicates(docs).join(digests_df, "key").drop("key")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and the smallest id in its near-duplicate component."""
    components_df = find_near_duplicates(read_documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights 5, 2, 1 and report the sampled word count per document."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, assign_round_robin_weights(docs), MIXTURE)
    usage_df = plan.placements.groupBy("key").agg(
        F.sum("n_words").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return explode_copies(plan.documents.join(usage_df, "key", "left")).select(
        "key.document.doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
        F.coalesce("shards", F.array()).alias("shards"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    model = quality.fit_quality_model(
        docs, read_labels(spark, data_dir).filter(~is_held_out(3))
    )
    return quality.score_quality(docs, model).select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "top_passage",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email and IP addresses, card and phone numbers, and learned identifiers."""
    spans_df = personal_data.find_personal_data(read_documents(spark, data_dir))
    rule_spans = F.filter(
        "spans", lambda span: span["kind"] != personal_data.LEARNED_KIND
    )
    kinds = [
        kind
        for kind in personal_data.DETECTION_RULES
        if kind != personal_data.LEARNED_KIND
    ]
    return spans_df.select(
        "doc_id",
        *(_count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        _count_spans(personal_data.LEARNED_KIND).alias("n_learned"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with a placeholder for its kind."""
    spans_df = personal_data.find_personal_data(read_documents(spark, data_dir))
    redacted_text = personal_data.redact_spans(
        F.make_valid_utf8("text"), F.col("spans")
    )
    return spans_df.withColumn("text", redacted_text).drop("spans")


def assign_round_robin_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources in code point order, null last."""
    rows = collect_bounded(docs.select("source").distinct(), MAX_SOURCES, "sources")
    sources = sorted(
        (row.source for row in rows), key=lambda name: (name is None, name)
    )
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def round_trip_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of the comma-joined ``ids`` and ``decoded`` text."""
    return [
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _count_spans(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted_spans, ",")


JOBS = (
    document_token_counts,
    deduplicated_passages,
    language_model_scores,
    phrase_fingerprints,
    sentence_piece_round_trip,
    exact_duplicate_groups,
    simhash_components,
    source_mix,
    quality_scores,
    personal_data_spans,
    redacted_documents,
)
