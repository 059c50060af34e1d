"""Detect personal data with fixed rules, and bootstrap context patterns to find more identifiers.

Rule matches are the seeds. The words around each seed and identifier-like token form lexical
patterns, giving a bipartite graph of patterns and values. A pattern's confidence comes from the
distinct values it matches, and a value's from its best pattern. A few passes propagate confidence
from the seeds, as in Snowball (Agichtein and Gravano, 2000). Ordinary prose also contains numbers,
so a bare number is learned only from a specific pattern, not from one like "of ..." that mostly
matches words. Only Spark's built-in functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnscope.llm.documents import document_key, sanitized_text, join_results
from returnscope.llm.shuffles import join_totals, stored

LEARNED_KIND = "identifier"

# Number of code points on either side of a value used to build context patterns.
CONTEXT_CHARS = 48

# Spark scans a string from the start to reach an offset, so redact texts in pages of this size.
PAGE_CHARS = 1024

# A word with its trailing punctuation and whitespace.
_WORD_PATTERN = r"\p{L}++[^\p{L}0-9]*+"


class DetectionRule(NamedTuple):
    """A rule that detects leftmost, non-overlapping ``pattern`` matches that pass ``is_valid``."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), apply_luhn_weight
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn


# The lookbehinds and possessive quantifiers do not change what matches. They keep Java's regex
# engine at linear time and constant stack depth on long runs of letters or digits.
DETECTION_RULES = {
    "email": DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": DetectionRule(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": DetectionRule(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": DetectionRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    # Candidates for learned identifiers: a token with a digit or an @, or groups of digits.
    LEARNED_KIND: DetectionRule(
        r"(?<![\p{L}0-9._@/-])(?=[\p{L}._/-]*+[0-9@])@?[\p{L}0-9]++"
        r"(?:(?:[._@/-]|(?<=[0-9])\x20(?=[0-9]))[\p{L}0-9]++)*+",
        lambda value: (F.length(value) >= 6) & value.rlike("[0-9@]"),
    ),
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the number of confidence propagation passes.

    A pattern's support, the summed confidence of its values, must reach ``min_support`` and make up
    at least ``min_confidence`` of all evidence. Negative evidence is its match count on ordinary
    words plus a smoothing term of ``min_support``; unknown values, however many, are treated as
    unlabelled. Total evidence is capped at the number of values plus one, which benefits patterns
    whose values are nearly all known. A pattern is specific if at least ``min_specificity`` of its
    occurrences in the context of all values match a value; the chance rate is 1 in 16.
    """

    n_passes: int = 3
    min_support: float = 3.0
    min_confidence: float = 0.75
    min_specificity: float = 0.25


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``: the ``start``, ``end``, ``kind`` and ``confidence`` of each detection.

    Offsets are zero-based code points with exclusive ends. Spans are sorted by start, then by
    ``DETECTION_RULES`` order. Fixed-rule matches are always kept, with confidence 1, and may overlap
    each other; learned spans never overlap them. A null or empty text has no spans. Ids may be null
    or duplicated, and duplicate texts add no evidence. Texts are searched in full at any length.
    An existing ``spans`` column is overwritten, and empty input returns an empty DataFrame.
    """
    mentions_df = stored(find_mentions(docs))
    detections_df = mentions_df.join(
        learn_value_confidences(mentions_df, config), "value"
    )
    kind = F.lit(list(DETECTION_RULES))[F.col("rule")].alias("kind")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rule", "end", kind, "confidence"))
    )
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rule"))
    return join_results(
        docs, detections_df.groupBy("key").agg(spans.alias("spans")), "spans"
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. The cost is linear in the text length regardless of
    the number of spans, and a null text stays null.
    """
    # With starts and ends sorted separately, text outside spans runs from an end to the next start.
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)

    def redact_pages(pages: Column) -> Column:
        def render_segment(prev_end: Column, span: Column) -> Column:
            start = F.coalesce(span["start"], F.size(pages) * PAGE_CHARS)
            page_indices = F.sequence(
                *((offset / PAGE_CHARS).cast("int") for offset in (prev_end, start))
            )
            page_text = F.array_join(
                F.transform(page_indices, lambda index: F.get(pages, index)), ""
            )
            gap_text = F.substring(
                page_text, prev_end % PAGE_CHARS + 1, start - prev_end
            )
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(start >= prev_end, F.concat_ws("", gap_text, placeholder))

        return F.array_join(F.zip_with(ends, spans, render_segment), "")

    text_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    # Wrap the pages in a single-element array so they are evaluated once rather than per span.
    redacted_text = F.transform(F.array(text_pages), redact_pages)[0]
    return F.when(F.size(spans) > 0, redacted_text).otherwise(text)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return seeds and candidates with ``key``, ``rule``, ``start``, ``end`` and hashed ``value``.

    ``patterns`` has the mention's context patterns, and ``word_patterns`` those of nearby words.
    """
    rule_window = Window.partitionBy("key", "rule").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(rule_window).cast("int")
    is_valid = F.coalesce(
        *(
            F.when(F.col("rule") == rule_id, rule.is_valid(F.col("value")))
            for rule_id, rule in enumerate(DETECTION_RULES.values())
        )
    )
    valid_df = (
        _find_rule_matches(docs)
        .distinct()
        .repartition("key")
        .withColumns({"end": end, "start": end - F.length("value")})
        .filter(is_valid)
        .withColumn(
            "is_seed", F.col("rule") != list(DETECTION_RULES).index(LEARNED_KIND)
        )
    )
    doc_window = Window.partitionBy("key")
    seed_start, seed_end = (
        F.when(F.col("is_seed"), F.col(bound)) for bound in ("start", "end")
    )
    overlaps_seed = (
        F.max(seed_end).over(doc_window.orderBy("start")) > F.col("start")
    ) | (F.min(seed_start).over(doc_window.orderBy(F.desc("start"))) < F.col("end"))
    mentions_df = valid_df.withColumn("overlaps", overlaps_seed).filter(
        "is_seed OR overlaps IS NOT TRUE"
    )
    normalized_context = {
        side: F.regexp_replace(F.lower(side), r"\s+", " ")
        for side in ("before", "after")
    }
    return mentions_df.withColumns(normalized_context).select(
        "key",
        "rule",
        "is_seed",
        "start",
        "end",
        F.xxhash64(F.lower("value")).alias("value"),
        (~F.col("value").rlike(r"[\p{L}@]")).alias("is_number"),
        _value_patterns().alias("patterns"),
        _word_patterns().alias("word_patterns"),
    )


def learn_value_confidences(
    mentions_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Compute the ``confidence`` of each ``value`` that is a seed or matches a trusted pattern."""
    edges_df = stored(_build_pattern_value_edges(mentions_df, config))
    seeds_df = (
        mentions_df.filter("is_seed")
        .select("value", F.lit(1.0).alias("confidence"))
        .distinct()
    )
    values_df = seeds_df
    for _ in range(config.n_passes):
        # Decimal sums are order-independent, which keeps results at the threshold deterministic.
        support = F.sum(F.col("confidence").cast("decimal(7,6)")).cast("double")
        evidence = F.least(
            support + F.max("n_words") + config.min_support, F.count("*") + 1
        )
        trusted_patterns_df = (
            join_totals(edges_df, values_df, "value", "left")
            .groupBy("pattern")
            .agg(support.alias("support"), (support / evidence).alias("confidence"))
            .filter(F.col("support") >= config.min_support)
            .filter(F.col("confidence") >= config.min_confidence)
        )
        learned_df = join_totals(
            edges_df.filter("teaches"), trusted_patterns_df, "pattern"
        ).select("value", "confidence")
        max_confidence = F.max("confidence").alias("confidence")
        values_df = stored(
            values_df.union(learned_df).groupBy("value").agg(max_confidence)
        )
    return values_df


def _build_pattern_value_edges(
    mentions_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the distinct (``pattern``, ``value``) edges.

    ``teaches`` is true if the pattern may propagate confidence to the value. ``n_words`` counts the
    pattern's matches on ordinary words; null means there are too many to trust the pattern.
    """
    edges_df, word_edges_df = (
        mentions_df.select(
            F.explode(name).alias("pattern"), "value", "is_number"
        ).distinct()
        for name in ("patterns", "word_patterns")
    )
    occurrences_df = edges_df.withColumn("holds", F.lit(1)).union(
        word_edges_df.withColumn("holds", F.lit(0))
    )
    n_words = F.count_if(F.col("holds") == 0).alias("n_words")
    pattern_stats_df = occurrences_df.groupBy("pattern").agg(
        F.avg("holds").alias("specificity"), n_words
    )
    threshold = min(config.min_specificity, config.min_confidence)
    eligible_patterns_df = stored(
        pattern_stats_df.filter(F.col("specificity") >= threshold)
    )
    is_specific = (F.col("specificity") >= config.min_specificity).eqNullSafe(True)
    can_propagate = (is_specific | ~F.col("is_number")).alias("teaches")
    return edges_df.join(eligible_patterns_df, "pattern", "left").select(
        "pattern", "value", can_propagate, "n_words"
    )


def _find_rule_matches(docs: DataFrame) -> DataFrame:
    """Return each regex match with its per-rule index (``number``) and surrounding context.

    Spark's regex functions return no offsets, so these are derived from gap and match lengths.
    """
    patterns = dict(enumerate(rule.pattern for rule in DETECTION_RULES.values()))
    matches_df = docs.filter(F.col("text").rlike("[0-9@]")).select(
        document_key().alias("key"), sanitized_text().alias("text")
    )
    for rule_id, pattern in patterns.items():
        values = F.regexp_extract_all("text", F.lit(pattern), 0)
        gap_texts = F.when(F.size(f"found_{rule_id}") > 0, F.split("text", pattern))
        matches_df = matches_df.withColumn(f"found_{rule_id}", values).withColumn(
            f"gaps_{rule_id}", gap_texts
        )

    def build_match_structs(rule_id: int) -> Column:
        gaps = F.col(f"gaps_{rule_id}")
        return F.transform(
            f"found_{rule_id}",
            lambda value, index: F.struct(
                F.lit(rule_id).alias("rule"),
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return matches_df.select(
        "key", F.inline(F.concat(*map(build_match_structs, patterns)))
    )


def _value_patterns() -> Column:
    """Build a value's context patterns from the text ``before`` and ``after`` it."""
    prev_word, prev_bigram = (
        F.regexp_substr("before", F.lit(f"(?:{_WORD_PATTERN}){{{n}}}$")) for n in (1, 2)
    )
    return _hash_context_patterns(
        prev_word,
        prev_bigram,
        F.regexp_substr("after", F.lit(r"^[^\p{L}0-9]*+\p{L}++")),
    )


def _word_patterns() -> Column:
    """Build the context patterns of the ordinary words ``before`` and ``after`` a value."""

    def extract_patterns(words: Column) -> Column:
        def hash_word_context(word: Column, index: Column) -> Column:
            second_prev_word, prev_word, next_word = (
                F.get(words, index + offset) for offset in (-2, -1, 1)
            )
            right_context = F.regexp_substr(
                F.concat(word, next_word), F.lit(r"[^\p{L}0-9]++\p{L}++")
            )
            return _hash_context_patterns(
                prev_word, F.concat(second_prev_word, prev_word), right_context
            )

        return F.flatten(F.transform(words, hash_word_context))

    context_words = (
        F.regexp_extract_all(side, F.lit(_WORD_PATTERN), 0)
        for side in ("before", "after")
    )
    return F.flatten(F.transform(F.array(*context_words), extract_patterns))


def _hash_context_patterns(
    prev_word: Column, prev_bigram: Column, right_context: Column
) -> Column:
    """Hash three contexts: the previous word, the previous two words, and both adjacent words.

    Patterns include adjacent punctuation, but ignore case and the type of whitespace.
    """
    placeholder = F.lit("<value>")
    templates = [
        (prev_word, placeholder),
        (prev_bigram, placeholder),
        (prev_word, placeholder, right_context),
    ]
    patterns = F.array_compact(F.array(*(F.concat(*parts) for parts in templates)))
    return F.transform(patterns, lambda pattern: F.xxhash64(pattern))
