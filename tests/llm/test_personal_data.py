"""Test rule-based PII detection against reference regexes, and bootstrapping from its matches.

All addresses, numbers and names below are synthetic.
"""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from returnscope.llm.personal_data import (
    LEARNED_KIND,
    BootstrapConfig,
    find_mentions,
    find_personal_data,
    redact_spans,
)
from returnscope.llm.queries import personal_data_spans
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
)


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(n * (1 + i % 2), 10))
        for i, n in enumerate(extract_digits(value)[::-1])
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def rule_based_spans(row) -> list[tuple]:
    return [
        (span.kind, span.start, span.end)
        for span in row.spans
        if span.kind != LEARNED_KIND
    ]


def test_rules_match_reference_on_edge_cases_and_fuzzed_text(spark):
    parts = [
        *" .-@_+(é😀a1",
        "a@b.c",
        "10.0.0.1",
        "0255",
        "256",
        "99999999999",
        ".1.1",
        "4242 ",
    ]
    parts += ["4111 1111-1111 1111", "+1 (555) 010-0199", "x.y@example.org"]
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(5000),
        *((n, "".join(rng.choices(parts, k=12))) for n in range(1500)),
    ]
    result = find_personal_data(
        documents(spark, rows, "spans", "key", "value")
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert rule_based_spans(row) == reference_spans(row.text), row.text
        for span in (span for span in row.spans if span.kind == LEARNED_KIND):
            assert all(
                end <= span.start or span.end <= start
                for _, start, end in rule_based_spans(row)
            )


def test_matcher_does_not_hang_or_overflow_on_long_repetitive_text(spark):
    runs = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "a." * 150_000,
    ]
    rows = [
        *((n, f"{run}; a@b.c") for n, run in enumerate(runs)),
        (9, "a@b" + ".c" * 150_000),
    ]
    for row in find_personal_data(
        documents(spark, rows), BootstrapConfig(n_passes=0)
    ).collect():
        assert rule_based_spans(row) == [("email", row.text.rfind("a@"), len(row.text))]


@pytest.mark.parametrize("n_passes, n_found", [(0, 0), (1, 1), (2, 2), (3, 2)])
def test_bootstrapping_learns_patterns_from_seeds_and_finds_unseen_values(
    spark, n_passes, n_found
):
    texts = [f"Please reach me: user{n}@example.org today" for n in range(9)]
    texts += ["please REACH me:\nKD-48213 soon"]
    # The "badge" pattern is accepted only after the value above has been learned.
    badges = ["KD-48213", "ZX/90417", *(f"10.0.0.{n}" for n in range(6))]
    texts += [f"Her badge {badge} expired" for badge in badges]
    # The "costs" pattern mostly matches non-PII, and duplicates of its only seed add no support.
    texts += [f"It costs {n}.50000 euros" for n in range(5)] + [
        "It costs 10.9.9.9 euros"
    ] * 50
    result = find_personal_data(
        documents(spark, enumerate(texts)), BootstrapConfig(n_passes)
    ).collect()
    spans = [
        (row.text, span)
        for row in result
        for span in row.spans
        if span.kind == LEARNED_KIND
    ]
    learned_values = {text[span.start : span.end] for text, span in spans}
    assert learned_values == set(["KD-48213", "ZX/90417"][:n_found])
    assert all(0.75 <= span.confidence < 1 for _, span in spans)


@pytest.mark.parametrize(
    "bootstrap, numbers",
    [
        (BootstrapConfig(), {"4821377"}),
        (BootstrapConfig(min_specificity=0), {"4821377", "1250000"}),
    ],
)
def test_digit_only_values_require_a_specific_context(spark, bootstrap, numbers):
    # The addresses and identifiers are synthetic.
    without_context = [
        *(f"user{n}@example.org" for n in range(200)),
        "1250000",
        "KD-48213",
    ]
    with_context = [
        f"Contact: {value}" for value in ("4821377", *(f"10.0.0.{n}" for n in range(9)))
    ]
    texts = [
        f"{generate_text(n, 8, vocabulary=12)} {mention} {generate_text(mention, 8, vocabulary=12)}"
        for n, mention in enumerate(without_context + with_context)
    ]
    result = find_personal_data(documents(spark, enumerate(texts)), bootstrap).collect()
    spans = [
        (row.text, span)
        for row in result
        for span in row.spans
        if span.kind == LEARNED_KIND
    ]
    assert {text[span.start : span.end] for text, span in spans} == {
        "KD-48213",
        *numbers,
    }


def test_context_is_penalized_for_ordinary_words_but_not_unseen_values(spark):
    # The addresses and identifiers are synthetic.
    accounts = {f"AC-{48200 + n}" for n in range(20)}
    texts = [
        f"Contact: {value}"
        for value in (*accounts, *(f"u{n}@a.example" for n in range(20)))
    ]
    other_values = [
        *(f"10.0.0.{n}" for n in range(20)),
        *(f"ZX-{90400 + n}" for n in range(20)),
    ]
    texts += [f"Some of the rest of the {value}" for value in other_values]
    result = find_personal_data(documents(spark, enumerate(texts))).collect()
    spans = [
        (row.text, span)
        for row in result
        for span in row.spans
        if span.kind == LEARNED_KIND
    ]
    assert {text[span.start : span.end] for text, span in spans} == accounts
    assert all(0.75 <= span.confidence < 1 for _, span in spans)


def test_overlapping_spans_are_redacted_once(spark):
    rows = [(1, "é 1.2.3.4@example.org or 10.0.0.1!"), (2, "nothing here"), (3, None)]
    result = find_personal_data(documents(spark, rows), BootstrapConfig(n_passes=0))
    texts = result.select(
        "doc_id", redact_spans(F.col("text"), F.col("spans"))
    ).collect()
    assert sorted(texts) == [(1, "é [EMAIL] or [IP]!"), *rows[1:]]


def test_long_texts_are_redacted_across_pages(spark):
    line = "é😀 mail a@b.org\nor call 10.0.0.1, "
    rows = [
        (1, line * 20_000),
        (2, f"{' ' * 1021}a@b.c"),
        (3, f"a@b.c{' ' * 1014}a@b.c"),
    ]
    result = find_personal_data(documents(spark, rows), BootstrapConfig(n_passes=0))
    texts = dict(
        result.select("doc_id", redact_spans(F.col("text"), F.col("spans"))).collect()
    )
    for doc_id, text in rows:
        assert texts[doc_id] == re.sub(r"a@b\.\w+", "[EMAIL]", text).replace(
            "10.0.0.1", "[IP]"
        )


def test_find_mentions_uses_no_python_udfs(spark, tiny):
    mentions = find_mentions(spark.read.parquet(f"{tiny}/documents.parquet"))
    assert not re.search(
        "Python|Arrow|Pandas", mentions._jdf.queryExecution().toString()
    )


def test_job_counts_and_hashes_rule_based_spans(spark, small):
    texts = read_document_texts(small)
    rows = personal_data_spans(spark, small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans)
            == serialized_spans
        )


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
