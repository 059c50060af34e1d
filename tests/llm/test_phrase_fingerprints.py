"""Test that phrase fingerprints approximate the Jaccard similarity of LZ78 dictionaries."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from returnscope.llm.phrase_fingerprints import (
    signature_to_hex,
    estimate_jaccard_similarity,
    lz78_phrases,
    with_signatures,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_phrases(data: bytes) -> set[bytes]:
    phrases, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


@given(st.binary() | st.text("ab", max_size=400).map(str.encode))
def test_lz78_phrases_match_bytewise_reference(data):
    assert lz78_phrases(data) == reference_phrases(data)


@pytest.mark.parametrize("size, tolerance", [(128, 0.13), (10_000, 1e-12)])
def test_estimate_approximates_exact_jaccard_similarity(spark, size, tolerance):
    text = generate_text(1, 800)
    candidates = [
        text,
        text[:3000] + generate_text(2, 200),
        generate_text(3, 800),
        "ЖЩЮ" * 300,
        "",
    ]
    signatures = with_signatures(documents(spark, enumerate(candidates)), size)
    query_signature = F.lit(signatures.filter("doc_id = 0").first().signature)
    estimates = signatures.select(
        "text", estimate_jaccard_similarity(query_signature, F.col("signature"), size)
    )
    for candidate, estimate in estimates.collect():
        left = reference_phrases(text.encode())
        right = reference_phrases(candidate.encode())
        assert estimate == pytest.approx(
            len(left & right) / len(left | right), abs=tolerance
        )


def test_identical_edge_case_texts_have_identical_fingerprints(spark):
    signature = F.col("signature")
    signatures = with_signatures(
        documents(spark, make_edge_case_rows(), "signature")
    ).fillna("")
    rows = signatures.select(
        "text",
        signature_to_hex(signature),
        estimate_jaccard_similarity(signature, signature),
    ).collect()
    by_text = {text: fingerprint for text, fingerprint, _ in rows}
    assert len(rows) == len(make_edge_case_rows()) and len(
        set(by_text.values())
    ) == len(by_text)
    assert all(
        by_text[text] == fingerprint and similarity == 1
        for text, fingerprint, similarity in rows
    )
    assert by_text[""] == "" and len(by_text["One"]) == 3 * 8


def test_handles_empty_input(spark):
    assert with_signatures(documents(spark, [])).collect() == []
