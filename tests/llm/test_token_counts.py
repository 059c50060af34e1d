"""Tests that token counts match the reference tokenizer for every prefix."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from returnscope.llm.documents import resolve_tokenizer_path
from returnscope.llm.queries import BYTE_BPE, document_token_counts
from returnscope.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix,
    prefix_token_count,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
)

TOKENIZER_PATH = resolve_tokenizer_path(BYTE_BPE)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
COUNTER = PrefixCounter(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    *" \n\t'a1!é中😀 \x1c\x85",
    "  ",
    "'ll",
    "'s",
    "re",
    "the",
    "<|endoftext|>",
    "<|",
]


def n_tokens(text: str | None) -> int:
    return len(LIBRARY.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_prefix_counts_match_encoding_each_prefix_separately(texts):
    counts, _ = COUNTER.prefix_counts(pa.array(texts))
    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    assert counts.tolist() == list(map(n_tokens, prefixes))


def test_counts_edge_case_rows_and_long_pretokens_without_truncation(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 50_000),
        (2, " " * 50_000 + "x"),
        (3, "=-" * 20_000),
    ]
    counts_df = count_tokens(
        documents(spark, rows, "n_tokens", "fit_chars"), TOKENIZER_PATH, 512
    )
    expected = [(doc_id, n_tokens(text)) for doc_id, text in rows]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_stored_counts_support_token_budget_and_prefix_lookups(spark):
    docs_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30), "unbelievable" * 9])
    )
    prefix_tokens = F.col("prefix_tokens")
    result_df = count_tokens(docs_df, TOKENIZER_PATH, 5, keep_prefixes=True).select(
        "text",
        "fit_chars",
        longest_prefix(prefix_tokens, F.lit(2)),
        prefix_token_count(prefix_tokens, F.lit(11)),
    )
    for (
        text,
        chars_in_5_tokens,
        chars_in_2_tokens,
        tokens_in_11_chars,
    ) in result_df.fillna("").collect():
        counts = [n_tokens(text[:end]) for end in range(len(text) + 1)]
        assert chars_in_5_tokens == max(
            end for end, count in enumerate(counts) if count <= 5
        )
        assert chars_in_2_tokens == max(
            end for end, count in enumerate(counts) if count <= 2
        )
        assert tokens_in_11_chars == n_tokens(text[:11])


def test_job_counts_tokens_for_every_document(spark, tiny):
    expected = [
        (doc_id, len(text.encode()), n_tokens(text), n_tokens(text) > 512)
        for doc_id, text in read_document_texts(tiny).items()
    ]
    assert_same_rows(document_token_counts(spark, tiny).drop("fit_chars"), expected)


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), TOKENIZER_PATH, 512).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(resolve_tokenizer_path("word_bpe_49k.json"))
