"""Test that the automaton's scores match the smoothing formula applied token by token."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from returnscope.llm.automaton import Smoothing
from returnscope.llm.language_model import score_documents
from returnscope.llm.queries import language_model_scores
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
    split_words,
)

END_TOKEN = ""


def reference_scores(rows, is_train, smoothing: Smoothing) -> list[tuple]:
    def extract_ngrams(text) -> list[tuple]:
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            tokens[max(end - smoothing.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if is_train(doc_id)
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (len(train_ngrams) + 0.5 * (vocab_size + 1))
        prior = smoothing.strength * max(counts[ngram[:-1]], 1) ** smoothing.growth
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    return [
        (
            doc_id,
            is_train(doc_id),
            len(doc_ngrams),
            sum(ngram[-1:] in counts for ngram in doc_ngrams),
            len(train_ngrams),
            sum(math.log10(probability(ngram[-1:])) for ngram in doc_ngrams),
            sum(math.log10(probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_id, doc_ngrams in (
            (doc_id, extract_ngrams(text)) for doc_id, text in rows
        )
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_handles_edge_cases_across_blocks_and_shards(spark, order):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n * 7 % 300, vocabulary=12)) for n in range(60)),
    ]
    docs = documents(spark, rows, "score", "block", "learns")
    smoothing = Smoothing(order)
    scores = score_documents(
        docs, F.col("doc_id") % 4 != 0, smoothing, 2000, shard_grams=5000
    )
    assert_same_rows(
        scores,
        reference_scores(rows, lambda doc_id: bool((doc_id or 0) % 4), smoothing),
    )


def test_handles_edge_cases_across_regions(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n * 7 % 300, vocabulary=12)) for n in range(60)),
    ]
    sizes = {"block_bytes": 2000, "shard_grams": 2000, "region_blocks": 4}
    scores = score_documents(documents(spark, rows), F.col("doc_id") % 4 != 0, **sizes)
    expected = reference_scores(
        rows, lambda doc_id: bool((doc_id or 0) % 4), Smoothing()
    )
    assert_same_rows(scores, expected)


def test_handles_blocks_shorter_than_ngram_order(spark):
    rows = [(1, None), (2, ""), (3, "a")]
    scores = score_documents(documents(spark, rows), F.col("doc_id") != 2)
    assert_same_rows(
        scores, reference_scores(rows, lambda doc_id: doc_id != 2, Smoothing())
    )


def test_word_order_affects_model_score_but_not_unigram_baseline(spark):
    sentence = generate_text(1, 20)
    rows = [(n, f"{generate_text(n, 5)} {sentence}") for n in range(2, 30)]
    rows += [(0, sentence), (1, " ".join(sorted(sentence.split())))]
    scores = score_documents(documents(spark, rows), F.col("doc_id") > 1)
    original, reordered, *_ = sorted(scores.collect())
    assert original.base_score == pytest.approx(reordered.base_score)
    assert reordered.score < original.base_score < original.score - 10


def test_job_holds_out_one_fifth_of_documents(spark, tiny):
    def is_train(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    reference = reference_scores(
        read_document_texts(tiny).items(), is_train, Smoothing()
    )
    expected = [(doc_id, not in_train, *rest) for doc_id, in_train, *rest in reference]
    assert_same_rows(language_model_scores(spark, tiny), expected)


def test_handles_empty_training_set(spark):
    scores = score_documents(documents(spark, [(1, "a b")]), F.lit(False))
    assert scores.collect() == [(1, False, 3, 0, 0, 0.0, 0.0)]


def test_handles_empty_input(spark):
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
