"""Tests that the corpus pipeline applies its stages in sequence."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from returnscope import cli
from returnscope.llm.documents import read_documents, resolve_tokenizer_path
from returnscope.llm.queries import JOBS, PIECE_BPE
from returnscope.llm.shuffles import stored
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.llm.test_exact_duplicates import reference_duplicate_groups
from tests.llm.test_simhash import reference_components


def collect_stage_outputs(spark, docs_df, data_dir) -> list[list]:
    outputs = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, data_dir))
        outputs.append(docs_df.collect())
    return outputs


def assert_stages_consistent(
    raw, filtered, exact_deduped, near_deduped, mixed, encoded
) -> None:
    assert (
        set(mixed)
        <= set(near_deduped)
        <= set(exact_deduped)
        <= set(filtered)
        <= set(raw)
    )
    canonical_ids = [
        row[:1]
        for row in reference_duplicate_groups([row[:2] for row in filtered])
        if row[3]
    ]
    assert_same_rows([row[:1] for row in exact_deduped], canonical_ids)
    component_ids = {
        row[2] for row in reference_components([row[:2] for row in exact_deduped])
    }
    assert {row.doc_id for row in near_deduped} == component_ids
    assert max(Counter(mixed).values()) == 2
    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_BPE)
    )
    expected = [(row.doc_id, reference_tokenizer.encode(row.text)) for row in mixed]
    assert_same_rows([(row.doc_id, row.ids) for row in encoded], expected)


def test_each_stage_consumes_previous_stage_output(spark, tiny):
    outputs = collect_stage_outputs(spark, read_documents(spark, tiny), tiny)
    assert_stages_consistent(*outputs)
    _, filtered, _, near_deduped, mixed, encoded = outputs

    labels = pq.read_table(f"{tiny}/labels.parquet").to_pandas()
    assert (
        labels.doc_id.isin([row.doc_id for row in filtered]) == labels.quality
    ).mean() >= 0.97
    n_words_before, n_words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.05)
    assert_same_rows(corpus_pipeline.run(spark, tiny), encoded)


def test_handles_edge_case_rows_and_column_name_collisions(spark, data):
    pq.write_table(pa.table({"doc_id": [-7], "quality": [0]}), f"{data}/labels.parquet")
    colliding_columns = (
        "score",
        "key",
        "row",
        "fingerprint",
        "shard",
        "document",
        "ids",
        "n_tokens",
    )
    docs_df = documents(spark, make_edge_case_rows(), *colliding_columns).withColumn(
        "odd.name", F.lit(1)
    )
    assert_stages_consistent(*collect_stage_outputs(spark, docs_df, data))


def test_empty_input(spark, tiny):
    assert collect_stage_outputs(spark, documents(spark, []), tiny) == [[]] * 6


@pytest.mark.parametrize("name", ["phrase_fingerprints", "redacted_documents"])
def test_jobs_run_from_cli(spark, tiny, warehouse, name):
    arguments = [
        name,
        "--data",
        tiny,
        "--output",
        warehouse.root,
        "--save-as",
        "result",
    ]
    cli.main(arguments, {job.__name__: job for job in JOBS})
    assert warehouse.read("result").count() == read_documents(spark, tiny).count()
