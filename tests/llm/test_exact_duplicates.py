"""Test exact duplicate detection across chunk sizes and under fingerprint collisions."""

import re
from collections import defaultdict

import duckdb
import pytest

from returnscope.llm.definitions import EXACT_DUPLICATE_GROUPS
from returnscope.llm.exact_duplicates import (
    HashConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from returnscope.llm.queries import exact_duplicate_groups
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def reference_duplicate_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in groups.values()
        for i, doc_id in enumerate(ids)
    ]


def test_handles_edge_cases_and_long_texts_differing_in_last_character(spark):
    long_text = generate_text("long", 40_000)
    rows = [
        *make_edge_case_rows(),
        (5, long_text.replace(" ", "\t\n")),
        (6, long_text[:-1] + "!"),
        (7, "two\nWords"),
    ]
    rows += [(8, "two Words "), (9, "two words"), (-4, "two   Words")]
    docs = documents(spark, rows, "key", "chunk", "leader", "kept")
    assert_same_rows(
        find_exact_duplicates(docs).drop("key"), reference_duplicate_groups(rows)
    )


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    rows = list(
        enumerate(["xxabc", "xxcba", "xxbac", "xxcba", "xxabc", "xxbac", "other"])
    )
    byte_sum_hash = HashConfig(chunk_bytes=2, base=1)
    result = find_exact_duplicates(documents(spark, rows), byte_sum_hash)
    assert_same_rows(result.drop("key"), reference_duplicate_groups(rows))


@pytest.mark.parametrize("chunk_bytes", [7, 2**16])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    hash_config = HashConfig(chunk_bytes)
    data = f"é {generate_text(1, 90)}".encode()
    hashes = [
        sum(byte * pow(hash_config.base, i, prime) for i, byte in enumerate(data))
        % prime
        for prime in hash_config.primes
    ]
    result = compute_fingerprints(
        documents(spark, [(1, data.decode())]), hash_config
    ).first()
    assert tuple(result.fingerprint) == (len(data), *hashes)


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    rows = [(2, "a  b"), (2, "a  b"), (3, "a b"), (4, None), (5, "")]
    docs = documents(spark, rows, "key", "row")
    expected = [(2, "a  b", None, "extra", "extra"), (4, None, None, "extra", "extra")]
    assert_same_rows(drop_exact_duplicates(docs), expected)


def test_deduplication_avoids_shuffling_text_when_duplicates_are_few(spark, tiny):
    deduped = drop_exact_duplicates(spark.read.parquet(f"{tiny}/documents.parquet"))
    assert (
        "hashpartitioning"
        not in deduped._jdf.queryExecution().executedPlan().toString()
    )


def test_deduplication_works_without_broadcast_joins(spark, as_if_large):
    rows = [*make_edge_case_rows(), (5, "two\tWords"), (None, "no id")]
    deduped = drop_exact_duplicates(documents(spark, rows)).select("doc_id")
    assert_same_rows(
        deduped,
        [
            (doc_id,)
            for doc_id, *_, is_kept in reference_duplicate_groups(rows)
            if is_kept
        ],
    )


def test_job_matches_sql_definition(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/documents.parquet").to_view("documents")
        expected = connection.sql(EXACT_DUPLICATE_GROUPS).fetchall()
    assert_same_rows(exact_duplicate_groups(spark, small), expected)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
