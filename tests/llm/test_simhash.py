"""Tests that SimHash connected components match a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from returnscope.llm.components import connected_components
from returnscope.llm.queries import simhash_components
from returnscope.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_links,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[pos : pos + 3]).encode(), 42)
        for pos in starts
    ]
    bit_counts = [(np.array(hashes, np.uint64) >> bit & 1).sum() for bit in range(64)]
    return sum(2**bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_near_pairs(fingerprints, radius: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_components(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = find_component_roots(fingerprints, find_near_pairs(fingerprints))
    component_ids = {}
    for doc_id, fingerprint in sorted(
        doc_fingerprints, key=lambda row: (row[0] is None, row[0])
    ):
        component_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, component_ids[roots[fingerprint]])
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_edge_case_rows_and_near_duplicates_match_reference(spark):
    text = generate_text(1, 900)
    rows = [
        *make_edge_case_rows(),
        *((n, f"{text} {generate_text(n, 4 * n)}") for n in range(40)),
    ]
    rows.append((-1, text.upper()))
    result_rows = find_near_duplicates(
        documents(spark, rows, "fingerprint", "root", "key")
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ]
    assert_same_rows(actual, reference_components(rows))
    assert 3 < sum(row.component_id == -1 for row in result_rows) < 41


@pytest.mark.parametrize(
    "search", [SimHashConfig(tile_size=16), SimHashConfig(radius=5, spare_blocks=1)]
)
def test_tiling_dense_clusters_preserves_connectivity(spark, search):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    bit_flips = (rng.sample(range(63), rng.randrange(7)) for _ in range(900))
    fingerprints = {
        rng.choice(centres) ^ sum(2**bit for bit in bits) for bits in bit_flips
    } | {0, -(2**63)}
    edges_df = find_near_duplicate_links(
        spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)})), search
    )
    assert find_component_roots(
        fingerprints, edges_df.collect()
    ) == find_component_roots(
        fingerprints, find_near_pairs(fingerprints, search.radius)
    )


def test_connected_components_maps_chain_and_hub_nodes_to_min_node(spark):
    chain = random.Random(2).sample(range(-60, 60), 120)
    pairs = [*pairwise(chain), *((500, spoke) for spoke in range(200, 260))]
    edges = pa.table({"node": list(map(max, pairs)), "parent": list(map(min, pairs))})
    expected = [(node, -60) for node in range(-59, 60)]
    expected += [(node, 200) for node in (*range(201, 260), 500)]
    assert_same_rows(connected_components(spark.createDataFrame(edges)), expected)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    rows = [
        (1, "A b c"),
        (1, "A b c"),
        (2, "a B c"),
        (3, None),
        (4, " "),
        (None, "other words"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, "is_first")).drop("source")
    assert_same_rows(deduped_df, [(*rows[i], "extra") for i in (0, 3, 5)])


def test_job_formats_fingerprints_as_hex(spark, tiny):
    reference_rows = reference_components(read_document_texts(tiny).items())
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_rows
    ]
    assert_same_rows(simhash_components(spark, tiny), expected)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
