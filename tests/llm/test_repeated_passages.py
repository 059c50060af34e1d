"""Tests for passage deduplication: compact windows, verification and removal of later copies."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnscope.llm import repeated_passages
from returnscope.llm.arrays import mix64
from returnscope.llm.compact_windows import (
    compact_windows,
    intersect,
    find_similar_spans,
    select_probe_positions,
)
from returnscope.llm.queries import deduplicated_passages
from returnscope.llm.repeated_passages import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
    split_words,
)

PASSAGE = generate_text("passage", 120)
SHORTEST = generate_text("shortest", 50)
LINE = generate_text("line", 40)
EDITED_PASSAGE = " ".join(
    [*PASSAGE.split()[:45], "new", *PASSAGE.split()[45:95], *PASSAGE.split()[96:]]
)

# The passage embedded between each document's unique prefix and suffix.
PASSAGES_BY_DOC_ID = {
    1: PASSAGE,
    2: PASSAGE.upper(),
    3: EDITED_PASSAGE,
    4: SHORTEST,
    5: SHORTEST,
    6: LINE,
    7: LINE,
}
PASSAGES_BY_DOC_ID |= dict.fromkeys(range(100, 400), PASSAGE)


def pad_with_random_words(doc_id: int, passage: str) -> str:
    """Pad both ends of a passage, using a large vocabulary to avoid extending a match by chance."""
    return f"{generate_text(doc_id, doc_id % 90 + 1, 10**9)}\n{passage}{generate_text(f'end {doc_id}', 30, 10**9)}"


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        (doc_id, pad_with_random_words(doc_id, f"{passage} "))
        for doc_id, passage in PASSAGES_BY_DOC_ID.items()
    ]
    return {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }


def signature_by_start(windows) -> list[tuple]:
    spans = zip(windows.signature, windows.first, windows.last)
    return [
        (start, signature)
        for signature, first, last in spans
        for start in range(first, last + 1)
    ]


@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 8), st.integers(0, 60))
def test_compact_windows_yield_each_sliding_window_minhash_once(
    values, width, boundary
):
    hashes_a = np.array(values, np.uint64)
    boundary = min(boundary, len(values))
    hashes_b = mix64(hashes_a)
    left_bounds = np.array([0, boundary])
    right_bounds = np.array([boundary, len(values)])
    starts = [*range(boundary - width + 1), *range(boundary, len(values) - width + 1)]
    minhashes = [
        np.uint64([hashes[pos : pos + width].min() for pos in starts])
        for hashes in (hashes_a, hashes_b)
    ]
    windows = [
        compact_windows(hashes, left_bounds, right_bounds, width)
        for hashes in (hashes_a, hashes_b)
    ]
    assert signature_by_start(windows[0]) == list(zip(starts, minhashes[0]))
    assert signature_by_start(intersect(*windows)) == list(
        zip(starts, mix64(minhashes[0]) + minhashes[1])
    )


@given(st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), max_size=5))
def test_similar_spans_match_brute_force_jaccard(moves):
    original = list(range(40))
    reordered = list(range(40))
    for source, target in moves:
        reordered.insert(target, reordered.pop(source))
    window_pairs = [
        (set(original[pos : pos + 12]), set(reordered[pos : pos + 12]))
        for pos in range(29)
    ]
    matches = [
        (a & b, len(a & b) / len(a | b))
        for a, b in window_pairs
        if len(a & b) >= 0.7 * len(a | b)
    ]
    spans = find_similar_spans(np.array(original), np.array(reordered), 12, 0.7)
    matched_positions = set().union(*(overlap for overlap, _ in matches))
    assert matched_positions <= {
        pos for start, end, _ in spans for pos in range(start, end)
    }
    assert all({start, end - 1} <= matched_positions for start, end, _ in spans)
    for start, end, similarity in spans:
        window_similarities = (
            len(a & b) / len(a | b) for a, b in window_pairs[start : max(end - 11, 0)]
        )
        assert (
            similarity
            == min((s for s in window_similarities if s >= 0.7), default=similarity)
            >= 0.7
        )


def test_keeps_first_occurrence_and_short_shared_lines(cleaned):
    for doc_id in (1, 4, 6, 7):
        assert cleaned[doc_id].text == pad_with_random_words(
            doc_id, f"{PASSAGES_BY_DOC_ID[doc_id]} "
        )
        assert (cleaned[doc_id].passages, cleaned[doc_id].n_removed_words) == ([], 0)


def test_removes_exact_duplicate_span_and_references_first_occurrence(cleaned):
    for doc_id in (2, 5, *range(100, 400)):
        row = cleaned[doc_id]
        source_id = 4 if doc_id == 5 else 1
        start = doc_id % 90 + 1
        assert row.text == pad_with_random_words(doc_id, "")
        assert (
            start,
            start + row.n_removed_words,
            source_id,
            source_id + 1,
            1.0,
        ) in row.passages
        for span in row.passages:
            doc_words, source_words = (
                split_words(pad_with_random_words(n, PASSAGES_BY_DOC_ID[n]))
                for n in (doc_id, span.source_id)
            )
            assert span.source_id < doc_id and span.similarity >= 0.8
            assert (
                len(
                    {*doc_words[span.start :][:50]}
                    & {*source_words[span.source_start :][:50]}
                )
                >= 45
            )


def test_removes_near_duplicate_passage(cleaned):
    assert cleaned[3].text == pad_with_random_words(3, "")
    assert all(0.8 <= passage.similarity < 1 for passage in cleaned[3].passages)


def test_earlier_fragments_do_not_mask_duplicates(spark):
    words = SHORTEST.split()
    rows = [
        (n, pad_with_random_words(n, " ".join([*words[n % 2 : 49 + n % 2], ""])))
        for n in range(40)
    ]
    rows += [(50, pad_with_random_words(50, f"{SHORTEST} ")), (51, "la " * 60)]
    duplicate_rows = [
        (60, pad_with_random_words(60, f"{SHORTEST} ")),
        (61, "la " * 700),
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows + duplicate_rows)
    ).select("doc_id", "text")
    assert_same_rows(result_df, [*rows, (60, pad_with_random_words(60, "")), (61, "")])


def replace_word(text: str, pos: int, word: str) -> str:
    return " ".join([*text.split()[:pos], word, *text.split()[pos + 1 :]])


def test_earlier_fragments_and_variants_do_not_mask_near_duplicates(spark):
    # The passages and their edits are synthetic test data.
    rows = []
    for group_id in range(12):
        passage = generate_text(f"family {group_id}", 50 + group_id % 3 * 10)
        words = passage.split()
        variants = [" ".join(words[pos : pos + 49]) for pos in range(len(words) - 48)]
        variants += [
            replace_word(replace_word(passage, 21, f"a{n}"), 35, f"b{n}")
            for n in range(30)
        ]
        variants += [passage, replace_word(passage, 23 + group_id, "changed")]
        rows += [
            (n, pad_with_random_words(n, f"{text} "))
            for n, text in enumerate(variants, 100 * group_id)
        ]
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }

    seen_windows, n_near_duplicates = {}, 0
    for doc_id, text in rows:
        words = split_words(text)
        shingles = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
        expected = set()
        for pos in range(len(words) - 49):
            window = set(shingles[pos : pos + 46])
            candidates = seen_windows.setdefault(
                (shingles[pos], shingles[pos + 45]), []
            )
            max_similarity = max(
                (
                    len(window & candidate) / len(window | candidate)
                    for candidate in candidates
                ),
                default=0,
            )
            expected.update(range(pos, pos + 50) if max_similarity >= 0.8 else ())
            n_near_duplicates += 0.8 <= max_similarity < 1
            candidates.append(window)
        removed_positions = {
            pos
            for span in results_by_id[doc_id].passages
            for pos in range(span.start, span.end)
        }
        assert removed_positions == expected, doc_id
    assert n_near_duplicates >= 12


def test_keeps_only_first_occurrence_within_document(spark):
    # The passages and the edit are synthetic test data.
    other_passage = generate_text("other", 60)
    filler_a = generate_text("one", 20)
    filler_b = generate_text("two", 20)
    cases = [
        (
            f"{PASSAGE} {filler_a} {PASSAGE} {filler_b} {PASSAGE}",
            f"{PASSAGE} {filler_a} {filler_b} ",
        ),
        (f"{SHORTEST} {SHORTEST}", f"{SHORTEST} "),
        (
            f"{other_passage} and {replace_word(other_passage, 30, 'changed')}",
            f"{other_passage} and ",
        ),
        (f"{LINE} or {LINE}", f"{LINE} or {LINE}"),
        ("now sing " + "la " * 400, "now sing " + "la " * 50),
        ("do " * 99, "do " * 99),
    ]
    result_df = remove_repeated_passages(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), enumerate(expected for _, expected in cases)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c d"]), st.integers(1, 50)), min_size=1
    ),
    st.integers(5, 44),
    st.sampled_from("abz"),
)
def test_near_duplicate_of_repetitive_text_probes_a_source_signature(
    phrase_counts, pos, word
):
    source = " ".join(
        (" ".join(" ".join([phrase] * n) for phrase, n in phrase_counts).split() * 50)[
            :50
        ]
    )
    config = repeated_passages.MatchConfig()
    texts = (replace_word(source, pos, word), source)
    query_shingles, source_shingles = (
        repeated_passages._Shingles(pa.array([text]), config) for text in texts
    )
    frequencies = (query_shingles.hashes[:, None] == source_shingles.hashes).sum(axis=1)
    probe_pos, paired_pos = select_probe_positions(
        query_shingles.hashes, frequencies, np.ones(46, bool), 46, 0.8
    )
    probe_signatures = np.where(
        paired_pos >= 0,
        query_shingles.joint(probe_pos, paired_pos),
        query_shingles.hashes[probe_pos],
    )
    source_signatures = repeated_passages._signatures_by_kind(
        source_shingles, np.arange(46), config
    )
    assert any(
        np.isin(probe_signatures, signatures).any()
        for _, _, signatures in source_signatures
    )


def test_probes_prefer_rare_resolved_shingles_over_frequent_unresolved_ones():
    is_unresolved = np.arange(46) >= 40
    probe_pos, _ = select_probe_positions(
        np.arange(46), np.where(is_unresolved, 9000, 2), is_unresolved, 46, 0.8
    )
    assert len(probe_pos) == 6 and not is_unresolved[probe_pos].any()


def test_shared_repeated_word_does_not_cause_candidate_pair_explosion(
    spark, monkeypatch
):
    # These repetitive texts are synthetic test data.
    def repeat_words(*words: str) -> str:
        return "".join(f"{word} " * 30 for word in words)

    rows = [(n, repeat_words(f"a{n}", "la", f"b{n}")) for n in range(60)]
    rows += [(100 + n, "do " * 47 + repeat_words(f"a{n}", f"d{n}")) for n in range(60)]
    rows += [(200 + n, repeat_words(f"w{n // 12}", f"v{n % 12}")) for n in range(144)]
    rows = [(doc_id, pad_with_random_words(doc_id, text)) for doc_id, text in rows]
    duplicate_row = (400, pad_with_random_words(400, repeat_words("w7", "v7")))
    original_verify = repeated_passages._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(repeated_passages, "_verified", count_and_verify)
    result_df = remove_repeated_passages(
        documents(spark, [*rows, duplicate_row])
    ).select("doc_id", "text")
    assert_same_rows(result_df, [*rows, (400, pad_with_random_words(400, ""))])
    assert sum(pair_counts) < 40 * len(rows)


def test_keeps_edge_case_rows_and_removes_duplicated_text(spark):
    rows = [*make_edge_case_rows(), (None, generate_text("twice", 70))]
    repetitive_row = (1, "la " * 5000)
    truncated_row = (1, "la " * 50)
    duplicate_rows = [(2000, generate_text("long", 40_000)), (2001, "la " * 5000)]
    duplicate_rows += [(2002, generate_text("twice", 70))] * 2
    docs_df = documents(
        spark,
        [*rows, repetitive_row, *duplicate_rows],
        "passages",
        "n_removed_words",
        "key",
        "words",
    )
    result_df = remove_repeated_passages(docs_df).select("doc_id", "text")
    assert_same_rows(
        result_df,
        [*rows, truncated_row, *((doc_id, "") for doc_id, _ in duplicate_rows)],
    )


def test_job_removes_all_exact_repeats_and_preserves_unique_documents(spark, small):
    words_by_id = {
        doc_id: split_words(text)
        for doc_id, text in sorted(read_document_texts(small).items())
    }

    def hash_ngrams(doc_id: int, length: int) -> list[int]:
        words = words_by_id[doc_id]
        return [
            hash(tuple(words[pos : pos + length]))
            for pos in range(len(words) - length + 1)
        ]

    results_by_id = {
        row.doc_id: row for row in deduplicated_passages(spark, small).collect()
    }
    seen_windows = set()
    seen_shingles = set()
    has_duplicate_counts = Counter()
    for doc_id in words_by_id:
        removed_positions = {
            pos
            for span in results_by_id[doc_id].passages
            for pos in range(span.start, span.end)
        }
        windows, shingles = hash_ngrams(doc_id, 50), hash_ngrams(doc_id, 5)
        duplicate_starts = [
            pos for pos, window in enumerate(windows) if window in seen_windows
        ]
        first_positions = {}
        duplicate_starts += [
            n
            for n, window in enumerate(windows)
            if n - first_positions.setdefault(window, n) >= 50
        ]
        assert {
            pos + offset for pos in duplicate_starts for offset in range(50)
        } <= removed_positions
        source_ids = set(results_by_id[doc_id].source_doc_ids)
        assert (
            source_ids <= {doc_id}
            or sum(shingle in seen_shingles for shingle in shingles) >= 41
        )
        n_self_matches = sum(
            n - first_positions.setdefault(shingle, n) >= 45
            for n, shingle in enumerate(shingles)
        )
        assert doc_id not in source_ids or n_self_matches >= 41
        seen_windows.update(windows)
        seen_shingles.update(shingles)
        has_duplicate_counts[results_by_id[doc_id].has_duplicate] += 1
    assert has_duplicate_counts[True] and has_duplicate_counts[False]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
