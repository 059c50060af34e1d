"""Tests that encoding and decoding match the SentencePiece library."""

from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from returnscope.llm.documents import resolve_tokenizer_path
from returnscope.llm.queries import PIECE_BPE, sentence_piece_round_trip
from returnscope.llm.sentence_pieces import MAX_ROUNDS, Decoder, Encoder, decode, encode
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_texts,
)

TOKENIZER_PATH = resolve_tokenizer_path(PIECE_BPE)
LIBRARY = SentencePieceProcessor(model_file=TOKENIZER_PATH)
ENCODER = Encoder(TOKENIZER_PATH)
DECODER = Decoder(TOKENIZER_PATH)
TEXT_FRAGMENTS = [
    *" \n\r\ta1=é中😀▁\x00",
    "   ",
    "aa",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    ");",
]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_sentencepiece(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == LIBRARY.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.sampled_from([1, 198, 172])), min_size=1)
)
def test_decode_matches_sentencepiece(rows):
    decoded = DECODER.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [LIBRARY.decode(ids) for ids in rows]


def test_bpe_merges_match_sentencepiece_across_word_lengths():
    lengths = (MAX_ROUNDS - 2, MAX_ROUNDS - 1, MAX_ROUNDS, 20_000)
    long_texts = ("a" * 20_000, " " * 20_000, generate_text(1, 6000).replace(" ", ""))
    texts = [text[:length] for text in long_texts for length in lengths]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == LIBRARY.encode(texts)


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows()
    result_df = decode(
        encode(documents(spark, rows, "ids", "decoded"), TOKENIZER_PATH), TOKENIZER_PATH
    )
    expected = [
        (doc_id, LIBRARY.encode(text or ""), (text or "").replace("▁", " "))
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "ids", "decoded"), expected)


def test_job_computes_checksums_for_every_document(spark, tiny):
    expected = []
    for doc_id, text in read_document_texts(tiny).items():
        ids = LIBRARY.encode(text)
        hash_inputs = (",".join(map(str, ids)), LIBRARY.decode(ids))
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    assert_same_rows(sentence_piece_round_trip(spark, tiny), expected)


def test_empty_input_and_null_ids(spark):
    assert (
        decode(encode(documents(spark, []), TOKENIZER_PATH), TOKENIZER_PATH).collect()
        == []
    )
    assert (
        decode(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), TOKENIZER_PATH)
        .first()
        .decoded
        == ""
    )
