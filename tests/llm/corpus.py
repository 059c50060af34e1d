"""Helpers to build small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "One",
    "two Words",
    "ÄÖ äö no break \x00 \x1c 中文 😀 é",
    "we'll  see<|endoftext|> <s> ▁x 'quoted'\r\n\r\n",
]

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def generate_text(seed, n_words: int, vocabulary: int = 50_000) -> str:
    """Generate a text of ``n_words`` random, letters-only words."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "etaoinshrd"))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, duplicate rows and ids, and null ids."""
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 40_000)]
    duplicate_row = (first_id - 1, generate_text("twice", 70))
    id_edge_cases = [(first_id - 1, "same id"), (None, "no id"), (None, None)]
    return [*enumerate(texts, first_id), duplicate_row, duplicate_row, *id_edge_cases]


def to_arrow_table(rows) -> pa.Table:
    """Convert (doc_id, text) or (doc_id, text, source) tuples to an Arrow table."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark, rows, *extra_cols: str) -> DataFrame:
    """Create a multi-partition DataFrame, adding ``extra_cols`` to test column name collisions."""
    docs = spark.createDataFrame(to_arrow_table(rows)).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in extra_cols})


def read_document_texts(data_dir) -> dict[int, str]:
    """Read the ``documents`` table as a mapping from document id to text."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
