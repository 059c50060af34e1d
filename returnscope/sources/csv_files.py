"""Read and write CSV files that round-trip losslessly.

A null is written as an empty field and an empty string as ``""``. Quotes are escaped by doubling,
whitespace is preserved, and quoted values may span lines.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from returnscope.runtime import files

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so cap the file size to limit what a single task must read.
RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with headers into the new folder ``path``."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or folder, with all columns as strings if ``schema`` is omitted.

    A mismatched header, wrong field count or malformed value fails the job.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No CSV files at {path}")
    # A nullValue sentinel that matches no real value makes Spark distinguish "" from null.
    df = spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema=schema,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    if not df.inputFiles():
        raise FileNotFoundError(f"No CSV files at {path}")
    return df
