"""Read Latin-1 CSV exports whose headers differ from file to file.

Spark's CSV reader requires one schema for all files and cannot number a file's records, so files
are loaded as rows (``file_name``, ``kind``, ``content``) and parsed with built-in expressions. The
task that reads a file only splits it into records, which are then repartitioned so that field
parsing, type conversion and validation run in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions import text
from returnscope.operators.keys import first_per_key
from returnscope.operators.reshape import alias_columns
from returnscope.sources import schemas

EXPORT_SCHEMAS = {
    "orders": {
        name: dtype
        for name, dtype in schemas.SCHEMAS["order_sheet"].items()
        if name != "row_id"
    },
    "returns": schemas.SCHEMAS["return_sheet"],
}
RECORDS_PER_CHUNK = 2_000

_TYPE_PARSERS = {
    "date": text.read_date,
    "int": text.read_integer,
    "double": text.read_decimal,
}

# Only a leading quote opens a quoted field, and only LF and CRLF end a record. Possessive
# quantifiers keep matching time linear and stack depth constant, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_export_folder(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read each CSV file in a folder as one row of binary content, tagged with ``kind``."""
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.[cC][sS][vV]")
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    return files_df.select(file_name, F.lit(kind).alias("kind"), "content")


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by content hash, keeping the one whose ``file_name`` sorts first."""
    hashed_df = files_df.withColumn("digest", F.sha2("content", 256))
    return first_per_key(hashed_df, "digest", "file_name").drop("digest")


def extract_header_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per file and distinct ``raw_header``, with its normalized ``column_name``."""
    raw_header = F.explode(F.array_distinct(_parse_header())).alias("raw_header")
    headers_df = files_df.select("file_name", "kind", raw_header)
    return headers_df.withColumn("column_name", _normalize_header(F.col("raw_header")))


def parse_text_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each data record into its ``record_no``, ``fields`` and ``columns`` as strings.

    Empty fields become null, and columns missing from a file get their defaults. ``is_complete``
    indicates whether the field count matches the header. Each file also emits one placeholder row
    with a null ``record_no``, so that files without records still appear in the output.
    """
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in columns)
    )
    records = F.regexp_extract_all(_decode_content(), F.lit(_RECORD_PATTERN), 0)
    is_data = F.col("record_no") > 0
    records_df = (
        files_df.withColumn(
            "header", F.transform(_parse_header(), _resolve_column_name)
        )
        .withColumns({"places": positions, "width": F.size("header")})
        .select("file_name", "kind", "places", "width", F.posexplode_outer(records))
        .withColumnsRenamed({"pos": "record_no", "col": "record"})
        .repartition("file_name", F.floor(F.col("record_no") / RECORDS_PER_CHUNK))
        .withColumn("raw", F.when(is_data, _split_raw_fields(F.col("record"))))
    )
    return records_df.select(
        "file_name",
        "kind",
        F.when(is_data, F.col("record_no").cast("bigint")).alias("record_no"),
        F.transform("raw", _unquote_field).alias("fields"),
        F.when(is_data, F.size("raw") == F.col("width")).alias("is_complete"),
        *(
            _get_field(F.col("places")[index], name).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def parse_typed_records(files_df: DataFrame, kind: str) -> DataFrame:
    """Parse files of one ``kind`` with ``parse_text_records`` and apply the declared types.

    Only invalid records have a rejection ``reason`` and retain their raw ``fields``.
    """
    schema = EXPORT_SCHEMAS[kind]
    records_df = parse_text_records(
        files_df.filter(F.col("kind") == kind), list(schema)
    )
    parsed_cols = {
        name: _TYPE_PARSERS[data_type](F.col(name))
        for name, data_type in schema.items()
        if data_type in _TYPE_PARSERS
    }
    typed = F.col("typed")
    reason = F.when(~F.col("is_complete"), "wrong_field_count")
    for name in parsed_cols:
        reason = reason.when(
            F.col(name).isNotNull() & typed[name].isNull(), f"bad_{name}"
        )
    validated_df = records_df.withColumn(
        "typed", F.struct(*alias_columns(parsed_cols))
    ).withColumn("reason", reason)
    return validated_df.select(
        "file_name",
        "record_no",
        *(f"typed.{name}" if name in parsed_cols else name for name in schema),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("fields")).alias("fields"),
    )


def is_valid_record() -> Column:
    """Return a predicate that matches the valid data records from ``parse_typed_records``."""
    return F.col("record_no").isNotNull() & F.col("reason").isNull()


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``parse_typed_records``."""
    return records_df.filter(is_valid_record()).drop("reason", "fields")


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the records to quarantine from the output of ``parse_typed_records``."""
    rejected_df = records_df.filter(F.col("reason").isNotNull())
    return rejected_df.select("file_name", "record_no", "reason", "fields")


def _decode_content() -> Column:
    return F.decode("content", "ISO-8859-1")


def _parse_header() -> Column:
    """Return the fields of a file's first record, or null if it has no records."""
    return F.transform(
        _split_raw_fields(F.regexp_substr(_decode_content(), F.lit(_RECORD_PATTERN))),
        _unquote_field,
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _normalize_header(header: Column) -> Column:
    return F.lower(
        F.array_join(F.regexp_extract_all(header, F.lit(schemas.NAME_PART), 0), "_")
    )


def _resolve_column_name(header: Column) -> Column:
    name = _normalize_header(header)
    alias_matches = (
        F.when(name == alias, canonical)
        for alias, canonical in schemas.SHEET_SYNONYMS.items()
    )
    return F.coalesce(*alias_matches, name)


def _get_field(position: Column, name: str) -> Column:
    """Return the field at the 1-based ``position``; 0 means the column is missing from the file."""
    field = text.empty_to_null(_unquote_field(F.get("raw", position - 1)))
    if name not in schemas.SHEET_DEFAULTS:
        return field
    return F.when(position == 0, str(schemas.SHEET_DEFAULTS[name])).otherwise(field)
