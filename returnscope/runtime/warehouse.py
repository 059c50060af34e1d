"""Versioned storage for the tables, reports and models that jobs publish.

Spark writes every output to a new subfolder, and the write is committed by a small numbered
manifest in ``_versions`` that lists the current subfolders::

    <root>/orders/_versions/00000002.json
    <root>/orders/00000002-5f1c09ab/part-...parquet

As a result, a rerun replaces an output atomically, an interrupted job leaves the previous version
intact, and a job can read the table that it is overwriting. This module never deletes data.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from returnscope.operators.keys import first_per_key
from returnscope.operators.reshape import union_all
from returnscope.runtime import files
from returnscope.runtime.documents import iter_json_chunks
from returnscope.runtime.scratch import new_scratch_path
from returnscope.sources import csv_files

# Compaction threshold. An upserted table is fully rewritten once it has this many deltas. For
# appends, this many folders of one generation are merged into one folder of the next generation.
MAX_PENDING_CHANGES = 12

Batch = int | str | None


@dataclass
class Version:
    """Manifest for one version of an output. ``batch`` identifies the last batch applied."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    generations: list[int] = field(default_factory=list)
    format: str | None = None
    schema: dict | None = None
    key: str | None = None
    batch: Batch = None


class Warehouse:
    """Named outputs under ``root``, by default a new folder in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def has(self, name: str) -> bool:
        """Return whether ``name`` has been published."""
        return self._current(name).number > 0

    def last_batch(self, name: str) -> Batch:
        """Return the ID of the last batch applied to ``name``."""
        return self._current(name).batch

    def location(self, name: str) -> str:
        """Return the folder of the latest committed write to ``name``."""
        return f"{self.root}/{name}/{self._published(name).folders[-1]}"

    def superseded(self, name: str) -> list[str]:
        """List the folders of superseded and aborted writes, which a retention job may delete."""
        version = self._published(name)
        return [
            f"{self.root}/{name}/{folder}"
            for folder in files.list_names(self.spark, f"{self.root}/{name}")
            if folder < f"{version.number + 1:08d}" and folder not in version.folders
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table or report; later writes do not affect the result."""
        version = self._published(name)
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.root}/{name}/{folder}" for folder in version.folders]
        if version.format == "csv":
            return csv_files.read_csv(self.spark, paths[0], schema)
        reader = self.spark.read.format(version.format).schema(schema)
        if version.key and len(paths) > 1:
            return _merge_layers([reader.load(path) for path in paths], version.key)
        return reader.load(paths).select(*schema.names)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        batch: Batch = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the Parquet table ``name``, unless ``check`` raises; return its stored rows."""
        with self._next(name, _build_version(rows, "parquet", batch=batch)) as folder:
            rows.write.parquet(folder, partitionBy=list(partition_by))
            if check:
                check(self.spark.read.schema(rows.schema).parquet(folder))
        return self.read(name)

    def write_csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the CSV output ``name`` and return its stored rows."""
        with self._next(name, _build_version(rows, "csv")) as folder:
            csv_files.write_csv(rows, folder)
        return self.read(name)

    def write_json(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the JSON Lines report ``name`` and return its stored rows."""
        with self._next(name, _build_version(rows, "json")) as folder:
            rows.write.json(folder, ignoreNullFields=False)
        return self.read(name)

    def append(self, name: str, rows: DataFrame, batch: Batch) -> None:
        """Append ``rows`` to a table, unless ``batch`` is a retry of the last batch applied.

        Tiered compaction keeps folder count and write amplification logarithmic in the batch count.
        """
        self._extend(name, rows, batch, key=None)
        tail = -MAX_PENDING_CHANGES
        while (old := self._current(name)).generations[tail:] == [
            old.generations[-1]
        ] * -tail:
            new = replace(
                old, folders=old.folders[:tail], generations=old.generations[:tail]
            )
            with self._next(name, new, old, old.generations[-1] + 1) as folder:
                paths = (
                    f"{self.root}/{name}/{subfolder}"
                    for subfolder in old.folders[tail:]
                )
                self.spark.read.schema(rows.schema).parquet(*paths).write.parquet(
                    folder
                )

    def upsert(self, name: str, rows: DataFrame, key: str, batch: Batch) -> None:
        """Upsert ``rows`` on their non-null ``key``, unless ``batch`` is a retry.

        Rows are written as a delta, so outside compaction the cost is independent of table size.
        """
        self._extend(name, rows, batch, key)
        if len(self._current(name).folders) > MAX_PENDING_CHANGES:
            self.compact(name)

    def compact(self, name: str) -> None:
        """Compact an appended or upserted table into a single folder for faster reads."""
        self.write(name, self.read(name), batch=self.last_batch(name))

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a new folder and commit it as the next version of ``name`` on success."""
        with self._next(name, Version()) as folder:
            yield folder

    def write_note(self, name: str, document: dict) -> None:
        """Overwrite the JSON document ``name``, serializing iterators as arrays."""
        with self.replacing(name) as folder:
            files.create_text(
                self.spark, f"{folder}/note.json", iter_json_chunks(document)
            )

    def read_note(self, name: str) -> dict:
        """Read a JSON document stored by ``write_note``."""
        return json.loads(
            files.read_text(self.spark, f"{self.location(name)}/note.json")
        )

    def _extend(
        self, name: str, rows: DataFrame, batch: Batch, key: str | None
    ) -> None:
        current = self._current(name)
        if batch is not None and current.batch == batch:
            return
        inherited_fields = {
            "folders": current.folders,
            "generations": current.generations,
        }
        version = _build_version(
            rows, "parquet", key=key, batch=batch, **inherited_fields
        )
        with self._next(name, version, after=current) as folder:
            rows.write.parquet(folder)

    @contextmanager
    def _next(
        self,
        name: str,
        version: Version,
        after: Version | None = None,
        generation: int = 0,
    ) -> Iterator[str]:
        version.number = (after or self._current(name)).number + 1
        version.folders = [
            *version.folders,
            f"{version.number:08d}-{uuid.uuid4().hex[:8]}",
        ]
        version.generations = [*version.generations, generation]
        yield f"{self.root}/{name}/{version.folders[-1]}"
        manifest_path = self._version_file(name, version.number)
        files.create_text(self.spark, manifest_path, json.dumps(asdict(version)))

    def _version_file(self, name: str, number: int) -> str:
        return f"{self.root}/{name}/_versions/{number:08d}.json"

    def _current(self, name: str) -> Version:
        """Find the latest version by binary search over the consecutive version numbers.

        This avoids listing the many manifests that a streaming job accumulates.
        """

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(name, number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
        if not number:
            return Version()
        return Version(
            **json.loads(files.read_text(self.spark, self._version_file(name, number)))
        )

    def _published(self, name: str) -> Version:
        version = self._current(name)
        if not version.number:
            raise FileNotFoundError(f"'{name}' has not been published in {self.root}")
        return version


def _build_version(rows: DataFrame, file_format: str, **kwargs) -> Version:
    return Version(format=file_format, schema=rows.schema.jsonValue(), **kwargs)


def _merge_layers(layers: list[DataFrame], key: str) -> DataFrame:
    """Merge the delta layers into the base layer, keeping the latest row for each key."""
    base_df, *deltas = layers
    changes_df = union_all(
        df.withColumn("_age", F.lit(age)) for age, df in enumerate(deltas[::-1])
    )
    latest_df = (
        first_per_key(changes_df, key, "_age") if len(deltas) > 1 else changes_df
    )
    unchanged_df = base_df.join(changes_df.select(key), key, "left_anti")
    return unchanged_df.unionByName(latest_df.drop("_age")).select(*base_df.columns)
