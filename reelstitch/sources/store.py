"""Parquet output tables with atomic commits, so an interrupted job never exposes partial writes.

Every write goes to a new directory. A versioned manifest, written last, lists the directories in
each table, so readers see all of a commit or none of it. Nothing is overwritten or deleted.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstitch.session import run_concurrently
from reelstitch.sources import filesystem
from reelstitch.workspace import new_scratch_path

# Compact recent appends into one directory at this count. Older directories are left untouched.
APPENDS_PER_FOLDER = 32


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    `merge` is a merge-on-read function, such as "latest row per key" or "sum per key", that lets
    each batch write only its own changes. It must accept its own output as input.
    `check` validates each write before it is visible to readers, and may raise to reject it.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    check: Callable[[DataFrame], None] | None = None


def sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def sum_columns(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*totals)

    return sum_columns


class TableStore:
    """A collection of tables under one root directory. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at `root`, or a new one in the session's shared scratch directory."""
        self.spark = spark
        self.root = root or new_scratch_path(spark, "tables")
        self._version = filesystem.count_matches(spark, self._manifest_path("*"))

    @property
    def position(self) -> int | None:
        """The writer's input offset as of the last commit."""
        return self._manifest()["position"]

    def has(self, table: Table) -> bool:
        return table.name in self._manifest()["tables"]

    def changes(self, table: Table) -> DataFrame:
        """Read a table's rows as written, without applying its merge function."""
        entry = self._manifest()["tables"][table.name]
        return self._scan(
            StructType.fromJson(entry["schema"]), entry["settled"] + entry["recent"]
        )

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of a table as of the last commit; later commits do not affect it."""
        return table.merge(self.changes(table))

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a table's contents and read back the committed result."""
        self.commit(replace={table: df})
        return self.read(table)

    def export(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Export `df` to ``<root>/<name>`` as plain Parquet that any reader can open.

        Data is written to a temporary directory and renamed once complete. The previous export is
        archived under ``<root>/earlier``.
        """
        path, version = f"{self.root}/{name}", uuid4().hex
        temp_path = f"{self.root}/drafts/{name}-{version}"
        df.write.partitionBy(*partition_by).parquet(temp_path)
        if filesystem.exists(self.spark, path):
            filesystem.move(self.spark, path, f"{self.root}/earlier/{name}-{version}")
        filesystem.move(self.spark, temp_path, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit(
        self,
        append: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        position: int | None = None,
    ) -> None:
        """Atomically commit writes to multiple tables together with the input offset."""
        manifest = self._manifest()
        entries, writes = manifest["tables"], {}
        for table, df in (replace or {}).items():
            writes[table.name] = partial(self._replaced, table, df)
        for table, df in (append or {}).items():
            writes[table.name] = partial(
                self._appended, table, df, entries.get(table.name)
            )
        entries.update(zip(writes, run_concurrently(self.spark, *writes.values())))
        if position is not None:
            manifest["position"] = position
        manifest["version"] += 1
        path = self._manifest_path(manifest["version"])
        filesystem.create_text(self.spark, path, json.dumps(manifest))

    def _replaced(self, table: Table, df: DataFrame) -> dict:
        directory = self._write(table, df)
        return {"schema": df.schema.jsonValue(), "settled": [directory], "recent": []}

    def _appended(self, table: Table, df: DataFrame, entry: dict | None) -> dict:
        if entry is None:
            return self._replaced(table, df)
        if len(entry["recent"]) + 1 < APPENDS_PER_FOLDER:
            return entry | {"recent": [*entry["recent"], self._write(table, df)]}
        compacted_df = table.merge(self._scan(df.schema, entry["recent"]).union(df))
        return entry | {
            "settled": [*entry["settled"], self._write(table, compacted_df)],
            "recent": [],
        }

    def _write(self, table: Table, df: DataFrame) -> str:
        directory = f"{table.name}/{uuid4().hex}"
        df.write.parquet(f"{self.root}/{directory}")
        if table.check:
            table.check(self._scan(df.schema, [directory]))
        return directory

    def _scan(self, schema: StructType, directories: list[str]) -> DataFrame:
        paths = [f"{self.root}/{directory}" for directory in directories]
        return self.spark.read.schema(schema).parquet(*paths)

    def _manifest_path(self, version: int | str) -> str:
        return f"{self.root}/manifests/{version}.json"

    def _manifest(self) -> dict:
        version = self._version
        while filesystem.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        self._version = version
        if not version:
            return {"version": 0, "position": None, "tables": {}}
        return json.loads(
            filesystem.read_text(self.spark, self._manifest_path(version))
        )
