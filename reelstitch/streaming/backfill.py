"""Backfill a streaming job by replaying deliveries already stored in a table."""

import json
import math
from itertools import zip_longest
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lpad
from pyspark.sql.streaming import DataStreamWriter

from reelstitch.operators.batches import (
    DEFAULT_BATCHES,
    compute_batch_boundaries,
    batch_number,
)
from reelstitch.sources import filesystem
from reelstitch.sources.store import TableStore
from reelstitch.sources.tables import SCHEMAS

# Approximate cap on Parquet input per batch; exceeded if more than this arrived at once.
BATCH_BYTES = 16 * 2**30

# The column that defines each table's arrival order.
ARRIVAL_COLUMNS = {
    "film_ratings": "delivered_on",
    "scrape_files": "file_no",
    "metadata_lines": "line_no",
    "rating_lines": "line_no",
}


def read_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream Parquet files from a directory using the schema of a standard table."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(path)


def catch_up(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data."""
    writer.trigger(availableNow=True).start().awaitTermination()


class Feed:
    """Replay a standard table as a ``stream`` through a landing directory under the store's root.

    Each run stages the table's new rows and records the source files it has seen. The next run
    resumes from that state and also picks up late-arriving rows for earlier dates.
    """

    def __init__(self, store: TableStore, data_dir: str, name: str):
        self._spark = store.spark
        self._source = f"{data_dir}/{name}.parquet"
        self._schema = SCHEMAS[name]
        self._arrival = ARRIVAL_COLUMNS[name]
        self._drafts, self._staging, self._landing = (
            f"{store.root}/{subdir}/{name}"
            for subdir in ("drafts", "staging", "landing")
        )
        self.stream = read_stream(store.spark, f"{self._landing}/*", name)

    def stage(self, batch_bytes: int) -> list[str]:
        """Stage new rows in one pass and return all partitions not yet visible to the stream."""
        run_manifests = filesystem.glob_paths(
            self._spark, f"{self._staging}/*/_files.json"
        )
        seen_files = (
            json.loads(filesystem.read_text(self._spark, run_manifests[-1]))
            if run_manifests
            else {}
        )
        files = filesystem.list_data_files(self._spark, self._source)
        if files != seen_files or not run_manifests:
            changed_paths = [
                path for path in files if files[path] != seen_files.get(path)
            ]
            n_batches = math.ceil(
                sum(files[path][0] for path in changed_paths) / batch_bytes
            )
            if all(files.get(path) == stats for path, stats in seen_files.items()):
                pending_df = self._read(changed_paths)
            else:
                landed_paths = filesystem.glob_paths(self._spark, f"{self._landing}/*")
                pending_df = self._read(list(files)).exceptAll(
                    self._read(landed_paths + self._staged())
                )
            temp_path = self._write_parts(pending_df, max(n_batches, DEFAULT_BATCHES))
            filesystem.create_text(
                self._spark, f"{temp_path}/_files.json", json.dumps(files)
            )
            filesystem.move(
                self._spark, temp_path, f"{self._staging}/{len(run_manifests):09}"
            )
        return self._staged()

    def release(self, partition_path: str) -> None:
        filesystem.move(self._spark, partition_path, f"{self._landing}/{uuid4().hex}")

    def _staged(self) -> list[str]:
        return filesystem.glob_paths(self._spark, f"{self._staging}/*/part=*")

    def _read(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write_parts(self, df: DataFrame, n_batches: int) -> str:
        temp_path = f"{self._drafts}/{uuid4().hex}"
        if boundaries := compute_batch_boundaries(df, self._arrival, n_batches):
            batch_id = lpad(
                batch_number(col(self._arrival), boundaries).cast("string"), 9, "0"
            )
            df.withColumn("part", batch_id).write.partitionBy("part").parquet(temp_path)
        else:
            # An empty stream still needs one batch to create its output tables.
            df.write.parquet(f"{temp_path}/part=0")
        return temp_path


def backfill(
    writer: DataStreamWriter, *feeds: Feed, batch_bytes: int = BATCH_BYTES
) -> None:
    """Replay the feeds in arrival order, processing one partition per feed at a time.

    The query stops between batches and resumes from its checkpoint, as it would under a scheduler.
    """
    batches = list(zip_longest(*(feed.stage(batch_bytes) for feed in feeds)))
    for partition_paths in batches or [()]:
        for feed, partition_path in zip(feeds, partition_paths):
            if partition_path:
                feed.release(partition_path)
        catch_up(writer)
