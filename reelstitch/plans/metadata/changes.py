"""Upsert incremental metadata deliveries into the snapshot and track the change history.

A version is a clean metadata row with its ``exported_at``, ``line_no`` and ``is_removal``. Snapshot
versions have a null timestamp, so any delivered version supersedes them. Removals are stored as
tombstone versions, so that a late-arriving older version cannot restore a deleted film.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit, struct, when

from reelstitch.operators.batches import DEFAULT_BATCHES, iter_arrival_batches
from reelstitch.operators.dedup import dedup_keep_first
from reelstitch.operators.ordering import (
    OrderedGroups,
    lead_value,
    lag_value,
    sum_preceding,
)
from reelstitch.plans.metadata.cleaning import (
    ADULT,
    CSV_CASTS,
    is_not_adult,
    read_metadata,
)
from reelstitch.sources.csv_records import split_csv_records
from reelstitch.sources.quarantine import ValidationResult, split_by_reason
from reelstitch.sources.store import Table, TableStore
from reelstitch.sources.tables import METADATA_FIELDS, read_table
from reelstitch.workspace import materialize

FILM_COLUMNS = (
    "id",
    *(name for name in METADATA_FIELDS if name not in ("id", "adult")),
)
TRACKED_COLUMNS = ("title", "budget", "revenue", "runtime")


def latest_first_order() -> list[Column]:
    """Return the sort order that puts a film's latest version first."""
    return [desc_nulls_last("exported_at"), desc("line_no")]


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each film, which may be a tombstone."""
    return dedup_keep_first(versions, ["id"], latest_first_order())


VERSIONS = Table("metadata", merge=latest_versions)
QUARANTINE = Table("metadata_quarantine")
HISTORY = Table("metadata_history")


def build_initial_versions(snapshot: DataFrame) -> DataFrame:
    """Build each film's initial version from its first row in the cleaned snapshot."""
    deduplicated = dedup_keep_first(
        snapshot.filter(col("id").isNotNull()), ["id"], ["line_no"]
    )
    return deduplicated.select(
        *FILM_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("exported_at"),
        "line_no",
        lit(False).alias("is_removal"),
    )


def parse_delivered_versions(lines: DataFrame) -> ValidationResult:
    """Parse delivered CSV records into versions. A record flagged adult becomes a tombstone."""
    records = split_csv_records(lines, "csv_text", METADATA_FIELDS)
    converted = CSV_CASTS.convert(records.withColumnRenamed("reason", "unreadable"))
    is_removal = col("adult").eqNullSafe(ADULT)
    reason = (
        when(col("unreadable").isNotNull(), col("unreadable"))
        .when(col("id").isNull(), "id is not a whole number")
        .when(is_not_adult(), col("reason"))
        .when(~is_removal, "adult is neither True nor False")
    )
    versions, quarantined = split_by_reason(
        converted.withColumn("reason", reason), lines.columns
    )
    version_cols = ["exported_at", "line_no", is_removal.alias("is_removal")]
    return ValidationResult(versions.select(*FILM_COLUMNS, *version_cols), quarantined)


def versions_to_metadata(current_versions: DataFrame) -> DataFrame:
    """Build the metadata table from each film's latest version, excluding tombstones."""
    return current_versions.filter(~col("is_removal")).select(
        *FILM_COLUMNS, "exported_at"
    )


def merge_deliveries(
    store: TableStore, snapshot: DataFrame, lines: DataFrame, n_batches: int
) -> None:
    """Initialize the store from the snapshot if needed, then merge the unprocessed lines.

    Each batch commits its last line number as a checkpoint, so an interrupted run is safe to retry.
    """
    if not store.has(VERSIONS):
        store.commit(replace={VERSIONS: build_initial_versions(snapshot)})
    if (checkpoint := store.position) is not None:
        lines = lines.filter(col("line_no") > checkpoint)
    for last_line, batch in iter_arrival_batches(lines, "line_no", n_batches):
        versions, quarantined = parse_delivered_versions(batch)
        changes = {VERSIONS: latest_versions(versions), QUARANTINE: quarantined}
        store.commit(append=changes, position=last_line)


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per film and period with unchanged tracked columns."""
    state = col("state")
    states = dedup_keep_first(
        versions, ["id", "exported_at"], [desc("line_no")]
    ).select(
        "id",
        "exported_at",
        when(~col("is_removal"), struct(*TRACKED_COLUMNS)).alias("state"),
    )
    timeline = OrderedGroups(["id"], ["exported_at"])
    state_changes = materialize(
        timeline.annotate(timeline.slice(states), earlier=lag_value(state))
        .filter(~state.eqNullSafe(col("earlier")))
        .drop("earlier")
    )
    periods = timeline.annotate(
        state_changes,
        valid_to=lead_value(col("exported_at")),
        n_earlier=sum_preceding(state.isNotNull().cast("int")),
    )
    return periods.filter(state.isNotNull()).select(
        "id",
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        col("exported_at").alias("valid_from"),
        "valid_to",
    )


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all film versions from the snapshot and the deliveries."""
    delivered = parse_delivered_versions(
        read_table(spark, data_dir, "metadata_lines")
    ).accepted
    return build_initial_versions(read_metadata(spark, data_dir)).unionByName(delivered)


def metadata_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the deliveries into the stored metadata, inserting, updating and deleting films."""
    store = TableStore(spark, output_dir)
    lines = read_table(spark, data_dir, "metadata_lines")
    merge_deliveries(store, read_metadata(spark, data_dir), lines, n_batches)
    return versions_to_metadata(store.read(VERSIONS))


def metadata_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each film's title, budget, revenue and runtime history with validity periods."""
    history = build_validity_periods(read_versions(spark, data_dir))
    return TableStore(spark, output_dir).publish(HISTORY, history)
