"""Publish the keyed catalogue, and replace it when the sources have been refreshed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, struct

from reelstitch.operators.diff import find_changed_rows
from reelstitch.plans.catalog.reconcile import (
    build_keyed_catalog,
    join_sources,
    read_films,
)
from reelstitch.plans.metadata.changes import latest_versions, read_versions
from reelstitch.plans.scrape.cleaning import clean_films, read_pages
from reelstitch.plans.scrape.deliveries import read_delivered_pages
from reelstitch.sources.store import Table, TableStore


def _require_unique_film_ids(catalog: DataFrame) -> None:
    counts = catalog.groupBy("kaggle_id").count()
    if invalid := counts.filter(col("kaggle_id").isNull() | (col("count") > 1)).first():
        raise ValueError(
            f"not published: {invalid['count']} row(s) have kaggle_id {invalid.kaggle_id}"
        )


CATALOG = Table("keyed_catalog", check=_require_unique_film_ids)


def replace_catalog(store: TableStore, catalog: DataFrame) -> DataFrame:
    """Overwrite the stored catalogue and return the films that changed."""
    previous = store.read(CATALOG)
    changes = find_changed_rows(previous, store.publish(CATALOG, catalog), "kaggle_id")
    title = coalesce("new", "old")["title"]
    return changes.select(
        "kaggle_id", "change_type", "changed_columns", title.alias("title")
    )


def union_pages_latest_first(snapshot: DataFrame, delivered: DataFrame) -> DataFrame:
    """Union all pages, with ``record_pos`` sorting the latest file first and the snapshot last."""

    def with_sort_key(
        pages: DataFrame, age: int, file_order: Column, pos_col: str
    ) -> DataFrame:
        sort_cols = (
            lit(age).alias("age"),
            file_order.alias("file"),
            col(pos_col).alias("place"),
        )
        return pages.select(struct(*sort_cols).alias("record_pos"), "record")

    updates = with_sort_key(delivered, 0, bitwise_not("file_no"), "element_no")
    return updates.unionByName(with_sort_key(snapshot, 1, lit(0), "record_pos"))


def keyed_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalogue with exactly one row per film id to prevent join fan-out."""
    return TableStore(spark, output_dir).publish(CATALOG, read_films(spark, data_dir))


def catalog_refresh_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the snapshot's catalogue, rebuild it with the deliveries, and return the changes."""
    store = TableStore(spark, output_dir)
    store.publish(CATALOG, read_films(spark, data_dir))
    delivered = read_delivered_pages(spark, data_dir).accepted
    films = clean_films(
        union_pages_latest_first(read_pages(spark, data_dir), delivered)
    )
    metadata = latest_versions(read_versions(spark, data_dir)).filter(
        ~col("is_removal")
    )
    return replace_catalog(store, build_keyed_catalog(join_sources(films, metadata)))
