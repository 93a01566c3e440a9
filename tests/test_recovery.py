"""Tests that stored tables survive crashes and jobs resume without data loss or duplicates."""

from contextlib import contextmanager
from datetime import date
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from reelstitch import workspace
from reelstitch.jobs import JOBS
from reelstitch.operators.batches import (
    iter_arrival_batches,
    build_batch_overlap_filter,
)
from reelstitch.plans.catalog.publish import CATALOG
from reelstitch.sources import filesystem
from reelstitch.sources import store as stores
from reelstitch.sources.store import Table, TableStore, sum_by_keys
from reelstitch.sources.tables import SCHEMAS
from reelstitch.sql_definitions import build_standalone_sql
from reelstitch.streaming import backfill
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_sql, make_df


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping(before=None, after=None):
    """Simulate a crash just before or just after the given commit number (1-based)."""
    create_text = filesystem.create_text
    commit_counter = count(1)

    def create_text_with_crash(*args):
        commit_number = next(commit_counter)
        if commit_number != before:
            create_text(*args)
        if commit_number in (before, after):
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "create_text", create_text_with_crash)
        yield


def expected_rows(data_dir, job_name):
    return run_sql(data_dir, build_standalone_sql(job_name))[1]


def test_crashed_or_rejected_publish_preserves_previous_version(spark):
    def make_catalog(*ids):
        return make_df(spark, "kaggle_id bigint", [(value,) for value in ids])

    store = TableStore(spark)
    first_version_df = store.publish(CATALOG, make_catalog(1))
    with stopping(before=1), pytest.raises(SimulatedCrash):
        store.publish(CATALOG, make_catalog(2))
    for invalid_df in (make_catalog(3, 3), make_catalog(None)):
        with pytest.raises(ValueError, match="not published"):
            store.publish(CATALOG, invalid_df)

    assert_same_rows(TableStore(spark, store.root).read(CATALOG), [(1,)])
    assert_same_rows(store.publish(CATALOG, make_catalog(4)), [(4,)])
    assert_same_rows(first_version_df, [(1,)])


def test_small_appends_are_compacted_without_rewriting_older_rows(spark, monkeypatch):
    monkeypatch.setattr(stores, "APPENDS_PER_FOLDER", 3)
    store = TableStore(spark)
    totals = Table("totals", merge=sum_by_keys("key"))
    for amount in (100, 1, 2, 3, 4):
        store.commit(
            append={totals: make_df(spark, "key string, n bigint", [("a", amount)])}
        )
    assert_same_rows(store.changes(totals), [("a", 100), ("a", 6), ("a", 4)])
    assert_same_rows(store.read(totals), [("a", 110)])


def test_rerun_overwrites_year_partitions(spark, odd_dir, tmp_path):
    JOBS["typed_ratings"](spark, odd_dir, str(tmp_path))
    rerun_df = JOBS["typed_ratings"](spark, odd_dir, str(tmp_path))
    assert_same_rows(rerun_df, expected_rows(odd_dir, "typed_ratings"))
    assert all("/rated_year=" in path for path in rerun_df.inputFiles())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/typed_ratings"), rerun_df.collect()
    )


@pytest.mark.parametrize("name", ["metadata_upsert"])
def test_upsert_resumes_with_different_batch_boundaries(spark, odd_dir, tmp_path, name):
    with stopping(before=3), pytest.raises(SimulatedCrash):
        JOBS[name](spark, odd_dir, str(tmp_path), n_batches=4)
    for n_batches in (2, 1):
        merged_df = JOBS[name](spark, odd_dir, str(tmp_path), n_batches=n_batches)
        assert_same_rows(merged_df, expected_rows(odd_dir, name))


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_recovers_from_crash_before_or_after_commit(
    spark, odd_dir, tmp_path, name
):
    catch_up = backfill.catch_up
    for crash_point in ("after", "before"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(backfill, "catch_up", stopping(**{crash_point: 1})(catch_up))
            JOBS[name](spark, odd_dir, str(tmp_path))
    assert_same_rows(
        JOBS[name](spark, odd_dir, str(tmp_path)), expected_rows(odd_dir, name)
    )


@pytest.mark.parametrize("change", ["append", "overwrite"])
def test_resumed_stream_processes_late_rows_for_already_ingested_day(
    spark, tmp_path, change
):
    def write_ratings(days, mode):
        ratings = [(1, 1, 4.0, 0, date(2024, 1, day)) for day in days]
        ratings_df = make_df(spark, SCHEMAS["film_ratings"], ratings)
        ratings_df.write.parquet(f"{tmp_path}/film_ratings.parquet", mode=mode)

    def run_count_job():
        return JOBS["stream_rating_counts"](
            spark, str(tmp_path), f"{tmp_path}/out"
        ).first()[-1]

    write_ratings([1, 2, 2], "append")
    assert run_count_job() == 3
    write_ratings([1, 2] if change == "append" else [1, 1, 2, 2, 2], change)
    assert run_count_job() == run_count_job() == 5


def test_stream_batches_are_split_by_byte_size(spark, tmp_path):
    ratings = [(1, 1, 4.0, 0, date(2024, 1, day)) for day in range(1, 13)]
    data_dir = write_tables(tmp_path, film_ratings=ratings)
    batch_paths = backfill.Feed(TableStore(spark), data_dir, "film_ratings").stage(
        batch_bytes=50
    )
    days = [spark.read.parquet(path).first().delivered_on.day for path in batch_paths]
    assert days == list(range(1, 13))


def test_old_outlier_does_not_expand_overlap_filter_to_full_history(spark):
    batch_df = make_df(spark, "time bigint", [(5,), (9000,), (9002,)])
    overlap_df = spark.range(10_000).filter(
        build_batch_overlap_filter(batch_df, "time", 100, "id", "id", margin=1)
    )
    assert [row.id for row in overlap_df.collect()] == [4, 5, 6, *range(8999, 9004)]


def test_only_scratch_tables_are_released(spark, odd_dir):
    source_df = spark.read.parquet(f"{odd_dir}/film_ratings.parquet")
    with workspace.scratch_scope():
        scratch_df = workspace.materialize(source_df)
        files = scratch_df.inputFiles()
        files += workspace.materialize_and_release(
            scratch_df.distinct(), scratch_df, source_df
        ).inputFiles()
        assert [filesystem.exists(spark, path) for path in (files[0], files[-1])] == [
            False,
            True,
        ]
    assert not any(filesystem.exists(spark, path) for path in files)
    assert source_df.count() > 0


def test_batches_include_each_row_once_without_splitting_arrival_groups(spark):
    df = make_df(spark, "day bigint", [(1,)] * 10 + [(2,), (2**62,), (2**62 + 1,)])
    batches = [batch_df.collect() for _, batch_df in iter_arrival_batches(df, "day", 3)]
    days = [sorted(row.day for row in batch) for batch in batches]
    assert days == [[1] * 10, [2, 2**62, 2**62 + 1]]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert all(
        str(tmp_path) in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
