"""Tests for the physical plan properties required to run at scale."""

import json
import re

from reelstitch.jobs import JOBS
from reelstitch.operators import joins
from reelstitch.plans.scrape.cleaning import prune_films, read_pages
from reelstitch.sources.tables import read_table, repartition_if_few_files
from tests.support import assert_same_rows, get_physical_plan


def test_pages_are_parsed_once_and_deduplicated_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(JOBS["reconciled_catalog"](spark, odd_dir))
    assert plan.count("from_json") == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\((?!record_pos)", plan)) == 2
    ), "one per side"
    assert re.search(
        r"Exchange hashpartitioning\(_key.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_pruning_does_not_recompute_deduplication(spark, odd_dir):
    wide_df, profile_df = prune_films(read_pages(spark, odd_dir))
    assert "Window" not in get_physical_plan(wide_df) + get_physical_plan(profile_df)


def test_skewed_title_ids_are_joined_separately(spark, odd_dir, monkeypatch):
    expected = JOBS["match_sources"](spark, odd_dir).collect()
    monkeypatch.setattr(joins, "JOINED_ROWS_PER_LANE", 4)
    pairs_df = JOBS["match_sources"](spark, odd_dir)
    assert get_physical_plan(pairs_df).count("SortMergeJoin") == 2
    assert_same_rows(pairs_df, expected)


def test_sources_are_not_broadcast_based_on_size_estimates(spark, odd_dir):
    assert "Broadcast" not in get_physical_plan(
        JOBS["reconciled_catalog"](spark, odd_dir)
    )


def test_report_prunes_unused_catalog_columns(spark, odd_dir, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_physical_plan(JOBS["film_attributes"](spark, odd_dir))
    assert "release_date_wiki" in plan
    assert not re.search("overview|starring|box_office", plan)


def test_only_tables_with_few_files_are_repartitioned(spark, odd_dir, tmp_path):
    single_file_df = read_table(spark, odd_dir, "scraped_films")
    repartitioned_df = repartition_if_few_files(single_file_df, "record_pos")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )

    single_file_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/scraped_films.parquet"
    )
    multi_file_df = read_table(spark, str(tmp_path), "scraped_films")
    assert "Exchange" not in get_physical_plan(
        repartition_if_few_files(multi_file_df, "record_pos")
    )
