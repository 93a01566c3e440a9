"""Test every job on sample, edge-case and empty tables, against its SQL definition if any."""

import json
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelstitch.jobs import JOBS
from reelstitch.sources.tables import METADATA_FIELDS
from reelstitch.sql_definitions import list_definition_names, build_standalone_sql
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, get_physical_plan, run_sql

EXACT_JOBS = [name for name in JOBS if name in list_definition_names()]

# Run the edge-case tables with a large UTC offset and force the shuffles large tables would need.
ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

EMPTY_INPUT_ROW_COUNTS = {
    "load_row_funnel": 11,
    "metadata_column_profile": len(METADATA_FIELDS),
    "source_disagreement": 3,
}


@pytest.fixture(scope="module")
def data_dirs(data_root, odd_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": f"{data_root}/sf0.01", "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Run the selected test cases concurrently, since each job uses only one core at this scale."""
    adversarial_spark = spark.newSession()
    for key, value in ADVERSARIAL_SETTINGS.items():
        adversarial_spark.conf.set(key, value)

    def run_job(name, data):
        df = JOBS[name](adversarial_spark if data == "odd" else spark, data_dirs[data])
        return df, df.collect()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


def with_canonical_json(rows):
    return [
        (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True)) for row in rows
    ]


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition(runs, data_dirs, name, data):
    df, rows = runs[name, data].result()
    columns, expected = run_sql(data_dirs[data], build_standalone_sql(name))
    if name == "ingest_scrape_json":
        rows = with_canonical_json(rows)
        expected = with_canonical_json(expected)

    assert df.columns == columns
    assert_same_rows(rows, expected)
    assert rows, "every job should find something"
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(df))


@pytest.mark.parametrize("data", ["sample"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in EXACT_JOBS])
def test_job_without_sql_definition_returns_rows(runs, name, data):
    assert runs[name, data].result()[1]


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(runs, name, data):
    _, rows = runs[name, data].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
