"""Tests for query plans with broadcast joins disabled and a third of the rows skewed to one key."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id, when

from tests.brute_force import crawl_jobs
from tests.odd_rows import page, queued, make_rendering, response, robots
from tests.tables import assert_same_rows, at, write_file, write_tables
from trawline.cluster import parallel
from trawline.jobs import discover_jobs
from trawline.operators import merging, sieve
from trawline.operators.frontier import TIME_ORDER, apply_events
from trawline.operators.index import upsert_records
from trawline.operators.ranking import (
    latest_per,
    add_group_row_numbers,
    top_n_per_group,
)
from trawline.settings import ScheduleSettings
from trawline.sources.inputs import read_table
from trawline.sources.outputs import VersionedTable

JOBS = discover_jobs()
NUM_ROWS = 6000
NUM_PARTITIONS = 32


@pytest.fixture
def large_cluster(configure, monkeypatch):
    """Override size estimates and thresholds so a few thousand rows are planned like billions."""
    monkeypatch.setattr(parallel, "stored_bytes", lambda df: 10**14)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def make_skewed_key(n):
    return "hot" if n % 3 == 0 else f"h{n}"


def write_part_files(directory, table, rows):
    for part in range(4):
        write_file(
            directory / f"{table}.parquet" / f"{part}.parquet", table, rows[part::4]
        )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df)


def make_skewed_df(spark):
    group = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    return spark.range(NUM_ROWS).select(
        "id", group.alias("group"), F.hash("id").alias("score")
    )


@pytest.mark.parametrize("job", ["robots_check", "recrawl_backlog"])
def test_robots_join_splits_skewed_host_partition(spark, large_cluster, tmp_path, job):
    urls = [
        f"https://{make_skewed_key(n)}.example/{n * 7919:x}/{n**3:x}"
        for n in range(NUM_ROWS)
    ]
    write_part_files(tmp_path, "frontier", list(map(queued, urls)))
    source = write_tables(
        tmp_path, robots_files=[robots("hot.example", "User-agent: *")]
    )
    assert "skew=true" in get_final_plan(JOBS[job](spark, source))


def test_rendering_join_splits_skewed_url_partition(spark, large_cluster, tmp_path):
    fetches = [
        response(f"https://{make_skewed_key(n)}.example/", f"<p>{n**9:x}")
        for n in range(NUM_ROWS)
    ]
    write_part_files(tmp_path, "responses", fetches)
    source = write_tables(
        tmp_path, rendered_pages=[make_rendering("https://hot.example/", page())]
    )
    assert "skew=true" in get_final_plan(
        JOBS["extraction_method_report"](spark, source)
    )


def test_small_batch_merge_does_not_shuffle_unaffected_rows(spark, crawl, monkeypatch):
    frontier_df, events_df, index_df = [
        read_table(spark, crawl, name)
        for name in ("frontier", "status_events", "search_index")
    ]
    records_df = frontier_df.select(
        "url", lit(at(10)).alias("indexed_at"), "host"
    ).filter("depth = 0")

    def build_merges():
        merged_df = apply_events(frontier_df, events_df, TIME_ORDER, ScheduleSettings())
        return merged_df, upsert_records(index_df, records_df)

    shuffle_results = build_merges()
    monkeypatch.setattr(merging, "LARGE_TABLE_BYTES", 0)
    for split_df, expected_df in zip(build_merges(), shuffle_results):
        assert re.search(
            r"BroadcastHashJoin .*LeftAnti.*\n.*FileScan", get_executed_plan(split_df)
        )
        assert get_executed_plan(split_df).count("FullOuter") == 1
        assert_same_rows(split_df, expected_df)
    monkeypatch.setattr(sieve, "MAX_WORDS", 3)
    for saturated_filter_df, expected_df in zip(build_merges(), shuffle_results):
        assert_same_rows(saturated_filter_df, expected_df)


def test_read_does_not_rank_rows_unaffected_by_upserts(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, tmp_path)
    df = make_skewed_df(spark)
    table.publish(df)
    table.upsert(
        df.filter("id = 7").withColumn("group", col("group") + 1000), ["id"], ["group"]
    )
    expected_df = table.read()
    monkeypatch.setattr(merging, "LARGE_TABLE_BYTES", 0)
    assert re.search(
        r"Union\n.*BroadcastHashJoin .*LeftAnti.*\n.*FileScan",
        get_executed_plan(table.read()),
    )
    assert_same_rows(table.read(), expected_df)


@pytest.mark.parametrize(
    "job",
    [
        "enrich_fetched_pages",
        "index_extraction_notes",
        "crawl_round",
        "seed_from_sitemaps",
    ],
)
def test_no_body_or_markup_is_shuffled(
    spark, crawl, tables, configure, monkeypatch, job
):
    monkeypatch.setattr(parallel, "stored_bytes", lambda df: 10**14)
    monkeypatch.setattr(merging, "LARGE_TABLE_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_schemas = []
    original_init = DataFrameWriter.__init__

    def collect_shuffle_schemas(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            shuffle_schemas.append(node.schema().catalogString())
        for i in range(node.children().size()):
            collect_shuffle_schemas(node.children().apply(i))

    def spy_init(writer, df):
        collect_shuffle_schemas(df._jdf.queryExecution().executedPlan())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    assert_same_rows(JOBS[job](spark, crawl), getattr(crawl_jobs, job)(tables))
    markup_pattern = (
        r"binary|\b(html|html_content|body|elements|texts|blocks|jsonld|items):"
    )
    assert shuffle_schemas and not [
        schema for schema in shuffle_schemas if re.search(markup_pattern, schema)
    ]


def test_skewed_group_row_numbering_is_exact_and_balanced(spark, large_cluster):
    df = make_skewed_df(spark)
    order_by = [desc("score"), "id"]
    numbered_df = add_group_row_numbers(df, ["group"], order_by, "number")
    window_row_number = row_number().over(
        Window.partitionBy("group").orderBy(*order_by)
    )
    assert_same_rows(numbered_df, df.withColumn("number", window_row_number))
    task_rows = numbered_df.select(
        spark_partition_id().alias("task"), "number"
    ).collect()
    assert max(Counter(row.task for row in task_rows).values()) < NUM_ROWS / 6


def test_top_n_and_latest_apply_group_limit_before_shuffle(spark, large_cluster):
    df = make_skewed_df(spark)
    for top_df in (
        latest_per(df, ["group"], ["id"]),
        top_n_per_group(df, ["group"], ["id"], 100, "n"),
    ):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .* Partial", get_executed_plan(top_df)
        )
    assert top_n_per_group(df, ["group"], ["id"], 1500, "n").count() == NUM_ROWS - 500


@pytest.mark.parametrize(
    "job", ["page_overview", "extract_contacts", "infer_page_provenance"]
)
def test_pages_are_parsed_once_and_never_shuffled(spark, large_cluster, crawl, job):
    plan = get_executed_plan(JOBS[job](spark, crawl))
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", ["host_keys", "filter_url_rules", "robots_check", "clean_keywords"]
)
def test_url_and_text_jobs_stay_in_the_jvm(spark, large_cluster, crawl, job):
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_executed_plan(JOBS[job](spark, crawl))
    )


def test_predicate_pushdown_and_column_pruning(spark, crawl, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    pushed_filters = re.search(
        "PushedFilters: (.*)", get_executed_plan(JOBS["due_urls"](spark, crawl))
    )[1]
    assert (
        "In(status" in pushed_filters
        and "LessThanOrEqual(nextfetchdate" in pushed_filters
    )
    assert "html_content" not in get_executed_plan(JOBS["document_ids"](spark, crawl))
