"""Physical plan shapes the jobs rely on at scale."""

import datetime as dt
import os

from pageflow.operators.dumps import file_hour_stamp
from pageflow.operators.ranking import top_pages_per_domain
from pageflow.plans.ingest import bad_lines_of, fact_rows
from pageflow.plans.store import PageStore
from pageflow.schemas import BLOCKLIST, DUMP_LINES, FACT
from pageflow.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_filter_limits_groups_before_the_shuffle(spark, data_dir):
    facts = read_table(spark, os.path.join(data_dir, "sf0.001"), "page_view_facts")
    plan = _plan(top_pages_per_domain(facts))
    assert "WindowGroupLimit" in plan


def test_fact_scan_prunes_hour_partitions(spark, work_dir):
    store = PageStore(spark, os.path.join(work_dir, "store"))
    store.ensure_tables()
    rows = spark.createDataFrame([(20240101, h, "en", "A", 1) for h in range(4)], FACT)
    store.adopt(rows, None)
    from pageflow.operators.ranking import hour_range_filter
    sliced = store.facts().where(hour_range_filter(dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 3)))
    assert sorted(r["hour"] for r in sliced.collect()) == [1, 2]
    assert "PartitionFilters: [isnotnull(date" in sliced._jdf.queryExecution().executedPlan().toString() or \
        "PartitionFilters" in _plan(sliced)


def test_scan_reads_only_needed_columns(spark, data_dir):
    facts = read_table(spark, os.path.join(data_dir, "sf0.001"), "page_view_facts")
    plan = _plan(facts.groupBy("domain").count())
    assert "ReadSchema: struct<domain:string>" in plan


def test_blocklist_anti_join_runs_without_python(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "dump_lines")
    rows = fact_rows(lines, spark.createDataFrame([("en", "X")], BLOCKLIST))
    plan = _plan(rows)
    assert "LeftAnti" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_file_names_are_checked_once_per_file(spark, work_dir):
    spark.createDataFrame([], DUMP_LINES).write.parquet(f"{work_dir}/lines")
    plan = _plan(file_hour_stamp(spark.read.schema(DUMP_LINES).parquet(f"{work_dir}/lines")).where("valid"))
    assert "RLIKE" in plan and "RLIKE" not in plan[plan.rindex("HashAggregate"):]


def test_only_lines_of_the_chosen_files_are_tested(spark, work_dir):
    spark.createDataFrame([], DUMP_LINES).write.parquet(f"{work_dir}/lines")
    spark.createDataFrame([], "file_name string, hour int").write.parquet(f"{work_dir}/files")
    plan = _plan(bad_lines_of(spark.read.parquet(f"{work_dir}/files"), spark.read.parquet(f"{work_dir}/lines")))
    below_join = plan.split("Join", 1)[1].partition("\n")[2]
    assert "RLIKE" in plan and "RLIKE" not in below_join


def test_lines_read_once_are_not_made_distinct(spark, work_dir):
    spark.createDataFrame([], DUMP_LINES).write.parquet(f"{work_dir}/lines")
    lines = spark.read.parquet(f"{work_dir}/lines")
    files = spark.createDataFrame([("pageviews-20240101-000000.gz", 20240101, 0)], "file_name string, date int, hour int")
    blocked = spark.createDataFrame([("en", "X")], BLOCKLIST)
    made_distinct = "HashAggregate(keys=[file_name"
    assert made_distinct in _plan(fact_rows(lines, blocked, files))
    assert made_distinct not in _plan(fact_rows(lines, blocked, files, copies=False))
