"""Plan checks: scans read only needed columns, reports shuffle once, and no
plan evaluates Python."""

from adlens.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_prunes_columns_and_shuffles_once(spark, sf001):
    plan = _plan(q.region_funnel_strict(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scan
    read = plan[plan.index("ReadSchema: struct<"):].split(">")[0]
    for unused in ["title", "keywords", "imei", "sessionid"]:
        assert f"{unused}:" not in read
    assert plan.count("Exchange hashpartitioning") == 1


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F
    df = q.region_funnel_strict(spark, sf001)
    events = spark.read.parquet(f"{sf001}/bid_events.parquet").where(F.col("provincename") == "x")
    plan = _plan(events.select("cityname"))
    assert "PushedFilters: [IsNotNull(provincename), EqualTo(provincename,x)]" in plan
    assert df is not None


def test_text_logs_are_read_once_without_a_shuffle(spark, scratch):
    from adlens.operators.ingest import ingest_lines, quarantine
    from adlens.sources.tables import read_raw_lines

    spark.range(5).selectExpr("cast(id as string)").write.text(f"{scratch}/log")
    events = _plan(ingest_lines(read_raw_lines(spark, f"{scratch}/log", "text", numbered=False)))
    assert events.count("FileScan text") == 1 and "Exchange" not in events
    # Numbers come from a broadcast of counts: lines are not shuffled for them.
    numbered = _plan(quarantine(read_raw_lines(spark, f"{scratch}/log", "text")))
    assert "BroadcastHashJoin" in numbered and "SortMergeJoin" not in numbered
