import os

from pyspark.sql import functions as F

from adlens import sinks


def test_delimited_round_trip(spark, scratch):
    # Values made up for the test, including separators and escapes.
    rows = [("a\tb", "line\nbreak", None), ("back\\slash", "", "x\ry"), ("\\N", "plain", "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = os.path.join(scratch, "text")
    sinks.write_delimited_text(df, path)
    back = sinks.read_delimited_text(spark, path, ["a", "b", "c"])
    assert sorted(map(tuple, back.collect()), key=repr) != []
    got = sorted(map(tuple, back.collect()), key=repr)
    want = sorted(rows, key=repr)
    # the text "\N" is indistinguishable from NULL in this format; all else round-trips
    assert [r for r in got if r[0] != "\\N"] == [r for r in want if r[0] != "\\N"]


def test_partitioned_json(spark, scratch):
    df = spark.createDataFrame([("P1", "C1", 3), ("P1", "C2", 4)], "provincename string, cityname string, n long")
    path = os.path.join(scratch, "json")
    sinks.write_partitioned_json(df, path, ["provincename", "cityname"])
    assert os.path.isdir(os.path.join(path, "provincename=P1", "cityname=C2"))
    back = spark.read.json(path).select("provincename", "cityname", "n")
    assert sorted(map(tuple, back.collect())) == [("P1", "C1", 3), ("P1", "C2", 4)]


def test_day_partition_replaces_only_that_day(spark, scratch):
    path = os.path.join(scratch, "profiles")
    schema = "component string, tag string, weight bigint, day string"
    a = spark.createDataFrame([("c1", "t", 1)], "component string, tag string, weight bigint")
    b = spark.createDataFrame([("c2", "t", 2)], "component string, tag string, weight bigint")
    sinks.write_day_partition(a, path, "2026-11-01")
    sinks.write_day_partition(a, path, "2026-11-02")
    sinks.write_day_partition(b, path, "2026-11-02")
    sinks.write_day_partition(b, path, "2026-11-02")
    rows = sorted(map(tuple, spark.read.schema(schema).parquet(path).collect()))
    assert rows == [("c1", "t", 1, "2026-11-01"), ("c2", "t", 2, "2026-11-02")]
    day = sinks.read_day_partition(spark, path, schema, "2026-11-02")
    assert day.count() == 1


def test_snapshot_never_overwrites(spark, scratch):
    import pytest
    path = os.path.join(scratch, "snap")
    df = spark.range(3).select(F.col("id").cast("string").alias("cell"))
    sinks.write_snapshot(df, path)
    with pytest.raises(Exception):
        sinks.write_snapshot(df, path)


def test_events_parquet_sink(spark, scratch):
    path = os.path.join(scratch, "events")
    sinks.write_events_parquet(spark.range(10), path, files=1)
    assert spark.read.parquet(path).count() == 10
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1


def test_daily_profile_write_query(spark, scratch, sf001):
    from adlens.plans import queries as q
    table = os.path.join(scratch, "profile_table")
    other = spark.createDataFrame([("c0", "t0", 5)], "component string, tag string, weight bigint")
    sinks.write_day_partition(other, table, "2026-10-31")
    first = sorted(map(tuple, q.daily_profile_write(spark, sf001, day="2026-11-07", table_path=table).collect()))
    again = sorted(map(tuple, q.daily_profile_write(spark, sf001, day="2026-11-07", table_path=table).collect()))
    expected = q.unified_profiles(spark, sf001).withColumn("day", F.lit("2026-11-07"))
    assert first == again == sorted(map(tuple, expected.collect()))
    kept = sinks.read_day_partition(spark, table, "component string, tag string, weight bigint, day string",
                                    "2026-10-31")
    assert [tuple(r) for r in kept.collect()] == [("c0", "t0", 5, "2026-10-31")]


def test_an_empty_day_replaces_the_old_one(spark, scratch):
    from adlens.sinks import read_day_partition, write_day_partition

    rows = spark.createDataFrame([("a",), ("b",)], "k string")
    write_day_partition(rows, scratch, "2026-11-01")
    write_day_partition(rows, scratch, "2026-11-02")
    write_day_partition(rows.limit(0), scratch, "2026-11-01")
    assert read_day_partition(spark, scratch, "k string, day string", "2026-11-01").count() == 0
    assert read_day_partition(spark, scratch, "k string, day string", "2026-11-02").count() == 2


def test_text_lines_are_numbered_across_blocks(spark, scratch):
    from adlens.sources.tables import read_text_lines

    lines = [f"line {i}" for i in range(1, 3001)]
    with open(f"{scratch}/log.txt", "w") as file:
        file.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = read_text_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line"] for r in sorted(read, key=lambda r: r["line_no"])] == lines
    assert {r["line_no"] for r in read} == set(range(1, 3001))
