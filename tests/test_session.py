from pyspark.sql import functions as F

from adlens.session import bounded_broadcast, estimated_bytes, join_back, scale_settings


def test_scale_settings():
    s = scale_settings(100 * 1024**4)
    assert int(s["spark.sql.shuffle.partitions"]) == 409600
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(scale_settings(10)["spark.sql.shuffle.partitions"]) == 8


def test_bounded_broadcast(spark):
    df = spark.createDataFrame([("a", "xyz"), ("b", None)], "k string, v string")
    n, size = estimated_bytes(df)
    assert n == 2 and size > 0
    _, hinted = bounded_broadcast(df, max_bytes=10**6)
    _, too_big = bounded_broadcast(df, max_bytes=1)
    assert hinted and not too_big


def test_row_bound_stops_broadcast(spark):
    df = spark.range(100).selectExpr("cast(id as string) as k")
    _, hinted = bounded_broadcast(df, max_bytes=10**9, max_rows=10)
    assert not hinted
    n, _ = estimated_bytes(df)
    assert n == 100


def test_join_back_gives_the_same_rows_without_hot_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)], "k string, v int")
    per_key = spark.createDataFrame([("a", 5), ("b", 6), ("b", 7), (None, 8)], "k string, n int").groupBy("k").agg(F.sum("n").alias("n"))
    for how, n in [("inner", 3), ("left", 5), ("left_anti", 2)]:
        out = [sorted(map(repr, join_back(rows, per_key, "k", how=how, hot=hot).collect())) for hot in (True, False)]
        assert out[0] == out[1] and len(out[0]) == n
