from pyspark.sql import functions as F

from adlens.functions.times import text_hour
from adlens.operators import reports
from adlens.operators.funnel import MEASURES, funnel
from adlens.schema import EVENT_SCHEMA

# Seven events of one group; rows 4, 5 and 6 each separate the two rule sets.
FUNNEL_ROWS = [
    # requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
    (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 2, 1, 1, 1, 0, 7, 0.0, 0.0),
    (1, 3, 1, 1, 1, 1, 7, 2000.0, 1000.0),
    (1, 4, 0, 0, 0, 0, 0, 0.0, 0.0),
    (2, 0, 1, 1, 0, 1, 7, 4000.0, 3000.0),
    (3, 0, 1, 1, 1, 1, 0, 8000.0, 5000.0),
    (2, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
]
COLS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
        "adorderid", "winprice", "adpayment"]


def _events(spark, rows=FUNNEL_ROWS):
    df = spark.createDataFrame(rows, COLS).withColumn("provincename", F.lit("P")).withColumn("cityname", F.lit("C"))
    return df


def test_fixture_strict_and_threshold(spark):
    strict = reports.region_funnel(_events(spark), "strict").first()
    threshold = reports.region_funnel(_events(spark), "threshold").first()
    assert [strict[m] for m in MEASURES] == [3, 2, 1, 1, 1, 3, 1, 2.0, 1.0]
    assert [threshold[m] for m in MEASURES] == [4, 3, 2, 1, 1, 3, 2, 14.0, 9.0]


def test_nulls_read_zero_and_null_key_is_a_group(spark):
    rows = [(None,) * 9, (1, 1, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c in ('winprice', 'adpayment') else 'int'}"
                                                for c in COLS))
    df = df.withColumn("provincename", F.lit(None).cast("string")).withColumn("cityname", F.lit(""))
    out = reports.region_funnel(df).collect()
    assert len(out) == 1
    assert out[0]["provincename"] is None and out[0]["raw_requests"] == 1 and out[0]["spend"] == 0.0


def test_properties_on_log(spark, sf001):
    events = spark.read.schema(EVENT_SCHEMA).parquet(f"{sf001}/bid_events.parquet")
    strict = reports.region_funnel(events, "strict")
    threshold = reports.region_funnel(events, "threshold")
    joined = strict.alias("s").join(threshold.alias("t"), ["provincename", "cityname"], "full")
    joined = joined.where(F.col("s.provincename").isNotNull() | F.col("t.provincename").isNotNull()
                          | F.col("s.cityname").isNotNull() | F.col("t.cityname").isNotNull())
    for m in MEASURES:
        assert joined.where(F.col(f"s.{m}") > F.col(f"t.{m}") + 1e-9).count() == 0

    def totals(df):
        return df.agg(*[F.sum(m).alias(m) for m in MEASURES]).first()

    base = totals(strict)
    for report in [reports.carrier_funnel(events), reports.network_funnel(events),
                   reports.device_funnel(events), reports.os_funnel(events),
                   reports.os_funnel(events, "client"), reports.media_funnel(events),
                   reports.channel_funnel(events), reports.hourly_funnel(events)]:
        other = totals(report)
        for m in MEASURES:
            assert abs(other[m] - base[m]) < 1e-6


def test_repartitioning_changes_nothing(spark, sf001):
    events = spark.read.parquet(f"{sf001}/bid_events.parquet")
    a = sorted(map(tuple, reports.region_funnel(events).collect()), key=repr)
    b = sorted(map(tuple, reports.region_funnel(events.repartition(7, "sessionid")).collect()), key=repr)
    assert [x[:9] for x in a] == [x[:9] for x in b]


def test_hour_key(spark):
    df = spark.createDataFrame([("2026-11-01 10:59:59",), ("2026-11-01 10:00:00",), (" 2026-11-01 10:00:00",),
                                ("2026/11/01 10:00:00",), ("2026-02-30 10:00:00",), ("",), (None,)], "requestdate string")
    out = df.select(text_hour("requestdate").alias("h")).collect()
    hours = [r["h"] for r in out]
    assert str(hours[0]) == "2026-11-01 10:00:00" and hours[0] == hours[1]
    assert hours[2:] == [None] * 5


def test_funnel_any_key(spark):
    out = funnel(_events(spark), [F.lit("all").alias("k")]).first()
    assert out["k"] == "all" and out["raw_requests"] == 3


def test_preview_order(spark):
    from tests.helpers import make_events
    rows = [dict(provincename=p, cityname=c) for p, c in
            [("b", "x"), (None, "z"), ("", "y"), ("a", None), ("a", ""), ("a", "B"), ("a", "b"), ("Z", "q"), ("a", "b")]]
    out = [(r[0], r[1], r[2]) for r in reports.region_volume_preview(make_events(spark, rows), 6).collect()]
    assert out == [(None, "z", 1), ("", "y", 1), ("Z", "q", 1), ("a", None, 1), ("a", "", 1), ("a", "B", 1)]
