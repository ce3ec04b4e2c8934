import datetime
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from adlens.streaming import messages

TS = datetime.datetime(2026, 11, 1, 12, 0, 0)


def _write_messages(spark, folder, name, rows):
    """One message file per call, as a producer would drop it into the folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("msg_key", pa.string()), ("value", pa.string()), ("produced_at", pa.timestamp("us"))])
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(cols, schema)], schema=schema)
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(table, tmp)
    os.replace(tmp, os.path.join(folder, f"{name}.parquet"))


def test_restart_neither_loses_nor_repeats(spark, scratch):
    # Messages made up for the test.
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _write_messages(spark, src, "b1", [("t-1", 0, 0, "k", "v0", TS), ("t-1", 0, 1, None, "v1", TS)])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stream = messages.replay_stream(spark, src, "*.parquet")
    messages.deliver_messages(stream, out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    _write_messages(spark, src, "b2", [("t-1", 1, 0, "k", "v0", TS), ("t-1", 0, 2, "k", "v2", TS)])
    stream = messages.replay_stream(spark, src, "*.parquet")
    messages.deliver_messages(stream, out, ck).awaitTermination()
    delivered = spark.read.schema(messages.MESSAGE_SCHEMA).parquet(out)
    assert delivered.count() == 4
    pos = {(r[0], r[1]): (r[2], r[3]) for r in messages.positions(delivered).collect()}
    assert pos == {("t-1", 0): (3, 3), ("t-1", 1): (1, 1)}
    firsts = messages.first_copies(delivered).collect()
    assert len(firsts) == 3
    v0 = [r for r in firsts if r["value"] == "v0"][0]
    assert (v0["partition"], v0["offset"]) == (0, 0)


def test_stream_funnel_resumes(spark, scratch):
    from adlens.schema import LOG_FIELDS
    line = ",".join("P" if n == "provincename" else "1" if k == "int" else "" for n, k in LOG_FIELDS)
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _write_messages(spark, src, "b1", [("t", 0, 0, None, line, TS)])
    out, ck = os.path.join(scratch, "report"), os.path.join(scratch, "ck")
    keys = ["provincename", "cityname"]
    messages.stream_funnel(messages.replay_stream(spark, src), keys, out, ck).awaitTermination()
    _write_messages(spark, src, "b2", [("t", 0, 1, None, line, TS)])
    messages.stream_funnel(messages.replay_stream(spark, src), keys, out, ck).awaitTermination()
    report = messages.latest_report(spark, out, "provincename string, cityname string, raw_requests long")
    row = report.where(F.col("provincename") == "P").first()
    assert row["raw_requests"] == 2


def test_kafka_options():
    opts = messages.kafka_options("host:9092", "rtb-bidlog", partitions=4)
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == str(100 * 3 * 4)
    assert opts["subscribe"] == "rtb-bidlog"


def test_streams_read_tables_that_are_folders(spark, sf001, scratch):
    from adlens.plans import queries as q

    spark.read.parquet(f"{sf001}/log_messages.parquet").repartition(3).write.parquet(f"{scratch}/log_messages.parquet")
    as_file = sorted(map(tuple, q.stream_positions(spark, sf001).collect()))
    assert as_file and sorted(map(tuple, q.stream_positions(spark, scratch).collect())) == as_file
    assert q.stream_region_funnel(spark, scratch).count() == q.stream_region_funnel(spark, sf001).count() > 0


def test_a_replay_runs_in_capped_batches_and_keeps_the_disk_level(spark, scratch):
    """Eight files, one a batch, with a stop in between: the report counts all of them and has two folders."""
    src, out, ck = (os.path.join(scratch, name) for name in ("topic", "report", "ck"))
    os.makedirs(src)
    schema = "topic string, partition int, next_offset long, messages long"
    for stop in (4, 8):
        for i in range(stop - 4, stop):
            _write_messages(spark, src, f"b{i}", [("t-1", i % 2, i // 2, None, f"made up {i}", TS)])
        query = messages.stream_positions(messages.replay_stream(spark, src, max_bytes=1), out, ck)
        query.awaitTermination()
        assert query.lastProgress["batchId"] >= stop - 1
        found = sorted(map(tuple, messages.latest_report(spark, out, schema).collect()))
        assert found == [("t-1", 0, stop // 2, stop // 2), ("t-1", 1, stop // 2, stop // 2)]
        assert sorted(name for name in os.listdir(out) if name.startswith("turn")) == ["turn=0", "turn=1"]


def test_streams_without_messages_have_empty_results_but_missing_ones_fail(spark, sf001, scratch):
    from adlens.plans import queries as q

    for name in ("log_messages", "app_catalog_lines", "stop_words"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for query in (q.stream_positions, q.stream_hourly_funnel, q.stream_event_tags):
        assert query(spark, scratch).count() == 0
    with pytest.raises(AnalysisException):
        messages.latest_report(spark, f"{scratch}/nothing", "topic string")
