"""Merging files and topic, with records made up for the test."""

from adlens.operators import merged_log
from adlens.plans import queries as q
from adlens.schema import LOG_FIELDS
from tests.compare import assert_same_rows


def _line(session, date, rest=""):
    fields = ["0" if kind == "int" else "" for _, kind in LOG_FIELDS]
    names = [name for name, _ in LOG_FIELDS]
    fields[names.index("sessionid")], fields[names.index("requestdate")], fields[-1] = session, date, "z"
    return ",".join(fields) + rest


def _inputs(spark, lines, values):
    return (spark.createDataFrame([(f, i, x) for i, (f, x) in enumerate(lines)], "file_name string, line_no long, line string"),
            spark.createDataFrame([("t", 0, i, None, v) for i, v in enumerate(values)], "topic string, partition int, offset long, msg_key string, value string"))


def test_each_record_is_stored_once_in_its_day(spark, scratch):
    one, two, odd = _line("s1", "2026-11-01 10:00:00"), _line("s2", "2026-11-02 10:00:00"), _line("s3", "soon")
    first = _inputs(spark, [("a", one), ("b", one + ",extra"), ("a", "short"), ("a", one + "\r")], [one, odd, odd, "", "short"])
    found = sorted((str(r["day"]), r["record"], r["file_copies"], r["topic_copies"]) for r in merged_log.take_in(*first, scratch).collect())
    assert found == sorted([("2026-11-01", one, 2, 1), ("2026-11-01", one + "\r", 1, 0), ("None", odd, 0, 2)])

    def stored():
        return sorted((str(r["day"]), r["sessionid"]) for r in merged_log.merged_events(spark, scratch).collect())

    assert stored() == [("2026-11-01", "s1"), ("2026-11-01", "s1"), ("None", "s3")]
    merged_log.take_in(*first, scratch)
    assert len(stored()) == 3 and spark.read.parquet(f"{scratch}/dropped").count() == 3
    # A late record of the first day and one of a new day join what is there.
    late = _line("s0", "2026-11-01 00:00:00")
    merged_log.take_in(*_inputs(spark, [("c", late), ("c", one)], [two, odd]), scratch)
    assert stored() == [("2026-11-01", "s0"), ("2026-11-01", "s1"), ("2026-11-01", "s1"), ("2026-11-02", "s2"), ("None", "s3")]
    merged_log.take_in(*_inputs(spark, [], []), scratch)
    assert len(stored()) == 5


def test_tables_match_sql(spark, sf001, scratch):
    records = q.merged_log(spark, sf001, scratch)
    assert assert_same_rows(records, sf001, merged_log.MERGED_LOG_SQL) == merged_log.merged_events(spark, scratch).count()
