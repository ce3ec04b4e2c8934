"""Forgetting people, with rows made up for the tests."""

from adlens.operators.erasure import without_people
from adlens.schema import LOG_FIELDS
from tests.helpers import make_events


def _line(**values):
    line = ",".join(str(values.get(name, "0" if kind == "int" else "")) for name, kind in LOG_FIELDS)
    return line + "x" * max(0, 85 - len(line))


def test_all_events_of_a_person_go(spark):
    events = make_events(spark, [dict(imei="a"), dict(imei="a", mac="b"), dict(idfa="other"), dict(), dict(imei="0", mac="stranger"), dict(imei="a")]
                         + [dict(imei="0", mac=f"m{i}") for i in range(60)])
    raw = [("f", 1, _line(sessionid="r1", mac="b", idfa="c")), ("f", 2, _line(sessionid="r2", idfa="c")), ("f", 3, _line(sessionid="r3", idfa="other")),
           ("f", 4, "b,c"), ("f", 5, ""), ("f", 2, _line(sessionid="r2", idfa="c"))]
    lines = spark.createDataFrame(raw, "file_name string, line_no long, line string")

    def erased(*ids):
        kept, left, gone = without_people(events, lines, spark.createDataFrame([(i,) for i in ids], "id string"))
        gone = sorted(map(tuple, gone.collect()))
        assert kept.columns == events.columns and left.columns == lines.columns
        names = {s for source, s in gone if source == "bid_events"}
        assert sorted(map(tuple, kept.collect())) == sorted(tuple(r) for r in events.collect() if r["sessionid"] not in names)
        names = {s for source, s in gone if source == "raw_log_lines"}
        assert sorted(map(tuple, left.collect())) == sorted(r for r in raw if r[2].split(",")[0] not in names)
        return gone

    whole = [("bid_events", "s0"), ("bid_events", "s1"), ("bid_events", "s5"), ("raw_log_lines", "r1"), ("raw_log_lines", "r2"), ("raw_log_lines", "r2")]
    assert erased("ID: c") == whole
    assert erased("IM: a", "MC: b", "IM: a", None, "unknown") == whole
    # A placeholder that many devices share is nobody's.
    assert erased("IM: 0") == erased() == []
