import re

import pytest
from pyspark.sql import functions as F

from adlens.functions.parse import int_field_regex, parse_double, parse_int
from adlens.functions.text import java_split_drop_trailing, not_blank, utf16_length
from adlens.operators.ingest import ingest_lines, line_reasons
from adlens.schema import LOG_FIELDS


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_int_rule(spark):
    values = ["+7", "007", " 12", "1.5", "abc", "2147483648", "", None, "-2147483648", "１２", "12\r"]
    assert _one(spark, parse_int("v"), values) == [7, 7, 0, 0, 0, 0, 0, 0, -2147483648, 0, 0]


def test_double_rule(spark):
    values = [" 12", "1e3", "1.5d", "abc", "inf", "nan", "", "Infinity", "-0x1p3", "2.5F"]
    got = _one(spark, parse_double("v"), values)
    assert got[:7] == [12.0, 1000.0, 1.5, 0.0, 0.0, 0.0, 0.0]
    assert got[7] == float("inf") and got[8] == -8.0 and got[9] == 2.5


def test_double_rule_edge_cases(spark):
    values = ["+inf", "-Infinity", "NaN", "+NaN", "1.", ".", " ", "12\x7f", "1e", "0x10", "12 ", "+.5", "1,5",
              "١٢", "1D", "7f", "Inf", "nan"]
    got = [str(v) for v in _one(spark, parse_double("v"), values)]
    assert got == ["0.0", "-inf", "nan", "nan", "1.0", "0.0", "0.0", "0.0", "0.0", "0.0", "12.0", "0.5", "0.0",
                   "0.0", "1.0", "7.0", "0.0", "0.0"]


def test_int_field_pattern_matches_range():
    pattern = re.compile(r"\A" + int_field_regex() + r"\Z")
    for value in range(-2**31, 2**31, 2**31 // 997):
        assert pattern.match(str(value))
    for text in ["2147483647", "-2147483648", "000002147483647", "+0", ""]:
        assert pattern.match(text)
    for text in ["2147483648", "-2147483649", "99999999999", " 1", "1 ", "1.0", "0x10"]:
        assert not pattern.match(text)


def test_not_blank(spark):
    values = ["", " ", "\t", "　", "a", " a ", None, " "]
    # a no-break space is not white space under the log's rule
    assert _one(spark, not_blank("v"), values) == [False, False, False, False, True, True, False, True]


def test_utf16_length(spark):
    assert _one(spark, utf16_length("v"), ["abc", "😀😀", "汉字"]) == [3, 4, 2]


def test_java_split(spark):
    got = _one(spark, java_split_drop_trailing(F.col("v"), ";"), ["a;b", "a;", ";", "", "a;;b", ";a"])
    assert got == [["a", "b"], ["a"], [], [""], ["a", "", "b"], ["", "a"]]


def _line(values: dict) -> str:
    fields = []
    for name, kind in LOG_FIELDS:
        fields.append(values.get(name, "" if kind == "string" else "0"))
    return ",".join(fields)


def test_ingest_cases(spark):
    # Log lines made up for the test, including deliberately broken ones.
    good = _line({"sessionid": "s1", "requestmode": "+7", "winprice": " 12"})
    last_empty = _line({"sessionid": "s2"})[: -1]          # 85 fields, last one empty
    extra = _line({"sessionid": "s3"}) + ",extra"
    short = ",".join(["x"] * 84)
    commas = "," * 84
    quoted = _line({"sessionid": "s4", "title": '"a,b"'})
    bad = _line({"sessionid": "s5", "adorderid": "abc", "mediatype": "3\r"})
    rows = [("f", i, line) for i, line in enumerate([good, last_empty, extra, short, commas, "", quoted, bad])]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    typed = {r["sessionid"]: r for r in ingest_lines(lines).collect()}
    assert set(typed) == {"s1", "s2", "s3", "s4", "s5"}
    assert typed["s1"]["requestmode"] == 7 and typed["s1"]["winprice"] == 12.0
    assert typed["s2"]["mediatype"] == 0
    assert typed["s4"]["title"] == '"a' and typed["s4"]["keywords"] == 'b"'
    assert typed["s5"]["adorderid"] == 0 and typed["s5"]["mediatype"] == 0
    reasons = {r["line_no"]: r["reason"] for r in line_reasons(lines).collect()}
    assert reasons == {0: None, 1: None, 2: None, 3: "too_short", 4: "too_short", 5: "too_short",
                       6: None, 7: "bad_number"}


@pytest.mark.parametrize("text", ["12", "-3", "+0", "007", "x", "1e3", " 4", "4 ", "", "2147483647", "2147483648"])
def test_line_check_agrees_with_field_rule(spark, text):
    """The one-pass line check and the per-field parser agree on int fields."""
    from adlens.functions.parse import int_text_ok
    line = _line({"sessionid": "s", "requestmode": text})
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string")
    reason = line_reasons(lines).first()["reason"]
    ok = spark.createDataFrame([(text,)], "v string").select((F.col("v") == "") | int_text_ok("v")).first()[0]
    assert (reason is None) == ok


def test_ingest_round_trip(spark, sf001):
    """Typed events written back as log lines ingest to the same rows."""
    events = spark.read.parquet(f"{sf001}/bid_events.parquet")
    complete = F.lit(True)
    for name, kind in LOG_FIELDS:
        c = F.col(name)
        complete = complete & c.isNotNull()
        if kind == "string":
            complete = complete & ~c.contains(",")
    clean = events.where(complete)
    lines = clean.select(F.lit("f").alias("file_name"), F.lit(1).cast("long").alias("line_no"),
                         F.concat_ws(",", *[F.col(n).cast("string") for n, _ in LOG_FIELDS]).alias("line"))
    back = ingest_lines(lines)
    assert clean.count() > 0
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
