"""Field rules on hand-made JSON values: truthiness, text, whole-long parsing, local time."""

from pyspark.sql import functions as F

from sirocco.functions import json_fields as J
from sirocco.functions.times import iso_instant_to_millis, local_from_millis


def _eval(spark, doc, expr):
    df = spark.createDataFrame([(doc,)], "doc string").selectExpr(f"{J.parse('doc')} AS v")
    return df.select(F.expr(expr).alias("x")).first()["x"]


def test_truthy_cases(spark):
    doc = ('{"s": "x", "e": "", "z": 0, "zf": 0.0, "n": 5, "f": false, "t": true, "a": [], "a1": [null],'
           ' "o": {}, "o1": {"k": 1}, "nul": null, "zs": "0", "sp": " "}')
    expect = {"s": True, "e": False, "z": False, "zf": False, "n": True, "f": False, "t": True, "a": False,
              "a1": True, "o": False, "o1": True, "nul": False, "missing": False, "zs": True, "sp": True}
    for key, want in expect.items():
        assert _eval(spark, doc, J.truthy(J.field("v", f"$.{key}"))) is want, key


def test_type_tests(spark):
    doc = '{"s": "5", "n": 5, "d": 1.5, "nul": null}'
    assert _eval(spark, doc, J.is_string(J.field("v", "$.s"))) is True
    assert _eval(spark, doc, J.is_number(J.field("v", "$.s"))) is False
    assert _eval(spark, doc, J.is_number(J.field("v", "$.n"))) is True
    assert _eval(spark, doc, J.is_number(J.field("v", "$.d"))) is True
    assert _eval(spark, doc, J.is_present(J.field("v", "$.nul"))) is False
    assert _eval(spark, doc, J.is_present(J.field("v", "$.missing"))) is False
    assert _eval(spark, doc, J.string_or_null(J.field("v", "$.n"))) is None
    assert _eval(spark, doc, J.text(J.field("v", "$.n"))) == "5"


def test_long_parsing_is_whole_text(spark):
    cases = {'"123"': 123, '" 123"': None, '"12.5"': None, '"1e3"': None, '"99999999999999999999"': None,
             '"-7"': -7, '"+7"': 7, '""': None, '"bad"': None, "1700000000000": 1700000000000, "1.5": None}
    for raw, want in cases.items():
        assert _eval(spark, '{"x": %s}' % raw, J.long_of(J.field("v", "$.x"))) == want, raw


def test_truncated_long(spark):
    assert _eval(spark, '{"x": 1708815501261.5}', J.truncated_long(J.field("v", "$.x"))) == 1708815501261
    assert _eval(spark, '{"x": "5"}', J.truncated_long(J.field("v", "$.x"))) is None


def test_local_time_follows_zone_rules(spark):
    import datetime as dt
    # 2008-07-02 12:00 UTC: Tunis was on summer time (UTC+2) that year.
    assert _eval(spark, "{}", local_from_millis("1215000000000")) == dt.datetime(2008, 7, 2, 14, 0)
    # 2024-03-05 10:59:44.791 UTC: UTC+1.
    assert _eval(spark, "{}", local_from_millis("1709636384791")) == dt.datetime(2024, 3, 5, 11, 59, 44, 791000)
    # Out of the timestamp range gives null, not an error.
    assert _eval(spark, "{}", local_from_millis("9223372036854775807")) is None


def test_iso_instant_strict(spark):
    def ms(text):
        df = spark.createDataFrame([(text,)], "s string")
        return df.select(F.expr(iso_instant_to_millis("s")).alias("x")).first()["x"]

    assert ms("2023-12-11T15:19:47.514Z") == 1702307987514
    assert ms("2023-12-11T16:19:47.514+01:00") == 1702307987514
    assert ms("2023-12-11") is None
    assert ms("1702307987514") is None
    assert ms("") is None
    assert ms("2023-13-45T00:00:00Z") is None


def test_trim_control(spark):
    df = spark.createDataFrame([("\t a b \n",)], "s string")
    assert df.select(F.expr(J.trim_control("s")).alias("x")).first()["x"] == "a b"
