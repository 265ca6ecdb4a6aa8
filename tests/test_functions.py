"""Column functions on small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skein.functions import text as t


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_scrub_keeps_letters_and_high_punctuation(spark):
    assert one(spark, t.scrub_special_chars("v"), "Blue Net-1 (East)") == "BlueNetEast"
    assert one(spark, t.scrub_special_chars("v"), "A&B.C_[x]@é~") == "ABCx@é~"
    assert one(spark, t.scrub_special_chars("v"), None) is None
    every = "".join(chr(c) for c in range(0x20, 0x7F))
    kept = one(spark, t.scrub_special_chars("v"), every)
    assert kept == "".join(ch for ch in every if not (0x20 <= ord(ch) <= 0x3F or ch in "[]_"))


def test_scrub_is_callable_from_sql(spark):
    t.register_scrub_function(spark, "scrub_test_fn")
    assert spark.sql("SELECT scrub_test_fn('Gold_Plus 7/8 [West]') AS r").first()["r"] == "GoldPlusWest"


def test_composite_key_collides_without_separator(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (1, None)], "a int, b int")
    assert [r[0] for r in df.select(t.composite_key("a", "b")).collect()] == ["123", "123", None]
    assert df.select(t.composite_key("a", "b", "|")).first()[0] == "1|23"


def test_protocol_is_case_sensitive(spark):
    df = spark.createDataFrame([("https://a",), ("http://a",), ("httpx",), ("HTTPS://a",), (None,)], "v string")
    got = [r[0] for r in df.select(t.classify_protocol("v")).collect()]
    assert got == ["secured", "non secured", "non secured", "no protocol", "no protocol"]


def test_split_fields_with_and_without_trailing_empties(spark):
    assert one(spark, F.size(t.split_fields("v")), "a,b,,") == 4
    assert one(spark, F.size(t.split_fields("v", keep_trailing=False)), "a,b,,") == 2
    assert one(spark, F.size(t.split_fields("v", keep_trailing=False)), ",,,") == 0
    assert one(spark, F.size(t.split_fields("v", keep_trailing=False)), "") == 1
    assert one(spark, F.size(t.split_fields("v", keep_trailing=False)), "ZZ") == 1


def test_blank_and_cr(spark):
    assert one(spark, t.is_blank("v"), " \t\r") is True
    assert one(spark, t.is_blank("v"), " ") is False
    assert one(spark, t.is_blank("v"), "") is True
    assert one(spark, t.strip_trailing_cr("v"), "x\r\r") == "x\r"


def test_strict_integer_date_and_decimal(spark):
    assert one(spark, t.parse_int32("v"), "+5") == 5
    assert one(spark, t.parse_int32("v"), " 5") is None
    assert one(spark, t.parse_int32("v"), "2147483648") is None
    assert one(spark, t.parse_int32("v"), "1.0") is None
    assert one(spark, t.parse_ymd_date("v"), "2019-2-3") == dt.date(2019, 2, 3)
    assert one(spark, t.parse_ymd_date("v"), "2019-02-30") is None
    assert one(spark, t.parse_ymd_date("v"), "02-10-2019") is None
    assert one(spark, t.parse_ymd_date("v"), "2019/10/01") is None
    assert one(spark, t.parse_decimal("v"), " 42") == 42.0
    assert one(spark, t.parse_decimal("v"), "40.5") == 40.5
    assert one(spark, t.parse_decimal("v"), "n/a") is None
    assert one(spark, t.parse_decimal("v"), "NaN") is None


def test_tokenize_keeps_empty_tokens(spark):
    assert one(spark, t.tokenize("v"), "The  bill ") == ["The", "", "bill", ""]
    assert one(spark, t.tokenize("v"), "") == [""]


def test_utc_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2021, 6, 1, 3, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "v timestamp")
        row = df.select(t.utc_date("v").alias("d"), F.unix_micros(t.utc_hour("v")).alias("h")).first()
        assert row["d"] == dt.date(2021, 6, 1)
        assert row["h"] == int(dt.datetime(2021, 6, 1, 3, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
