"""Value typing: ISO instants, 32-bit keys, UTF-16 lengths and fitting to a column."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_force as bf
from roomledger.functions.values import (
    calendar_age,
    fit_to_limit,
    int32_from_text,
    parse_iso_instant,
    utf16_length,
)

# Birthday texts in the forms the rules accept and refuse.
TEXTS = [
    "2003-12-31", "2003-12-31T08:00:00.000000", "2003-12-31T08:00:00Z", "2003-12-31T23:30:00-02:00",
    "2003-12-31 08:00:00", "2003-12-31T08:00", "2003-12-31T08:00:00.1234567", "2004-02-29", "2003-02-29",
    "2003-13-01", "2004", "10:00:00", "31.12.2003", "", " 2003-12-31", "2003-12-31 ", "not a date",
    "2003-12-31T24:00:00", "2003-12-31T23:59:60", "2003-12-31T08:00:00+05:30", "12/05/2001", "2003-1-01",
]


def test_iso_instants_match_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_iso_instant(F.col("t")).alias("ts")).collect()}
    for text in TEXTS:
        want = bf.parse_instant(text)
        assert got[text] == (want.replace(tzinfo=None) if want else None), text


def test_offset_moves_the_year():
    assert bf.parse_instant("2003-12-31T23:30:00-02:00").year == 2004


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(-(2**33), 2**33).map(str), st.text(max_size=12)), min_size=1, max_size=30))
def test_int32_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(int32_from_text(F.col("v")).alias("n")).collect()]
    assert got == [bf.int32(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=14), min_size=1, max_size=30))
def test_utf16_length_and_fit_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(utf16_length(F.col("v")).alias("n"), fit_to_limit(F.col("v"), 9).alias("f")).collect()
    assert [r.n for r in rows] == [bf.units16(v) for v in values]
    assert [r.f for r in rows] == [bf.fit(v, 9) for v in values]


def test_fit_cuts_only_trailing_spaces(spark):
    df = spark.createDataFrame([("F  ",), ("MF",), ("Room #1   ",), ("\U0001F600\U0001F600\U0001F600\U0001F600  ",)], "v string")
    got = [r.f for r in df.select(fit_to_limit(F.col("v"), 1).alias("f")).collect()]
    assert got == ["F", "MF", "Room #1   ", "\U0001F600\U0001F600\U0001F600\U0001F600  "]


def test_calendar_age_counts_year_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2003, 12, 31),), (dt.datetime(2003, 1, 1),), (dt.datetime(2026, 3, 1),), (None,)], "b timestamp"
    )
    got = [r.a for r in df.select(calendar_age(F.col("b"), "2024-06-15").alias("a")).collect()]
    assert got == [21, 21, -2, None]
