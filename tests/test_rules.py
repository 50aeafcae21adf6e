"""Row rules: blank detection, URL flag, publication-time classes, batch stamp."""

import datetime as dt

from pyspark.sql import functions as F

from pressrun.functions import (blank_to_null, has_text, is_blank, published_format,
                                published_instant, url_is_valid)
from pressrun.functions.batch import batch_stamp, raw_file_name
from pressrun.operators.quality import filter_keyword_country

# All characters Python's str.isspace accepts.
WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]


def test_whitespace_set_is_exactly_python_isspace(spark):
    rows = [(c,) for c in WHITESPACE] + [("a",), ("​",), ("﻿",)]
    df = spark.createDataFrame(rows, "v string")
    got = {r.v: r.blank for r in df.select("v", is_blank("v").alias("blank")).collect()}
    assert all(got[c] for c in WHITESPACE)
    assert len(WHITESPACE) == 29
    # zero-width space and BOM are not whitespace in Python either
    assert not got["a"] and not got["​"] and not got["﻿"]


def test_blank_values(spark):
    rows = [(None,), ("",), (" ",), ("\t \n",), (" x ",), ("　",), ("ação",)]
    df = spark.createDataFrame(rows, "v string")
    out = df.select("v", has_text("v").alias("t"), is_blank("v").alias("b"),
                    blank_to_null("v").alias("n")).collect()
    got = {r.v: (r.t, r.b, r.n) for r in out}
    assert got[None] == (False, False, None)
    assert got[""] == (False, True, None)
    assert got["\t \n"] == (False, True, None)
    assert got[" x "] == (True, False, " x ")
    assert got["　"] == (False, True, None)
    assert got["ação"] == (True, False, "ação")


def test_url_rule(spark):
    cases = {"https://a": True, "http://a": True, "https://": True, "HTTP://a": False,
             " https://a": False, "ftp://a": False, "www.a": False, "": False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "url string")
    got = {r.url: r.v for r in df.select("url", url_is_valid("url").alias("v")).collect()}
    assert got == cases


def test_published_formats_and_instants(spark):
    cases = [
        ("2025-03-01T10:00:00+00:00", "iso_offset", dt.datetime(2025, 3, 1, 10)),
        ("2025-03-01T10:00:00-03:00", "iso_offset", dt.datetime(2025, 3, 1, 13)),
        ("2025-03-01T10:00:00Z", "iso_z", dt.datetime(2025, 3, 1, 10)),
        ("2025-03-01 10:00:00", "space", dt.datetime(2025, 3, 1, 10)),
        ("2025-02-30 10:00:00", "space", None),
        ("2025-03-01T10:00:00+00:00\n", "other", None),
        ("ontem", "other", None),
        ("", "other", None),
        (None, "null", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "p string")
    out = df.select("p", published_format("p").alias("f"),
                    F.date_format(published_instant("p"), "yyyy-MM-dd HH:mm:ss").alias("t")).collect()
    got = {r.p: (r.f, r.t) for r in out}
    for text, fmt, instant in cases:
        want_t = instant.strftime("%Y-%m-%d %H:%M:%S") if instant else None
        assert got[text] == (fmt, want_t), text


def test_batch_stamp(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 4),)], "d date")
    row = df.select(batch_stamp("d").alias("s"), raw_file_name("d").alias("f")).first()
    assert row.s == "250304"
    assert row.f == "noticias_brutas_250304.json"


def test_sized_settings_scale_with_input():
    from pressrun.session import sized_settings
    small = sized_settings(1 << 30, total_cores=8)
    huge = sized_settings(100 << 40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(huge["spark.sql.shuffle.partitions"]) == -(-int((100 << 40) * 0.3) // (256 << 20))
    mid = sized_settings(10 << 40, total_cores=1000)
    assert int(mid["spark.sql.shuffle.partitions"]) == -(-int((10 << 40) * 0.3) // (256 << 20))


def test_conform_schema_adds_typed_nulls_and_unions_batches(spark):
    from pressrun.operators.quality import conform_schema
    from pressrun.schemas import RECORD
    # two made-up batches; the second has no author column
    a = spark.createDataFrame([("t", "d", "s", "Ana")], "title string, description string, source string, author string")
    b = spark.createDataFrame([("u", "e", "s")], "title string, description string, source string")
    fixed = conform_schema(b, RECORD)
    assert fixed.columns[:3] == ["title", "description", "source"]
    assert dict(fixed.dtypes)["author"] == "string"
    assert fixed.first().author is None
    both = a.unionByName(b, allowMissingColumns=True).collect()
    assert [r.author for r in both] == ["Ana", None]


def test_keywords_match_character_by_character(spark):
    rows = [("\u0130NTELIG\u00caNCIA ARTIFICIAL", "br"), ("inteligencia artificial", "br"), ("Intelig\u00eancia Artificial", "pt"), (None, "br")]
    table = spark.createDataFrame([(t, None, c) for t, c in rows], "title string, description string, country string")
    assert [r.title for r in filter_keyword_country(table).collect()] == [rows[0][0]]
    greek = spark.createDataFrame([("\u039f\u0394\u039f\u03a3", None, "br")], table.schema)
    assert filter_keyword_country(greek, keyword="\u03bf\u03b4\u03bf\u03c3").count() == 1
