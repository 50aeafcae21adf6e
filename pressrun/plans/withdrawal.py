"""Remove a publisher that withdrew its permission from every table.

The tables are written anew without its articles; what is kept stays as it was, to
the character, other records of a landed page included.  Stored articles whose
source id also stands for another name cannot be told apart and are set aside.
Malformed pages may still hold the publisher's articles and are listed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressrun.sources.api_pages import MALFORMED, parse_bodies

_SPACE = re.compile(r"[ \t\r\n]*")


def without_records(body: str, names: Collection[str]) -> str:
    """A JSON response without the records of these sources; all other text is left alone."""
    read = json.JSONDecoder(strict=False).raw_decode

    def skip(at: int) -> int:
        return _SPACE.match(body, at).end()

    pieces, done = [], 0
    at = skip(skip(0) + 1)
    while body[at] != "}":
        key, at = read(body, at)
        at = skip(skip(at) + 1)
        if key == "data" and body[at] == "[":
            first = end = at + 1
            at, kept = skip(first), []
            while body[at] != "]":
                # The comma before a record goes with it.
                before, (record, end) = end, read(body, at)
                if not (isinstance(record, dict) and record.get("source") in names):
                    kept.append(body[before if kept else at:end])
                at = skip(end)
                at = skip(at + 1) if body[at] == "," else at
            pieces += [body[done:first], *kept]
            done, at = end, at + 1
        else:
            at = read(body, at)[1]
        at = skip(at)
        at = skip(at + 1) if body[at] == "," else at
    return "".join(pieces) + body[done:]


def withdraw_source(tables: dict[str, DataFrame], names: list[str], target: str) -> DataFrame:
    """Write the four tables without the sources ``names`` under ``target`` and return what was removed.

    ``tables`` maps the names of the landed and stored tables to their rows.  Returns
    one row per table: ``items`` (records for pages, rows otherwise), ``removed``,
    ``unclear`` and ``kept``.
    """
    pages, feed, sources, articles = (tables[t] for t in ("api_pages", "article_feed", "warehouse_sources", "warehouse_articles"))

    @F.pandas_udf("string")
    def cut(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: without_records(body, names))

    records = F.coalesce(F.filter("_data", lambda e: F.json_object_keys(e).isNotNull()), F.array())
    parsed = parse_bodies(pages).withColumn("_all", F.size(records)).withColumn("_gone", F.size(F.filter(
        records, lambda e: F.coalesce(F.from_json(e, "source string")["source"].isin(names), F.lit(False)))))
    rest = parsed.where("_gone = 0").select(*pages.columns).unionByName(
        parsed.where("_gone > 0").withColumn("body", cut("body")).select(*pages.columns))
    rest.write.parquet(f"{target}/api_pages.parquet")
    parsed.where(F.col("reason") == MALFORMED).select(*pages.columns).write.parquet(f"{target}/malformed_pages.parquet")

    def named(column: str):
        return F.coalesce(F.col(column).isin(names), F.lit(False))

    feed.where(~named("source")).write.parquet(f"{target}/article_feed.parquet")
    sources.where(~named("source_name")).write.parquet(f"{target}/warehouse_sources.parquet")
    ids = sources.groupBy("source_id").agg(F.max(named("source_name")).alias("_hit"), F.min(named("source_name")).alias("_only"))
    judged = articles.join(ids.where("_hit"), "source_id", "left")
    judged.where("_hit is null").select(*articles.columns).write.parquet(f"{target}/warehouse_articles.parquet")
    judged.where("not _only").select(*articles.columns).write.parquet(f"{target}/unclear_articles.parquet")

    none = F.lit(0).cast("long")
    counts = [("api_pages", parsed, F.sum("_all"), F.sum("_gone"), none),
              ("article_feed", feed, F.count(F.lit(1)), F.count_if(named("source")), none),
              ("warehouse_sources", sources, F.count(F.lit(1)), F.count_if(named("source_name")), none),
              ("warehouse_articles", judged, F.count(F.lit(1)), F.count_if("_only"), F.count_if(~F.col("_only")))]
    rows = None
    for name, table, items, removed, unclear in counts:
        row = table.agg(F.coalesce(items, none).alias("items"), F.coalesce(removed, none).alias("removed"), unclear.alias("unclear"))
        row = row.select(F.lit(name).alias("table_name"), "*", (F.col("items") - F.col("removed") - F.col("unclear")).alias("kept"))
        rows = row if rows is None else rows.unionByName(row)
    return rows
