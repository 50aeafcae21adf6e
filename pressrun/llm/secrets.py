"""Find credentials in texts and tell copied examples from live-looking ones.

Patterns find credentials by their form.  Long opaque tokens have no telling
form, so the whole corpus decides about them: every candidate value is counted
over the distinct repositories and owners that hold it.  One that many owners
hold, or very many repositories of whatever owner, is a copied example; any other
looks live and is reported too.  Everything here is DataFrame code that runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressrun.llm.arrays import let, totals_before
from pressrun.session import shared_folder

# Kind, pattern, the group that holds the value, and the fewest characters of that group.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Opaque tokens: a digit, a lower-case and an upper-case letter in a run of 20 or more.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])"
                    r"[A-Za-z0-9_-]{20,}", 0, 20)
_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:bigint>"
MAX_OWNERS = 2
# A live credential may serve several repositories of its owner, but not this many.
MAX_REPOSITORIES = 100


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Places of a pattern's matches whose value is long enough, in characters of the text.

    Splitting at the pattern gives the text between the matches; the lengths of
    both add up to each match's place.
    """
    def placed(x: Column) -> Column:
        sizes = F.transform(x["match"], lambda m, i: F.length(m) + F.length(F.get(x["gap"], i)))
        return F.transform(let(sizes, totals_before), lambda before, i: F.struct(
            (before + F.length(F.get(x["gap"], i))).alias("start"), F.lit(rank).alias("rank"),
            (before + F.length(F.get(x["gap"], i)) + F.length(F.get(x["match"], i))).alias("end"),
            F.lit(kind).alias("kind"), F.xxhash64(F.get(x["value"], i)).alias("value"),
            F.length(F.get(x["value"], i)).alias("size")))

    parts = F.struct(F.split(text, pattern, -1).alias("gap"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    found = F.filter(let(parts, placed), lambda s: s["size"] >= least)
    plain = F.transform(found, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind", "value")]))
    return F.when(text.rlike(pattern), plain).otherwise(F.array().cast(f"array<{_SPAN}>"))


def credential_spans(text: Column) -> Column:
    """Spans of credentials known by their form, by start and then by kind; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans(text, rank, *known) for rank, known in enumerate(PATTERNS)]))


def opaque_spans(text: Column) -> Column:
    """Spans of long tokens that only their spread over the corpus can tell apart."""
    return F.array_sort(_spans(F.coalesce(text, F.lit("")), len(PATTERNS), *OPAQUE))


def ownership(candidates: DataFrame) -> DataFrame:
    """For each ``value`` the number of distinct owners and repositories that hold it.

    Takes columns ``value``, ``owner`` and ``repository``.  Repeats are combined
    before every shuffle, so a value copied all over the corpus is no hot spot.
    Unknown owners count as one.
    """
    held = (candidates.select("value", F.coalesce("owner", F.lit("")).alias("owner"), "repository").distinct()
            .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories")))
    return held.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None, max_owners: int = MAX_OWNERS,
                 max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Credentials of every document.

    Returns the id, ``known`` (spans found by their form), ``spans`` (those and
    the opaque tokens that at most ``max_owners`` owners and ``max_repositories``
    repositories hold, by start), ``copied`` (spans of either sort whose value more
    hold: examples rather than live credentials) and ``holders`` (for every span of
    either sort, by start, how many owners and repositories hold its value).  Spans are in characters, end exclusive.

    Without ``repository_col`` each document is a repository of its own.  A null
    text has no spans; repeated rows are judged alike; other columns are ignored.
    """
    shared_folder(docs.sparkSession)
    # The spans are kept in the shared folder: three steps read them, and the
    # row numbers given here must not change if a task is run again.
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col or id_col).cast("string").alias("repository"),
        credential_spans(F.col(text_col)).alias("known"),
        opaque_spans(F.col(text_col)).alias("opaque")).checkpoint()
    each = found.where(F.size("known") + F.size("opaque") > 0).select(
        "row", "owner", "repository", F.explode(F.concat("known", "opaque")).alias("span"))
    spread = ownership(each.select("span.value", "owner", "repository"))
    copied = (F.col("owners") > max_owners) | (F.col("repositories") > max_repositories)
    judged = (each.select("row", "span", F.col("span.value").alias("value")).join(spread, "value")
              .groupBy("row").agg(
                  F.collect_list(F.when((F.col("span.kind") == OPAQUE[0]) & ~copied,
                                        F.col("span"))).alias("live"),
                  F.collect_list(F.when(copied, F.col("span"))).alias("copied"),
                  F.array_sort(F.collect_list(F.struct("span.start", "span.end", "owners", "repositories"))).alias("holders")))
    none = F.array().cast(f"array<{_SPAN}>")
    return found.join(judged, "row", "left").select(
        F.col("id").alias(id_col), "known",
        F.array_sort(F.concat("known", F.coalesce("live", none))).alias("spans"),
        F.array_sort(F.coalesce("copied", none)).alias("copied"),
        F.coalesce("holders", F.array().cast("array<struct<start:int,end:int,owners:bigint,repositories:bigint>>")).alias("holders"))


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source",
                   repository_col: str = "doc_id", max_owners: int = MAX_OWNERS,
                   mask: str = "[secret]", max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """The documents with every credential in their text replaced by ``mask``.

    All rows and columns are kept; texts without credentials, and null ones, are
    unchanged.  Only opaque values are looked up in the whole corpus, by
    value, so texts themselves are never shuffled.
    """
    shared_folder(docs.sparkSession)
    opaque = (docs.select(F.col(owner_col).cast("string").alias("owner"),
                          F.col(repository_col).cast("string").alias("repository"),
                          F.xxhash64(text_col).alias("text_key"), F.length(text_col).alias("text_size"),
                          opaque_spans(F.col(text_col)).alias("spans"))
              .where(F.size("spans") > 0).select("*", F.explode("spans").alias("span"))
              .select("owner", "repository", "text_key", "text_size", "span", "span.value").checkpoint())
    live = (opaque.join(ownership(opaque).where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)), "value")
            .groupBy("text_key", "text_size").agg(F.collect_set("span").alias("live")))
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(text_col).alias("text_key"),
                        F.length(text_col).alias("text_size"))
    joined = keyed.join(live, ["text_key", "text_size"], "left")
    text = F.col("row").getField(text_col)
    spans = F.array_sort(F.concat(credential_spans(text), F.coalesce("live", F.array().cast(f"array<{_SPAN}>"))))
    clean = let(spans, lambda s: F.when(F.size(s) > 0, _masked(text, s, mask)).otherwise(text))
    return joined.select(*[(clean if name == text_col else F.col("row").getField(name)).alias(name)
                           for name in docs.columns])


def _masked(text: Column, spans: Column, mask: str) -> Column:
    """Replace the spans, of which some may overlap, from left to right."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    return F.aggregate(
        spans, start,
        lambda x, s: F.struct(
            F.when(s["start"] >= x["at"], F.concat(x["done"], F.substring(text, x["at"] + 1, s["start"] - x["at"]),
                                                   F.lit(mask))).otherwise(x["done"]).alias("done"),
            F.greatest(x["at"], s["end"]).alias("at")),
        lambda x: F.concat(x["done"], F.substring(text, x["at"] + 1, F.length(text))))
