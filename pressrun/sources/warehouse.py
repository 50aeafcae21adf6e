"""The stored star: a source dimension and an article fact, loaded in versions.

A load writes new Parquet folders and never touches those it finds.  What the two
tables consist of is said by the newest *commit record*, a small file that names
the folders of both.  It is written last, so a load that fails at any point
leaves both tables as they were, readers always see dimension and fact of one
load, and an earlier version can be made the current one again.

The load modes of the daily job:

* bootstrap - create the dimension on the first run, failing if it exists;
* append    - blind append (a rerun appends again; kept for old loaders);
* incremental - append only unseen names, with ids above every stored id;
* replace   - a whole new fact.

Articles are written sorted by source id, with a Parquet bloom filter on it, so
that the articles of one source are found without reading the others.  Each load
sorts only what it adds; when a table has many folders, they are merged.

One load may run at a time.  A second one that started from the same version
fails when it commits.  Folders that no wanted version names any more are listed
by ``unused_folders``; deleting them is left to whoever runs the store.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressrun.operators.star import new_source_ids
from pressrun.schemas import COMMITS, DIM_SOURCE, FACT_ARTICLE
from pressrun.session import few_rows, shared_folder
from pressrun.sources.tables import stored_articles, stored_sources, table_path

log = logging.getLogger("pressrun")

# A table of more folders than this is merged into one by the next append.
MERGE_AFTER = 30


class Version(NamedTuple):
    """One state of the warehouse: the folders of each table and what the load reported."""

    number: int = 0
    batch_date: date | None = None
    run: str | None = None
    counts: dict | None = None
    sources: tuple[str, ...] = ()
    articles: tuple[str, ...] = ()


class Warehouse:
    """The dimension and fact tables under ``root``.

    Until a first load commits, the tables are those of ``base``, if given, or
    else plain Parquet folders ``warehouse_sources`` and ``warehouse_articles``
    under ``root``, if there are any.
    """

    def __init__(self, spark: SparkSession, root: str, base: Version | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._base = base
        self._open: Version | None = None

    # -- versions ----------------------------------------------------------
    def versions(self) -> DataFrame:
        """Every committed load: its number, time, batch date, run, counts and folders."""
        try:
            return self.spark.read.schema(COMMITS).json(f"{self.root}/commits")
        except AnalysisException:
            return few_rows(self.spark, [], COMMITS)

    def version(self, number: int | None = None) -> Version:
        """The current version, or the one with this number; within a load, what it has written so far."""
        if number is None and self._open:
            return self._open
        found = self.versions()
        row = (found.where(F.col("version") == number) if number is not None else found.orderBy(F.desc("version"))).first()
        if row:
            return Version(row["version"], row["batch_date"], row["run"], row["counts"], tuple(row["sources"]), tuple(row["articles"]))
        if number:
            raise ValueError(f"{self.root} has no version {number}")
        return self._base or Version(sources=self._plain("warehouse_sources"), articles=self._plain("warehouse_articles"))

    def _plain(self, table: str) -> tuple[str, ...]:
        try:
            self.spark.read.parquet(f"{self.root}/{table}")
            return (table,)
        except AnalysisException:
            return ()

    @contextmanager
    def load(self, batch_date: date | None = None, run: str | None = None) -> Iterator[dict]:
        """Commit all changes made inside as one version, or none if anything fails.

        Until then only this object sees them.  Yields the counts to store with
        the version.  A load inside another one is part of it.
        """
        if self._open:
            yield self._open.counts
            return
        before = self.version()
        self._open = before._replace(batch_date=batch_date, run=run, counts={})
        try:
            yield self._open.counts
            if (self._open.sources, self._open.articles) != (before.sources, before.articles):
                self._commit(before.number, self._open)
        finally:
            self._open = None

    def _commit(self, before: int, state: Version) -> None:
        newest = self.versions().agg(F.max("version")).first()[0] or 0
        if newest != before:
            raise RuntimeError(f"another load changed {self.root} from version {before} to {newest}")
        row = (before + 1, datetime.now(timezone.utc), state.batch_date, state.run, state.counts, state.sources, state.articles)
        # One file, so that the record is there as a whole or not at all.
        few_rows(self.spark, [row], COMMITS).coalesce(1).write.mode("append").json(f"{self.root}/commits")
        log.info("warehouse %s: version %d", self.root, before + 1)

    def roll_back(self, number: int) -> None:
        """Make the tables of an earlier version current again, both together.

        This adds a version, so that rolling back can be undone as well, and
        later dates can be loaded again.
        """
        wanted = self.version(number)
        self._commit(self.version().number, wanted)

    def unused_folders(self, keep: int) -> DataFrame:
        """``folder`` of every table folder that none of the newest ``keep`` versions uses."""
        named = self.versions().select("version", F.explode(F.concat("sources", "articles")).alias("folder"))
        newest = self.version().number
        return (named.where(F.col("folder").startswith("parts/")).groupBy("folder").agg(F.max("version").alias("last"))
                .where(F.col("last") <= newest - keep).select(F.concat(F.lit(f"{self.root}/"), "folder").alias("folder")))

    # -- reading -----------------------------------------------------------
    def has_sources(self) -> bool:
        return bool(self.version().sources)

    def has_articles(self) -> bool:
        return bool(self.version().articles)

    def _path(self, folder: str) -> str:
        """Folders written here are named relative to ``root``, so that a warehouse can be moved."""
        own = folder.startswith("parts/") or "/" not in folder
        return f"{self.root}/{folder}" if own else folder

    def _read(self, folders: tuple[str, ...], schema: StructType) -> DataFrame:
        if not folders:
            return few_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*[self._path(f) for f in folders])

    def tables(self, version: Version | None = None) -> tuple[DataFrame, DataFrame]:
        """Dimension and fact of one version, by default the current one.

        Later loads don't change what these frames return.
        """
        version = version or self.version()
        return self._read(version.sources, DIM_SOURCE), self._read(version.articles, FACT_ARTICLE)

    def sources(self) -> DataFrame:
        """The dimension as it is now; empty before the first load."""
        return self.tables()[0]

    def articles(self) -> DataFrame:
        """The fact as it is now; empty before the first load."""
        return self.tables()[1]

    # -- writing -----------------------------------------------------------
    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh staging folder and return the staged copy."""
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write_sources(self, rows: DataFrame, counted: Observation | None = None) -> str:
        folder = f"parts/sources-{uuid.uuid4().hex[:12]}"
        rows = rows.select(*DIM_SOURCE.names)
        if counted:
            rows = rows.observe(counted, F.count(F.lit(1)).alias("inserted"))
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def _write_articles(self, rows: DataFrame, counted: Observation | None = None) -> str:
        folder = f"parts/articles-{uuid.uuid4().hex[:12]}"
        # The article id splits a large source over several files.
        order = ("source_id", "article_id")
        ordered = rows.select(*FACT_ARTICLE.names).repartitionByRange(*order).sortWithinPartitions(*order)
        if counted:
            # After the repartitioning, which runs what comes before it twice: once to find the ranges.
            ordered = ordered.observe(counted, F.count(F.lit(1)).alias("loaded"), F.count_if(~F.col("url_valid")).alias("invalid"))
        ordered.write.option("parquet.bloom.filter.enabled#source_id", "true").parquet(f"{self.root}/{folder}")
        return folder

    # -- loads -------------------------------------------------------------
    def bootstrap_sources(self, dim: DataFrame) -> None:
        """Create the dimension; an existing one is never replaced."""
        with self.load():
            if self.has_sources():
                raise FileExistsError(f"{self.root} already has a source dimension")
            self._open = self._open._replace(sources=(self._write_sources(dim),))

    def append_sources(self, dim: DataFrame) -> None:
        """Blind append: no key check, a rerun duplicates rows."""
        with self.load():
            self._add_sources(self._write_sources(dim))

    def _add_sources(self, folder: str) -> None:
        folders = (*self._open.sources, folder)
        if len(folders) > MERGE_AFTER:
            folders = (self._write_sources(self._read(folders, DIM_SOURCE)),)
        self._open = self._open._replace(sources=folders)

    def insert_new_sources(self, batch_sources: DataFrame, source: str = "source",
                           first_seq: str = "first_seq") -> tuple[DataFrame, int]:
        """Append the batch sources the dimension lacks; return them and their count.

        ``batch_sources`` holds one row per batch source with its lowest kept
        position.  A missing dimension is created.
        """
        with self.load():
            counted = Observation()
            folder = self._write_sources(new_source_ids(batch_sources, self.sources(), source, first_seq), counted)
            new, inserted = self._read((folder,), DIM_SOURCE), int(counted.get["inserted"])
            if inserted or not self.has_sources():
                self._add_sources(folder)
        log.info("warehouse %s: %d new sources", self.root, inserted)
        return new, inserted

    def replace_articles(self, fact: DataFrame) -> dict[str, int]:
        """A whole new fact, which may be computed from the current one.

        Returns how many articles were ``loaded`` and how many of these have an
        ``invalid`` URL, counted as they are written.
        """
        counted = Observation()
        with self.load():
            self._open = self._open._replace(articles=(self._write_articles(fact, counted),))
        return {name: int(n) for name, n in counted.get.items()}

    def append_articles(self, fact: DataFrame) -> DataFrame:
        """Add rows to the fact, leave the stored ones alone, and return the rows added."""
        with self.load():
            folder = self._write_articles(fact)
            folders = (*self._open.articles, folder)
            if len(folders) > MERGE_AFTER:
                folders = (self._write_articles(self._read(folders, FACT_ARTICLE)),)
            self._open = self._open._replace(articles=folders)
        return self._read((folder,), FACT_ARTICLE)

    # -- queries -----------------------------------------------------------
    def sql(self, statement: str) -> DataFrame:
        """Run an analyst's SQL over the two tables, registered under their names."""
        for name, table in zip(("warehouse_sources", "warehouse_articles"), self.tables()):
            table.createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def lookup_by_source(self, name: str | None) -> DataFrame:
        """Stored articles of the source named exactly ``name``.

        The few ids of one name are looked up first; as values they reach the
        scan, which skips every file and row group without them.
        """
        sources, articles = self.tables()
        ids = sources.where(F.col("source_name").eqNullSafe(F.lit(name))).select("source_id").distinct().collect()
        return articles.where(F.col("source_id").isin([i for i, in ids]))

    # -- construction ------------------------------------------------------
    @classmethod
    def copy_of(cls, spark: SparkSession, sources: DataFrame | None, articles: DataFrame | None,
                root: str) -> "Warehouse":
        """A new warehouse at ``root`` holding copies of the given tables."""
        wh = cls(spark, root)
        with wh.load():
            if sources is not None:
                wh.bootstrap_sources(sources)
            if articles is not None:
                wh.replace_articles(articles)
        return wh


def lookup_store(spark: SparkSession, folder: str) -> Warehouse:
    """The stored tables as a warehouse sorted for lookups.

    It is made once for each state of the table files, named by their paths, sizes
    and times, and found again by later lookups.
    """
    paths = [table_path(folder, name) for name in ("warehouse_sources", "warehouse_articles")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.agg(F.sha2(F.array_join(F.sort_array(F.collect_list(F.concat_ws(
        " ", "path", "length", F.unix_micros("modificationTime")))), ","), 256)).first()[0]
    wh = Warehouse(spark, f"{shared_folder(spark)}/pressrun/lookup-{state[:24]}")
    if not wh.has_articles():
        with wh.load():
            wh.bootstrap_sources(stored_sources(spark, folder))
            wh.replace_articles(stored_articles(spark, folder))
    return wh
