"""Star schemas that grow or change while others read them.

Every load or refresh writes a new folder that nobody reads yet. One row group
appended to the log then makes the whole folder visible. A job that stops before
that leaves the star as it was, and running it again starts a new folder. No file
is ever changed or removed. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from dwellspark.config import materialize
from dwellspark.functions.digests import member_digest, row_digest
from dwellspark.operators.checks import assert_keys, assert_references
from dwellspark.operators.clean import assess, dedup, empty_as_null
from dwellspark.operators.keys import number_rows
from dwellspark.operators.star import Star, check_star, lookup_key
from dwellspark.schemas import CLEAN_FIELDS, DIM_LOCATION, DIM_PRICE_CATEGORY, DIM_PROPERTY, FACT, RAW_FIELDS
from dwellspark.sources.warehouse import ParquetWarehouse

LOG = "number int, folder string, crawl_id bigint"


class FolderLog:
    """The folders under ``root`` that count, in the order in which they were added."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException:  # nothing was added yet
            return self.spark.createDataFrame([], LOG)

    def folders(self) -> list[str]:
        return [row["folder"] for row in self.entries().select("number", "folder").distinct().orderBy("number").collect()]

    def new_folder(self) -> str:
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def add(self, folder: str, crawls: DataFrame | None = None) -> None:
        """Make ``folder`` count, as holding ``crawls``. The entry is one file, which appears whole or not at all."""
        number = self.entries().agg(F.coalesce(F.max("number"), F.lit(0)).alias("n")).first()["n"] + 1
        crawls = self.spark.range(1).select(F.lit(None).cast("bigint").alias("crawl_id")) if crawls is None else crawls
        entry = crawls.select(F.lit(number).alias("number"), F.lit(folder).alias("folder"), "crawl_id")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")


class VersionedStar:
    """A star schema that is replaced as a whole: readers see the old tables or the new ones, never a mix."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = FolderLog(spark, root)

    def current(self) -> ParquetWarehouse | None:
        """The tables of the last finished refresh; None before the first."""
        folders = self.log.folders()
        return ParquetWarehouse(self.spark, folders[-1]) if folders else None

    def refresh(self, star: Star) -> Iterator[str]:
        """Write the four tables, naming each once it is written, then let them replace the current ones.

        Work goes on as the names are taken, so ``list(versions.refresh(star))`` does all of it.
        """
        check_star(star)
        folder = self.log.new_folder()
        target = ParquetWarehouse(self.spark, folder)
        for name, table in star.tables().items():
            target.overwrite(name, table)
            yield name
        self.log.add(folder)


# The columns that tell a dimension's members apart, and its key. Properties come first, as rows need no title and link after that.
DIMENSIONS = {
    "dim_property": (["title", "link"], "property_id"),
    "dim_location": (["city", "neighborhood"], "location_id"),
    "dim_price_category": (["price_category"], "price_category_id"),
}


def load_order(crawl: str, seq: str) -> Column:
    """One number that orders rows by ``crawl``, then ``seq``, so that the first of a group is found without sorting."""
    wide = lambda column: F.col(column).cast("decimal(19,0)")
    return (wide(crawl) * F.lit(Decimal(10**19)) + wide(seq)).cast("decimal(38,0)")


class GrowingStar:
    """A star schema to which crawls are added; rows and keys that are there never change.

    Beside the star's tables it keeps a digest of every distinct raw row that was clean, so that
    copies of rows from earlier loads are known without reading those rows again (copies of
    rejected rows are rejected themselves). Large tables are only scanned for what a load
    holds: the load's own keys are the small side of each join, which Spark may send to
    every task if their size allows.
    """

    SCHEMAS = {
        "dim_location": DIM_LOCATION,
        "dim_price_category": DIM_PRICE_CATEGORY,
        "dim_property": DIM_PROPERTY,
        "fact_annonce": T.StructType([FACT["annonce_id"], T.StructField("src_seq", T.LongType()), *FACT.fields[1:]]),
        "seen_rows": T.StructType([T.StructField("digest", T.BinaryType())]),
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = FolderLog(spark, root)

    def read(self, name: str, folders: list[str] | None = None) -> DataFrame:
        folders = self.log.folders() if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], self.SCHEMAS[name])
        return self.spark.read.schema(self.SCHEMAS[name]).parquet(*(f"{folder}/{name}" for folder in folders))

    def load(self, raw: DataFrame) -> int:
        """Clean and add the crawls of ``raw`` that were not loaded before; returns the number of new fact rows.

        Rows count in the order of ``crawl_id``, then ``src_seq``. Those equal to an
        earlier row on the raw fields are dropped, whichever load held it. If no
        crawl is new, nothing is written. Load crawls in ascending order for the
        same keys however they are shared out among loads.
        """
        loaded = self.log.entries().select("crawl_id").distinct()
        crawls = materialize(raw.select("crawl_id").distinct().join(loaded, "crawl_id", "left_anti"), "new-crawls")
        if crawls.isEmpty():
            return 0
        folders, folder = self.log.folders(), self.log.new_folder()
        rows = raw.join(crawls, "crawl_id", "left_semi").select(load_order("crawl_id", "src_seq").alias("at"), "src_seq", *RAW_FIELDS)
        firsts = dedup(rows, "at").withColumn("digest", F.unhex(row_digest(*map(F.col, RAW_FIELDS))))
        clean = empty_as_null(assess(firsts).where(F.col("is_clean")).select("at", "src_seq", "digest", *CLEAN_FIELDS))
        if folders:
            clean = materialize(clean, "clean-rows")
            known = materialize(self.read("seen_rows", folders).join(clean.select("digest"), "digest", "left_semi"), "known-rows")
            clean = clean.join(known, "digest", "left_anti")
        firsts = number_rows(clean, "annonce_id", "at", self._largest("fact_annonce", "annonce_id", folders) + 1)
        fact = firsts
        for name, (cols, key) in DIMENSIONS.items():
            fact = lookup_key(fact, self._grow(name, firsts, cols, key, folders, folder), cols, key)
        fact.select(*self.SCHEMAS["fact_annonce"].fieldNames()).write.parquet(f"{folder}/fact_annonce")
        firsts.select("digest").write.parquet(f"{folder}/seen_rows")
        written = self.read("fact_annonce", [folder])
        assert_keys(written, "annonce_id", "fact_annonce")
        for name, (_, key) in DIMENSIONS.items():
            assert_references(written, key, self.read(name, [*folders, folder]), key, "fact_annonce")
        self.log.add(folder, crawls)
        return written.count()

    def _largest(self, name: str, key: str, folders: list[str]) -> int:
        return self.read(name, folders).agg(F.max(key).alias("top")).first()["top"] or 0

    def _grow(self, name: str, rows: DataFrame, cols: list[str], key: str, folders: list[str], folder: str) -> DataFrame:
        """Add the members that ``rows`` brings to a dimension, numbered by first appearance; returns the keys ``rows`` needs."""
        new = rows.groupBy(*cols).agg(F.min("annonce_id").alias("first_id"))
        if folders:
            members = materialize(new, "members")
            wanted = members.select(member_digest(*map(F.col, cols)).alias("member"))
            table = self.read(name, folders).withColumn("member", member_digest(*map(F.col, cols)))
            known = materialize(table.join(wanted, "member", "left_semi").drop("member"), "known-members")
            new = lookup_key(members, known, cols, key).where(F.col(key).isNull()).drop(key)
        numbered = number_rows(new, key, "first_id", self._largest(name, key, folders) + 1)
        numbered.select(*self.SCHEMAS[name].fieldNames()).write.parquet(f"{folder}/{name}")
        added = self.read(name, [folder])
        return known.unionByName(added) if folders else added
