"""Result pages kept as a folder of HTML files, one whole file per page.

A file holds exactly the page's html. Its name gives the page's id and its url in
URL-safe base64, cut into folders where it is longer than a file name may be:
``page=17.aHR0cHM6Ly9leGFtcGxlLm9yZw.html``. So pages are read back without
moving any html. The small table ``_special`` lists the pages that need more: those whose
url is too long for a path, and empty ones, as Spark passes over files without a byte.
"""

from __future__ import annotations

import posixpath
import uuid
from base64 import urlsafe_b64encode
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAME_LENGTH = 200  # file systems allow 255 bytes
LONGEST_IN_PATH = 1500  # bytes of a url


def page_path(page_id: int, url: str | None) -> str:
    """Where a page lies in its folder."""
    if url is None or len(url.encode()) > LONGEST_IN_PATH:
        return f"page={page_id}.html"
    code = urlsafe_b64encode(url.encode()).decode().rstrip("=")
    parts = [code[i : i + NAME_LENGTH] for i in range(0, len(code), NAME_LENGTH)] or [""]
    return f"page={page_id}.{'/'.join(parts)}.html"


def write_pages(pages: DataFrame, folder: str) -> int:
    """Save every page with html (``page_id``, ``url``, ``html``) as a file under ``folder``; returns their number.

    ``page_id`` must be unique. Files are written by the tasks that hold the pages, through
    Arrow's file systems (local or shared folders, HDFS, S3, GCS), and appear whole, so
    a task that runs again does no harm. ``folder`` must be new.
    """
    rows = pages.where(F.col("html").isNotNull()).select("page_id", "url", "html")
    empty = F.col("html") == ""
    rows.where(empty | (F.octet_length("url") > LONGEST_IN_PATH)).select("page_id", F.col("url").alias("full_url"), empty.alias("empty")).write.parquet(f"{folder}/_special")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            htmls = batch.column(2).cast(pa.binary())
            for page_id, url, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), htmls):
                path = posixpath.join(root, page_path(page_id, url))
                files.create_dir(posixpath.dirname(path), recursive=True)
                unfinished = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
                with files.open_output_stream(unfinished) as out:
                    out.write(html.as_buffer())
                files.move(unfinished, path)
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(batch)], pa.int64())})

    return rows.mapInArrow(run, "n bigint").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, url, html)`` of every file that ``write_pages`` saved under ``folder``, html unchanged to the byte."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.html").load(folder)
    name = r"/page=(-?\d+)(\.([\w/-]*))?\.html$"
    code = F.translate(F.regexp_extract("path", name, 3), "-_/", "+/")
    url = F.when(F.regexp_extract("path", name, 2) != "", F.unbase64(F.rpad(code, (F.ceil(F.length(code) / 4) * 4).cast("int"), F.lit("="))).cast("string"))
    pages = files.select(F.regexp_extract("path", name, 1).cast("bigint").alias("page_id"), url.alias("url"), F.col("content").cast("string").alias("html"))
    special = spark.read.schema("page_id bigint, full_url string, empty boolean").parquet(f"{folder}/_special")
    pages = pages.join(special.where(~F.col("empty")), "page_id", "left").select("page_id", F.coalesce("url", "full_url").alias("url"), "html")
    return pages.unionByName(special.where("empty").select("page_id", F.col("full_url").alias("url"), F.lit("").alias("html")))
