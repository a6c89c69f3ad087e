"""Reading and cleaning what crawls leave, on hand-made inputs with written-out results."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from dwellspark.plans import source_jobs, warehouse_jobs
from dwellspark.schemas import RAW_FIELDS
from dwellspark.sources import tables
from dwellspark.sources.saved_pages import read_pages, write_pages
from tests.frames import assert_same_rows

T0 = dt.datetime(2026, 3, 1)
HOST = "https://immo.example/s?o=1"


def card(title, price, location, lines, href):
    """Markup of one listing card, made up for the test like all pages below."""
    return f'<a href="{href}"><p>{location}</p><p title="x">{title}</p>{"".join(f"<div>{x}</div>" for x in lines)}<span class="sc-3286ebc5-2">{price}</span> DH</a>'


DETAILS = ["80 m²", "2 Chambres", "1 sdb"]
AGDAL = "Appartements dans Rabat, Agdal"
RAW = "src_seq bigint, crawl_id bigint, page_no int, card_pos int, scraped_at timestamp, title string, price bigint, location string, surface string, rooms string, baths string, link string"


@pytest.fixture(scope="module")
def crawls(spark, tmp_path_factory):
    """Small crawl tables in which each pair of sources shares a row."""
    base = tmp_path_factory.mktemp("crawls")
    listing = lambda name: (name, 500000, AGDAL, "80 m²", "2 chambres", "1 sdb", f"https://immo.example/appartements/{name}")
    on_page = lambda name: card(name, "500 000", AGDAL, DETAILS, f"/appartements/{name}")
    line = lambda name: ",".join([name, "500000", f'"{AGDAL}"', "80 m²", "2 chambres", "1 sdb", f"https://immo.example/appartements/{name}"])
    staged = [listing("a"), listing("a"), listing("b"), listing("c")[:3] + ("large", "2 chambres", "1 sdb", "x"), (None, *listing("d")[1:])]
    rows = [(10 + i, 1 if i < 3 else 9, 1, i, T0, *row) for i, row in enumerate(staged)]
    pages = [(1, 2, 1, HOST, T0, 200, on_page("a") + on_page("p") + on_page("p")), (2, 2, 2, HOST, T0, 503, None)]
    body = "\r\n".join([",".join(RAW_FIELDS), line("b"), line("p"), line("f"), "too,few", line("f"), "cut off"])
    files = [(7, 3, "x.csv", T0, body)]
    runs = [(i, 1, mode, T0, T0, n, "ok") for i, mode, n in ((1, "staged", 2), (2, "snapshot", 0), (3, "csv", 4), (4, "csv", 1))]
    for name, data, schema in (
        ("raw_listings", rows, RAW),
        ("listing_pages", pages, "page_id bigint, crawl_id bigint, page_no int, url string, fetched_at timestamp, http_status int, html string"),
        ("staging_files", files, "file_id bigint, crawl_id bigint, path string, written_at timestamp, body string"),
        ("crawl_runs", runs, "crawl_id bigint, profile_id bigint, mode string, started_at timestamp, finished_at timestamp, pages_visited int, status string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(str(base / f"{name}.parquet"))
    return str(base)


def test_copies_are_dropped_across_all_sources(spark, crawls, tmp_path):
    found = source_jobs.clean_all_sources_job(spark, crawls, str(tmp_path)).collect()
    assert sorted((r.source, r.row_id, r.pos, r.crawl_id, r.title) for r in found) == [
        ("csv", 7, 3, 3, "f"),
        ("snapshot", 1, 1, 2, "p"),
        ("staged", 10, 0, 1, "a"),
        ("staged", 12, 0, 1, "b"),
    ]
    first = min(found, key=lambda r: r.source)
    assert (first.price, first.surface, first.rooms, first.baths, first.city, first.neighborhood, first.price_meter, first.price_category) == (500000, 80, 2, 1, "Rabat", "Agdal", 6250, "Low")
    rejected = spark.read.parquet(f"{tmp_path}/rejected").collect()
    assert [(r.source, r.row_id, r.crawl_id, r.reject_reason, r.surface) for r in rejected] == [("staged", 13, 9, "bad_surface", "large")]
    malformed = spark.read.parquet(f"{tmp_path}/malformed").collect()
    assert sorted((r.file_id, r.row_no) for r in malformed) == [(7, 4), (7, 6)]


def test_yield_of_each_crawl_adds_up(spark, crawls):
    found = {r.crawl_id: tuple(r)[1:] for r in source_jobs.crawl_yield_job(spark, crawls).collect()}
    # Pages visited, rows, copies, rejected, incomplete, clean, clean rows per page, share lost.
    assert found == {
        1: (2, 3, 1, 0, 0, 2, 1.0, 1 / 3),
        2: (0, 3, 2, 0, 0, 1, None, 2 / 3),
        3: (4, 6, 3, 2, 0, 1, 0.25, 5 / 6),
        4: (1, 0, 0, 0, 0, 0, 0.0, None),
    }


def test_staged_rows_of_all_sources_equal_the_clean_listings(spark, odd):
    found = source_jobs.clean_all_sources_job(spark, odd)
    staged = found.where("source = 'staged'").drop("source", "pos", "crawl_id").withColumnRenamed("row_id", "src_seq")
    assert_same_rows(staged.toPandas(), warehouse_jobs.clean_listings_job(spark, odd).toPandas())
    counts = source_jobs.crawl_yield_job(spark, odd).toPandas()
    known = tables.crawl_runs(spark, odd).select("crawl_id")
    assert counts["n_clean"].sum() == found.join(known, "crawl_id", "left_semi").count()
    assert (counts["n_copies"] + counts["n_rejected"] + counts["n_incomplete"] + counts["n_clean"] == counts["n_rows"]).all() and (counts["n_copies"] >= 0).all()


def test_saved_pages_come_back_to_the_character(spark, tmp_path):
    htmls = ["", " \r\n<p>\r</p>\n\n", "﻿<a>é&eacute;\x00</a>", "<p>", "<p>", "x\n" * 300_000, "  🏠 \x85", None]
    urls = [HOST, HOST, "https://immo.example/é?o=2&x=/page=5.aa.html", "", "u" * 400, "v" * 9000, "page=1.html", HOST]
    rows = [(i - 3, url, html) for i, (url, html) in enumerate(zip(urls, htmls))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    assert write_pages(pages, f"{tmp_path}/pages") == 7
    assert sorted(map(tuple, read_pages(spark, f"{tmp_path}/pages").collect())) == rows[:-1]
    assert write_pages(pages.limit(0), f"{tmp_path}/none") == 0 and read_pages(spark, f"{tmp_path}/none").count() == 0
