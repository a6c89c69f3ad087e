"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields a listing card yields, in the staging CSV's column order.
RAW_FIELDS = ["title", "price", "location", "surface", "rooms", "baths", "link"]

# The eleven clean columns, in the clean CSV's and the one big table's order.
CLEAN_FIELDS = [
    "title",
    "price",
    "location",
    "surface",
    "rooms",
    "baths",
    "link",
    "city",
    "neighborhood",
    "price_meter",
    "price_category",
]

# Order in which validation reasons are tried; the first that applies wins.
REJECT_REASONS = ["bad_surface", "bad_rooms", "bad_baths", "missing_price", "zero_surface"]

RAW_CSV = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("surface", T.StringType()),
        T.StructField("rooms", T.StringType()),
        T.StructField("baths", T.StringType()),
        T.StructField("link", T.StringType()),
    ]
)

CLEAN = T.StructType(
    [
        T.StructField("src_seq", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("surface", T.IntegerType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("baths", T.IntegerType()),
        T.StructField("link", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("price_meter", T.LongType()),
        T.StructField("price_category", T.StringType()),
    ]
)

DIM_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
    ]
)

DIM_PRICE_CATEGORY = T.StructType(
    [
        T.StructField("price_category_id", T.LongType()),
        T.StructField("price_category", T.StringType()),
    ]
)

DIM_PROPERTY = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("annonce_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("price_category_id", T.LongType()),
        T.StructField("property_id", T.LongType()),
        T.StructField("price", T.LongType()),
        T.StructField("surface", T.IntegerType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("baths", T.IntegerType()),
        T.StructField("price_meter", T.LongType()),
    ]
)

OBT = T.StructType([T.StructField("annonce_id", T.LongType())] + list(CLEAN.fields[1:]))

CARD = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("title_text", T.StringType()),
        T.StructField("location_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("lines", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

PAGE_SUMMARY = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("n_cards", T.LongType()),
        T.StructField("next_href", T.StringType()),
        T.StructField("next_url", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

CSV_RECORD = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)
