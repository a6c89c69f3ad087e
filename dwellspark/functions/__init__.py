"""Column-level functions: text parsing, price bands, bound checks."""

from dwellspark.functions.categories import HIGH_PRICE, LOW_PRICE, price_category, within
from dwellspark.functions.text import (
    LOCATION_PREFIX,
    base_link,
    collapse_space,
    parse_baths,
    parse_city,
    parse_neighborhood,
    parse_price_text,
    parse_rooms,
    parse_surface,
    price_per_meter,
    strict_int,
    strip,
)

__all__ = [
    "HIGH_PRICE",
    "LOCATION_PREFIX",
    "LOW_PRICE",
    "base_link",
    "collapse_space",
    "parse_baths",
    "parse_city",
    "parse_neighborhood",
    "parse_price_text",
    "parse_rooms",
    "parse_surface",
    "price_category",
    "price_per_meter",
    "strict_int",
    "strip",
    "within",
]
