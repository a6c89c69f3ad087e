"""Column expressions that parse the free-text fields of a listing card.

Every function takes and returns a :class:`pyspark.sql.Column`, so the whole
cleaning step stays inside whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker phrase the site puts in front of every card location.
LOCATION_PREFIX = "Appartements dans"

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# set plus the four ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_INNER_WS_RUN = rf"(?U){_WS}+"

# The same characters listed one by one, for trimming without a regular expression.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An integer as the cleaner accepts it: optional sign, ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def collapse_space(c: Column) -> Column:
    """Collapse every run of Unicode white space to one space and strip."""
    return strip(F.regexp_replace(c, _INNER_WS_RUN, " "))


def strict_int(c: Column, type_name: str = "int") -> Column:
    """Parse text as an integer only when it is a sign and ASCII digits.

    Anything else (decimals, inner spaces, words, overflow) gives NULL.
    """
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def location_parts(location: Column, prefix: str = LOCATION_PREFIX) -> Column:
    """Comma-separated parts of a location after removing every ``prefix``."""
    return F.split(F.replace(location, F.lit(prefix), F.lit("")), ",", -1)


def parse_city(location: Column, prefix: str = LOCATION_PREFIX) -> Column:
    """First part of the location, stripped."""
    return strip(F.get(location_parts(location, prefix), 0))


def parse_neighborhood(location: Column, prefix: str = LOCATION_PREFIX) -> Column:
    """Second part of the location, stripped; NULL with no comma, '' after a trailing comma."""
    return strip(F.get(location_parts(location, prefix), 1))


def surface_text(surface: Column) -> Column:
    """Surface text without the unit, stripped."""
    return strip(F.replace(surface, F.lit("m²"), F.lit("")))


def rooms_text(rooms: Column) -> Column:
    """Room text without ``chambre``/``chambres``, stripped."""
    return strip(F.regexp_replace(rooms, "chambres?", ""))


def baths_text(baths: Column) -> Column:
    """Bathroom text without ``sdb``/``sdbs``, stripped."""
    return strip(F.regexp_replace(baths, "sdbs?", ""))


def parse_surface(surface: Column) -> Column:
    return strict_int(surface_text(surface))


def parse_rooms(rooms: Column) -> Column:
    return strict_int(rooms_text(rooms))


def parse_baths(baths: Column) -> Column:
    return strict_int(baths_text(baths))


def parse_price_text(price_text: Column) -> Column:
    """Card price text to whole dirhams: drop U+202F and spaces, then parse."""
    return strict_int(F.translate(price_text, "\u202f ", ""), "bigint")


def price_per_meter(price: Column, surface: Column) -> Column:
    """Price over surface truncated toward zero (500000 / 75 is 6666); NULL for a zero surface."""
    divided = F.call_function("div", price.cast("bigint"), surface.cast("bigint"))
    return F.when(surface != 0, divided)


def base_link(link: Column) -> Column:
    """Link text before the first '?' or '#'."""
    return F.regexp_extract(link, r"^[^?#]*", 0)
