"""Row-level column expressions used by the cleaning jobs and the streams.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text is valid only as day/month/year with 1-2 digit day and month and a 4-digit year.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# A list literal: '[' then zero or more single- or double-quoted strings separated by commas, then ']'.
# Text after the closing bracket is ignored. The loop over items never backtracks, so long lists take no stack.
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
TAG_LIST_PATTERN = r"^\[\s*(?:" + _QUOTED + r"(?:\s*,\s*" + _QUOTED + r")*+)?\s*\]"
TAG_ITEM_PATTERN = _QUOTED
# Outer white space of a tag, Unicode white space and the ASCII separators included.
OUTER_SPACE_PATTERN = r"(?U)^[\s\p{Z}\x1c-\x1f]+|[\s\p{Z}\x1c-\x1f]+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_in_pln(price: str | Column = "price", currency: str | Column = "currency", eur_to_pln: float = 4.5) -> Column:
    """Price times the EUR rate when the currency is exactly 'EUR', else times 1."""
    rate = F.when(col_of(currency) == F.lit("EUR"), F.lit(float(eur_to_pln))).otherwise(F.lit(1.0))
    return col_of(price) * rate


def parse_day_month_year(text: str | Column) -> Column:
    """A date from strict day/month/year text; any other text or an impossible date gives NULL."""
    c = col_of(text)
    return F.when(c.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def parse_tag_list(text: str | Column) -> Column:
    """The tags of a list literal as an array: items stripped, blanks removed, order and repeats kept.

    NULL, a truncated literal, a tuple, a trailing comma or any non-list text gives an empty array.
    """
    c = col_of(text)
    literal = F.regexp_extract(c, TAG_LIST_PATTERN, 0)
    tokens = F.regexp_extract_all(literal, F.lit(TAG_ITEM_PATTERN), 0)
    items = F.transform(
        tokens,
        lambda t: F.regexp_replace(F.substring(t, 2, F.length(t) - 2), OUTER_SPACE_PATTERN, ""),
    )
    return F.coalesce(F.filter(items, lambda t: t != F.lit("")), F.array().cast("array<string>"))


def tag_slug(tag: str | Column) -> Column:
    """Lower-case, every run outside 0-9a-z becomes '_', outer '_' removed; 'feature' when empty."""
    s = F.regexp_replace(F.regexp_replace(F.lower(col_of(tag)), "[^0-9a-z]+", "_"), "^_+|_+$", "")
    return F.when(s == F.lit(""), F.lit("feature")).otherwise(s)


def first_owner_flag(first_owner: str | Column = "first_owner") -> Column:
    """1 when the lower-cased text is exactly 'yes' (no trimming), else 0."""
    return F.when(F.lower(col_of(first_owner)) == F.lit("yes"), F.lit(1)).otherwise(F.lit(0))


def vehicle_age(offer_year: str | Column = "offer_year", production_year: str | Column = "production_year",
                min_age: float = 0.5) -> Column:
    """Offer year minus production year as a double; zero or less becomes ``min_age``."""
    d = (col_of(offer_year) - col_of(production_year)).cast("double")
    return F.when(d <= F.lit(0.0), F.lit(float(min_age))).otherwise(d)


def transmission_label(transmission: str | Column = "transmission") -> Column:
    """'manual' when the trimmed lower-case text contains 'man', else 'automatic' for 'auto', else 'other'."""
    t = F.lower(F.regexp_replace(col_of(transmission), OUTER_SPACE_PATTERN, ""))
    return (
        F.when(t.contains("man"), F.lit("manual"))
        .when(t.contains("auto"), F.lit("automatic"))
        .otherwise(F.lit("other"))
    )


def null_above(c: str | Column, ceiling: float) -> Column:
    """The value, or NULL when it is strictly above the ceiling."""
    v = col_of(c)
    return F.when(v <= F.lit(float(ceiling)), v)


def seeded_unit(seed: int, salt: str, key: str | Column = "listing_id") -> Column:
    """A reproducible number in [0, 1) from the seed, a purpose salt and the row's key.

    It depends only on those three, never on partitioning or other rows.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), col_of(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
