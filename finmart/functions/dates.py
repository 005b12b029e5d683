"""Date rules, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from finmart.functions.sql import ident, literal

_MICROS_PER_DAY = 86_400_000_000


def parse_date_sql(expr: str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> str:
    """Each letter of a format stands for one digit, so signed and longer years don't count."""
    shapes = {f: "^" + re.sub("[A-Za-z]", "[0-9]", re.escape(f).replace("\\-", "-")) + "$" for f in formats}
    parsed = (f"if({expr} rlike {literal(shape)}, try_to_date({expr}, {literal(f)}), null)" for f, shape in shapes.items())
    return f"coalesce({', '.join(parsed)})"


def parse_date_strict(name: str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """First format that reads the whole text as a real calendar date, else NULL.

    ``2023-02-30``, ``20230704`` and ``2023-01-05 00:00:00`` are NULL.
    """
    return F.expr(parse_date_sql(ident(name), formats))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY)


def whole_days(start: Column, ts: Column) -> Column:
    """Whole days from date ``start`` to the UTC date of timestamp ``ts``."""
    return F.datediff(utc_date(ts), start)


def month_key(d: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(d, "yyyy-MM")
