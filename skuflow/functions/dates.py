"""Date parsing and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skuflow.functions.text import col_of

# Accepted date texts: a four-digit-year ISO date, optionally followed by a time that is dropped.
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def parse_date(c: Column | str) -> Column:
    """'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' (time dropped) as a DATE; null for anything else.

    The regular expression pins the exact shape and the time; the cast then rejects impossible
    calendar dates such as 2024-02-30.
    """
    c = col_of(c)
    return F.when(c.rlike(_DATE), F.substring(c, 1, 10).try_cast("date"))


def file_date(name: Column | str) -> Column:
    """The date (yyyyMMdd) in an export or count file's name; null without a valid one."""
    digits = F.regexp_extract(col_of(name), r"(?<![0-9])([0-9]{8})(?![0-9])", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def year_month(d: Column | str) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(col_of(d), "yyyy-MM")


def quarter_label(d: Column | str) -> Column:
    """'Qn yyyy' label of a date; null for a null date."""
    d = col_of(d)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """The month, year and quarter labels of a sale date, as named columns."""
    return {
        "sale_year_month": year_month(d),
        "sale_year": F.year(col_of(d)).cast("int"),
        "sale_quarter": quarter_label(d),
    }


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))
