"""Date parsing expressions for text exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from notaflow.functions.text import col_of, is_missing, trim_all

# Accepted layouts of a sale date: ISO date, ISO date and time, day-first date.
DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy")


def parse_trimmed_timestamp(s: Column) -> Column:
    """Trimmed text to TIMESTAMP_NTZ under the accepted layouts; NULL when missing or invalid.

    Each layout must match the whole text, and impossible dates such as 31/02
    give NULL rather than an error.
    """
    missing = s.isNull() | F.lower(s).isin("", "nan", "none", "n/a")
    # Cheap shape checks pick the one layout worth trying, so a day-first date
    # is not first attempted (and failed) as an ISO date.
    n = F.length(s)
    iso = (n == 10) & (F.substr(s, F.lit(5), F.lit(1)) == "-")
    iso_time = (n == 19) & (F.substr(s, F.lit(5), F.lit(1)) == "-")
    day_first = (n == 10) & (F.substr(s, F.lit(3), F.lit(1)) == "/")
    parsed = (
        F.when(iso, F.try_to_timestamp(s, F.lit(DATE_LAYOUTS[0])))
        .when(iso_time, F.try_to_timestamp(s, F.lit(DATE_LAYOUTS[1])))
        .when(day_first, F.try_to_timestamp(s, F.lit(DATE_LAYOUTS[2])))
    )
    # With the session in UTC the wall-clock digits carry over unchanged.
    return F.when(~missing, parsed.cast("timestamp_ntz"))


def parse_timestamp(c: Column | str) -> Column:
    return parse_trimmed_timestamp(trim_all(col_of(c)))


def date_failed(c: Column | str) -> Column:
    return (~is_missing(c)) & parse_timestamp(c).isNull()


def month_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def week_start(ts: Column) -> Column:
    """Monday of the ISO week holding ``ts``."""
    return F.date_trunc("week", ts).cast("date")
