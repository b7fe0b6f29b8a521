"""Date helpers that are independent of the session time zone and time parser policy."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.fence import add_pushdown_barrier


def real_day(name: str) -> Column:
    """Parse a yyyyMMdd string column as a date, returning null for invalid values.

    A valid value is eight ASCII digits forming a Gregorian date in years 1 to 9999. Integer
    arithmetic is several times faster than a date formatter, and this runs on every log row. The
    cast accepts a sign or padding, but those only fit in eight characters for years before 1000.
    """
    date_int = f"try_cast({name} AS INT)"
    year = f"int({date_int} div 10000)"
    month = f"int({date_int} div 100 % 100)"
    day = f"{date_int} % 100"
    return F.expr(f"""
        CASE WHEN octet_length({name}) != 8 OR {year} < 1 OR {month} < 1 OR {month} > 12 OR {day} < 1 THEN NULL
             WHEN {year} < 1000 AND {name} != lpad(string({date_int}), 8, '0') THEN NULL
             WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
                  THEN make_date({year}, {month}, {day})
        END""")


def parse_date_column(df: DataFrame, name: str) -> DataFrame:
    """Convert a yyyyMMdd string column to dates, leaving a date column unchanged."""
    return df.withColumn(name, real_day(name)) if is_string_column(df, name) else df


def filter_valid_dates(df: DataFrame, name: str) -> DataFrame:
    """Parse the column as a date if needed, and drop rows where it is null or invalid."""
    if is_string_column(df, name):
        df = add_pushdown_barrier(df.withColumn(name, real_day(name)), name)
    return df.filter(f"{name} IS NOT NULL")


def filter_on_or_before(df: DataFrame, name: str, cutoff: date) -> DataFrame:
    """Keep rows where the column is a valid date on or before the cutoff."""
    if is_string_column(df, name):
        # Valid yyyyMMdd strings sort chronologically, and filtering the raw column prunes partitions and row groups.
        df = df.filter(F.col(name) <= cutoff.isoformat().replace("-", ""))
    return filter_valid_dates(df, name).filter(F.col(name) <= day_literal(cutoff))


def filter_matching_dates(df: DataFrame, name: str, other_df: DataFrame) -> DataFrame:
    """Keep rows whose date (including null) appears in the same column of `other_df`, using predicate pushdown.

    The distinct dates are collected to the driver; their number is bounded by the calendar.
    """
    days = [
        day
        for (day,) in other_df.select(F.col(name).cast("string")).distinct().collect()
    ]
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days)))
    predicates = [f"{name} IN ({date_literals})"] * bool(date_literals) + [
        f"{name} IS NULL"
    ] * (None in days)
    return df.filter(" OR ".join(predicates) or "false")


def day_literal(day: date | None) -> Column:
    """Return a date literal. Unlike `lit`, this supports all years from 1 and avoids Julian calendar conversion."""
    return F.expr(f"DATE '{day.isoformat()}'" if day else "date(NULL)")


def is_string_column(df: DataFrame, name: str) -> bool:
    """Return whether the column has string type."""
    return dict(df.dtypes)[name] == "string"


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, for month differences and ranges."""
    return F.year(day) * 12 + F.month(day) - 1


def month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each month from the month of `start` through the month of `end`."""
    next_months = range(start.year * 12 + start.month, end.year * 12 + end.month + 1)
    return [
        date(month // 12, month % 12 + 1, 1) - timedelta(days=1)
        for month in next_months
    ]
