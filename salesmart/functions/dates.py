"""Date rules: reading the dozen shapes of invoice dates, date keys and calendar attributes.

Invoice dates are read by a fixed chain of patterns, the first that reads the whole text as a
real calendar date wins. Each pattern is a regular expression over the prepared text plus a
validity check, so nothing is parsed per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import col_of, null_token, strip

# English month names, full and abbreviated, in calendar order.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december")
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Two-digit years yy read as 20yy when yy < PIVOT, else 19yy (1970 to 2069 by default).
TWO_DIGIT_YEAR_PIVOT = 70

# The pattern chain, in the order tried.
DEFAULT_PATTERNS = (
    "yyyy-M-d", "yyyyMMdd", "d-M-yyyy", "M-d-yyyy", "yyyy-d-M", "yyyyddMM",
    "d-MMM-yyyy", "MMM-d-yyyy", "yyyy-MMM-d", "d-MMMM-yyyy", "MMMM-d-yyyy", "yyyy-MMMM-d",
    "yy-M-d", "d-M-yy", "M-d-yy",
)
# The legacy order that reads four-digit-year dates as year-day-month when it can.
SWAP_YEAR_FIRST_PATTERNS = ("yyyy-d-M", "yyyyddMM") + tuple(
    p for p in DEFAULT_PATTERNS if p not in ("yyyy-d-M", "yyyyddMM"))

_D12 = "[0-9]{1,2}"
_NAME = "[A-Za-z]+"
# Each pattern with the shape its text must have; the shape guard keeps digit counts exact and
# spares the parser texts that cannot match.
PATTERN_SHAPES = {
    "yyyy-M-d": f"^[0-9]{{4}}-{_D12}-{_D12}$",
    "yyyyMMdd": "^[0-9]{8}$",
    "d-M-yyyy": f"^{_D12}-{_D12}-[0-9]{{4}}$",
    "M-d-yyyy": f"^{_D12}-{_D12}-[0-9]{{4}}$",
    "yyyy-d-M": f"^[0-9]{{4}}-{_D12}-{_D12}$",
    "yyyyddMM": "^[0-9]{8}$",
    "d-MMM-yyyy": f"^{_D12}-[A-Za-z]{{3}}-[0-9]{{4}}$",
    "MMM-d-yyyy": f"^[A-Za-z]{{3}}-{_D12}-[0-9]{{4}}$",
    "yyyy-MMM-d": f"^[0-9]{{4}}-[A-Za-z]{{3}}-{_D12}$",
    "d-MMMM-yyyy": f"^{_D12}-{_NAME}-[0-9]{{4}}$",
    "MMMM-d-yyyy": f"^{_NAME}-{_D12}-[0-9]{{4}}$",
    "yyyy-MMMM-d": f"^[0-9]{{4}}-{_NAME}-{_D12}$",
    "yy-M-d": f"^[0-9]{{2}}-{_D12}-{_D12}$",
    "d-M-yy": f"^{_D12}-{_D12}-[0-9]{{2}}$",
    "M-d-yy": f"^{_D12}-{_D12}-[0-9]{{2}}$",
}


def prepare_date_text(c: str | Column) -> Column:
    """Strip, keep the text before the first space, drop a 'T<digit>...' time part, unify separators."""
    s = strip(null_token(c))
    s = F.substring_index(s, " ", 1)
    s = F.regexp_replace(s, r"(?s)T[0-9].*$", "")
    return F.translate(s, "/.", "--")


def _read(t: Column, pattern: str, pivot: int) -> Column:
    parsed = F.try_to_date(t, pattern)
    if "yy" in pattern and "yyyy" not in pattern:
        # The parser reads yy as 20yy; years from 20<pivot> on belong to the previous century.
        parsed = F.when(F.year(parsed) >= 2000 + pivot, F.add_months(parsed, -1200)).otherwise(parsed)
    return F.when(t.rlike(PATTERN_SHAPES[pattern]), parsed)


def normalize_date(c: str | Column, swap_year_first: bool = False,
                   pivot: int = TWO_DIGIT_YEAR_PIVOT) -> Column:
    """The calendar date a raw invoice date text means, or null when no pattern reads it."""
    return read_date(prepare_date_text(c), swap_year_first, pivot)


def read_date(text: str | Column, swap_year_first: bool = False, pivot: int = TWO_DIGIT_YEAR_PIVOT) -> Column:
    """The calendar date a prepared date text means, or null."""
    t = col_of(text)
    patterns = SWAP_YEAR_FIRST_PATTERNS if swap_year_first else DEFAULT_PATTERNS
    return F.coalesce(*[_read(t, p, pivot) for p in patterns])


def with_date(df: DataFrame, source: str, target: str, swap_year_first: bool = False,
              pivot: int = TWO_DIGIT_YEAR_PIVOT) -> DataFrame:
    """Add (or replace) ``target``: the date the raw text in ``source`` means, or null."""
    return df.withColumn(target, normalize_date(source, swap_year_first, pivot))


def date_key(d: str | Column) -> Column:
    """The integer YYYYMMDD of a date; null stays null."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_of_year(d: str | Column) -> Column:
    """Weeks starting on Sunday, 0 before the year's first Sunday, 0 to 53 (not the ISO week)."""
    d = col_of(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """All calendar attributes of a date: day, month, year, quarter, week, weekday (1 = Sunday), weekend."""
    d = col_of(d)
    dow = F.dayofweek(d)
    return {
        "date_id": date_key(d),
        "date": d,
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "week_of_year": week_of_year(d),
        "day_of_week": dow,
        "is_weekend": dow.isin(1, 7),
    }


CALENDAR_COLUMNS = ("date_id", "date", "day", "month", "year", "quarter", "week_of_year", "day_of_week",
                    "is_weekend")


def in_utc(df: DataFrame, c: str) -> Column:
    """The UTC wall clock time of a timestamp column of ``df``, whatever the session's time zone."""
    return F.to_utc_timestamp(F.col(c), df.sparkSession.conf.get("spark.sql.session.timeZone"))
