"""Column expressions shared by the loaders, folds and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Dates cut to a day: 'YYYY-MM-DD', optionally followed by a space or 'T' and a time of
# day with optional seconds, fraction and a trailing 'Z'.
DAY_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?)?$"

# Timestamps read as UTC wall-clock time: ISO day and time, optional fraction and 'Z'.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?$"


# A decimal number written as text.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnLike) -> Column:
    """A DOUBLE with NaN turned into null; other values unchanged."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def plain_number(text: str | Column) -> Column:
    """A decimal number written as text, as DOUBLE; null for anything else, such as 'NaN' or '12d'."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def fiscal_quarter(period: ColumnLike) -> Column:
    """The single digit right after a leading capital 'Q' ('Q3' -> 3, 'Q10' -> 1), else null."""
    return F.regexp_extract(col(period), r"^Q([0-9])", 1).try_cast("int")


def normalized_name(name: str) -> str:
    """Column name for a raw payload key: lower case, spaces and hyphens as underscores."""
    return name.lower().replace(" ", "_").replace("-", "_")


def normalized_name_col(c: ColumnLike) -> Column:
    """Column version of :func:`normalized_name`."""
    return F.regexp_replace(F.lower(col(c)), "[ -]", "_")


def parse_day(c: ColumnLike) -> Column:
    """A raw date or timestamp text cut to its calendar day, taken as written.

    Accepts 'YYYY-MM-DD' optionally followed by a time of day; a day that does not exist
    or any other form gives null.
    """
    c = col(c)
    return F.when(
        c.rlike(DAY_TEXT_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    )


def parse_leading_day(c: ColumnLike) -> Column:
    """The first ten characters of a text as a day when they form a valid 'YYYY-MM-DD'."""
    c = col(c)
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def parse_utc_timestamp(c: ColumnLike) -> Column:
    """An ISO timestamp text (optional fraction and 'Z') as a TIMESTAMP_NTZ in UTC."""
    c = col(c)
    return F.when(
        c.rlike(TIMESTAMP_TEXT_PATTERN),
        F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"),
    )


def request_key(feed: ColumnLike, symbol: ColumnLike, year: ColumnLike | None = None,
                quarter: ColumnLike | None = None, period: ColumnLike | None = None) -> Column:
    """Identity of a request: feed, symbol, 'Y'+year, 'Q'+quarter and period joined by '_'.

    Null parts are skipped: ``income_statement_ABCD_Y2024_quarter`` or ``dcf_ABCD``.
    """
    parts = [col(feed), col(symbol)]
    if year is not None:
        parts.append(F.concat(F.lit("Y"), col(year).cast("string")))
    if quarter is not None:
        parts.append(F.concat(F.lit("Q"), col(quarter).cast("string")))
    if period is not None:
        parts.append(col(period))
    return F.concat_ws("_", *parts)


def bullish(target: ColumnLike, posted: ColumnLike) -> Column:
    """1 when the target is at least the posted price (a tie is bullish), else 0.

    A missing or NaN value on either side gives 0.
    """
    return F.when(nan_to_null(target) >= nan_to_null(posted), F.lit(1)).otherwise(F.lit(0))


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """numerator / denominator, null when either is null or NaN or the divisor is zero."""
    n, d = nan_to_null(numerator), nan_to_null(denominator)
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), n / d)


def fixed_text(value: ColumnLike, decimals: int) -> Column:
    """A number with a fixed count of decimals, rounded half away from zero on its decimal value.

    No thousands separator.  Null stays null, so callers choose the placeholder.
    """
    exact = nan_to_null(value).try_cast("decimal(38,12)")
    return F.round(exact, decimals).cast(f"decimal(38,{decimals})").cast("string")


def text_or_na(c: ColumnLike) -> Column:
    """The text itself, or 'N/A' when it is null or empty."""
    c = col(c)
    return F.when(c.isNull() | (c == ""), F.lit("N/A")).otherwise(c)


def day_text_or_na(c: ColumnLike) -> Column:
    """A date or timestamp as 'YYYY-MM-DD', or 'N/A' when null."""
    return F.coalesce(F.date_format(col(c), "yyyy-MM-dd"), F.lit("N/A"))


def year_end(year_text: ColumnLike) -> Column:
    """31 December of a year given as text or number; null when it is not a whole number."""
    y = col(year_text).cast("string").try_cast("int")
    return F.when(y.isNotNull(), F.make_date(y, F.lit(12), F.lit(31)))
