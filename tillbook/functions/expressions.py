"""Column expressions with exact business semantics.

Each helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
PRICE = "decimal(10,2)"
SUM_MONEY = "decimal(38,2)"

# A signed decimal with at most two decimals, as money is written in requests.
DECIMAL_2_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half up to hundredths, as decimal(5,2).

    Integer arithmetic keeps it exact: hundredths = (20000 p + w) div (2 w).
    """
    p, w = col(part).cast("bigint"), col(whole).cast("bigint")
    hundredths = F.call_function("div", F.lit(20000) * p + w, F.lit(2) * w)
    return F.when(w != 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def completed_years(birth: str | Column, as_of: str | Column) -> Column:
    """Whole years from ``birth`` to ``as_of``, truncated toward zero.

    A 29 February birthday is reached on 1 March in common years; a birth a
    year or more after ``as_of`` gives a negative age, a nearer one 0.
    """
    return F.timestamp_diff("YEAR", col(birth).cast("timestamp_ntz"),
                            col(as_of).cast("timestamp_ntz")).cast("int")


def size_text(size_bytes: str | Column) -> Column:
    """Byte count as text in B, kB, MB or GB (powers of 1024, rounded)."""
    b = col(size_bytes).cast("double")
    return (F.when(b < 10240, F.concat(col(size_bytes).cast("string"), F.lit(" bytes")))
            .when(b < 10240 * 1024, F.concat(F.round(b / 1024).cast("bigint").cast("string"), F.lit(" kB")))
            .when(b < 10240.0 * 1024 * 1024,
                  F.concat(F.round(b / 1024 / 1024).cast("bigint").cast("string"), F.lit(" MB")))
            .otherwise(F.concat(F.round(b / 1024 / 1024 / 1024).cast("bigint").cast("string"), F.lit(" GB"))))


def decimal_2(text: str | Column, dtype: str = MONEY) -> Column:
    """Parse decimal text with at most two decimals; null when it is not one."""
    t = col(text)
    return F.when(t.rlike(DECIMAL_2_PATTERN), t.try_cast(dtype))


def whole_positive_int(text: str | Column) -> Column:
    """A JSON quantity as bigint when it is a whole number > 0, else null.

    Numbers and numeric text ("2") both count; 2.0 counts as 2.  Anything
    above the largest bigint counts as that.
    """
    whole = F.regexp_extract(F.trim(col(text)), r"^\+?0*([1-9][0-9]*)(?:\.0*)?$", 1)
    return F.when(whole != "", F.coalesce(whole.try_cast("bigint"), F.lit((1 << 63) - 1)))


def blank(text: str | Column) -> Column:
    """True when the text is null or only white space."""
    t = col(text)
    return t.isNull() | t.rlike(r"(?U)^\s*$")


def month_start(ts: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col(ts).cast("date"), "month")


def uniform(row: str | Column, seed: int, tag: str) -> Column:
    """A uniform double in [0, 1) from a hash of (seed, tag, row number).

    Unlike ``rand(seed)`` it depends only on the row's own number, so the
    same seed gives the same value whatever the partitioning; ``tag``
    makes the draws of different columns independent.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(tag), col(row).cast("bigint"))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def random_int(row: str | Column, seed: int, tag: str, lo, hi) -> Column:
    """A uniform integer in [lo, hi], both ends included."""
    span = (F.lit(hi) - F.lit(lo) + 1) if isinstance(hi, Column) else F.lit(hi - lo + 1)
    return (F.lit(lo) + F.floor(uniform(row, seed, tag) * span)).cast("bigint")


def iso_date(text: str | Column) -> Column:
    """The date written as YYYY-MM-DD; null for anything else, such as a year alone."""
    t = col(text)
    return F.when(t.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$"), t.try_cast("date"))


def iso_timestamp(text: str | Column) -> Column:
    """The local time written as YYYY-MM-DD, then T or a space, and hours and minutes at least; else null."""
    t = col(text)
    return F.when(t.rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), t.try_cast("timestamp_ntz"))
