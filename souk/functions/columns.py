"""Column expressions for cleaning raw values and shaping report numbers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(18, 6)
COORD = T.DecimalType(12, 8)
PCT = T.DecimalType(10, 2)

_STAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2})( (\d{2}):(\d{2}):(\d{2}))?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim leading and trailing spaces; empty text becomes NULL. Inner text is kept."""
    t = F.trim(col(c))
    return F.when(t != F.lit(""), t)


def digits_to_int(c: str | Column) -> Column:
    """Text that is only decimal digits after trimming, as an integer; anything else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast(T.IntegerType()))


def to_money(c: str | Column) -> Column:
    """A floating amount as DECIMAL(18,2), rounded half up to cents; NULL if it is out of range."""
    return col(c).try_cast(MONEY)


def to_coord(c: str | Column) -> Column:
    return col(c).try_cast(COORD)


def to_whole(c: str | Column) -> Column:
    """A whole number held as floating point, as an integer."""
    return col(c).try_cast(T.IntegerType())


def parse_stamp_text(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' naming a real instant; anything else NULL."""
    t = F.trim(col(c))
    ok = t.rlike(_STAMP_TEXT)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _STAMP_TEXT, i).try_cast(T.IntegerType())

    hms = [F.coalesce(part(i), F.lit(0)) for i in (5, 6, 7)]
    # make_timestamp rolls second 60 into the next minute; such text names no real instant
    return F.when(ok & (hms[2] < 60), F.try_make_timestamp_ntz(part(1), part(2), part(3), *hms))


def flag(cond: Column) -> Column:
    """A predicate as INT 0/1 where NULL counts as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def tri_flag(cond: Column, known: Column) -> Column:
    """A predicate as INT 0/1, NULL when its operands are unknown."""
    return F.when(known, F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def has(c: str | Column) -> Column:
    return flag(col(c).isNotNull())


def day_diff(start: str | Column, end: str | Column) -> Column:
    """Calendar-date difference end - start in days (23:59 to the next 00:01 is 1)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def money_sum(c: str | Column) -> Column:
    """Sum with NULL taken as 0, as DECIMAL(18,2); 0 on empty input."""
    return F.coalesce(F.sum(F.coalesce(col(c), F.lit(0).cast(MONEY))), F.lit(0)).cast(MONEY)


def money_sum_nullable(c: str | Column) -> Column:
    """Sum with NULL taken as 0, as DECIMAL(18,2); NULL when there are no rows."""
    return F.sum(F.coalesce(col(c), F.lit(0).cast(MONEY))).cast(MONEY)


def avg_2(c: str | Column) -> Column:
    """Mean of non-null values rounded half up to 6 decimals, then to 2."""
    return F.avg(col(c).cast(MONEY)).cast(RATIO).cast(MONEY)


def avg_6(c: str | Column) -> Column:
    """Mean of non-null values rounded half up to 6 decimals."""
    return F.avg(col(c).cast(MONEY)).cast(RATIO)


def mean_of(total: Column, n: Column, kind: T.DecimalType) -> Column:
    """total / n rounded half up once, from the exact decimal ``total``; NULL when n is 0.

    Spark rounds a quotient of decimals to some more places first, which lifts
    values just below a half. Here the quotient is taken in whole units of the
    last place, without any fraction.
    """
    unit = 10 ** kind.scale
    whole = T.DecimalType(38, 0)
    divisor = (n * 2).cast(whole)
    doubled = (F.abs(total) * F.lit(2 * unit)).cast(whole) + n
    units = ((doubled - doubled % divisor) / divisor).cast(T.DecimalType(28, 0))
    size = units * F.lit(Decimal(1).scaleb(-kind.scale))
    return F.when(n > 0, F.when(total < 0, -size).otherwise(size)).cast(kind)


def mean(c: str | Column, kind: T.DecimalType = MONEY) -> Column:
    """Mean of the non-null values of a decimal column, rounded half up once."""
    return mean_of(F.sum(col(c)), F.count(col(c)), kind)


def pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as DECIMAL(10,2) rounded half up; NULL when whole is 0 or NULL."""
    w = col(whole).cast(T.DecimalType(20, 2))
    return F.when(w != 0, col(part).cast(T.DecimalType(20, 2)) * 100 / w).cast(PCT)


def count_if(cond: Column) -> Column:
    """Rows where cond holds, as BIGINT; 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))
