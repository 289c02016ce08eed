"""Column expressions used throughout the library.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dyadflow import settings

# A decimal number as the feed writes it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EIGHT_DIGITS = r"^[0-9]{8}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: str | Column, default: float = 0.0) -> Column:
    """Parse raw feed text as a double; anything that is not a decimal number
    (null, empty, ``NaN``, ``n/a``, junk) becomes ``default``."""
    c = _col(c)
    return F.coalesce(F.when(c.rlike(_DECIMAL), c.try_cast("double")), F.lit(float(default)))


def strict_day(c: str | Column, fmt: str = "yyyyMMdd") -> Column:
    """Parse an 8-digit ``yyyyMMdd`` day strictly; invalid days (``20240230``),
    other layouts (``2024-03-05``) and short values give NULL."""
    c = _col(c)
    return F.when(c.rlike(_EIGHT_DIGITS), F.try_to_date(c, fmt))


def pair_key(a: str | Column, b: str | Column, sep: str = "-") -> Column:
    """Direction-free pair key: the two codes sorted and joined (RUS-UKR for
    both RUS,UKR and UKR,RUS).  Both codes must be non-null."""
    a, b = _col(a), _col(b)
    return F.concat_ws(sep, F.least(a, b), F.greatest(a, b))


def near_zero(c: str | Column, tol: float = settings.ZERO_TOLERANCE) -> Column:
    """Report values within ``tol`` of zero as 0.0 (also turns -0.0 into 0.0)."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(tol), F.lit(0.0)).otherwise(c + F.lit(0.0))


def rint_round(c: str | Column, decimals: int) -> Column:
    """Round half to even on the scaled value: rint(x * 10^d) / 10^d."""
    scale = float(10 ** decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def decimal_text(c: str | Column, decimals: int = 1) -> Column:
    """Text of an already rounded value with exactly ``decimals`` decimals
    (12.2 -> '12.2', 7.0 -> '7.0')."""
    return F.format_string(f"%.{decimals}f", _col(c))


def threat_tier(c: str | Column, edges: Sequence[float] = settings.TIER_EDGES) -> Column:
    """Operational threat tier of a probability: 1 below the first edge, 2
    below the second, 3 up to and including the third, 4 above it."""
    c = _col(c)
    low, mid, high = edges
    return (F.when(c < F.lit(low), F.lit(1))
            .when(c < F.lit(mid), F.lit(2))
            .when(c <= F.lit(high), F.lit(3))
            .when(c.isNotNull(), F.lit(4))).cast("int")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
