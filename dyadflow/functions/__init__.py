"""Scalar column functions shared by the operators (all JVM-side expressions)."""

from dyadflow.functions.columns import (
    decimal_text,
    lenient_double,
    near_zero,
    pair_key,
    rint_round,
    strict_day,
    threat_tier,
    utc_day,
)

__all__ = ["decimal_text", "lenient_double", "near_zero", "pair_key", "rint_round",
           "strict_day", "threat_tier", "utc_day"]
