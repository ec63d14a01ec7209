"""The advice rule: a volume-scaled mean price, its change, and buy/sell/hold.

statistic      S = volume * (high + low + open + close) / 4
delta          (S - previous S) / (100 * volume); with zero volume it is
               Infinity, -Infinity or NaN as S - previous is >, < or = 0
position       hold for NaN; sell when delta > threshold; buy when
               delta < -threshold; otherwise hold (equality holds)

Despite its historic name the delta is not a percentage; the threshold is
compared with it as is. A rise in the statistic means "sell".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.01
POSITIONS = ("buy", "sell", "hold")


def statistic(volume: Column, high: Column, low: Column, open_: Column, close: Column) -> Column:
    """The aggregated statistic, evaluated in the original operand order."""
    return volume * (high + low + open_ + close) / F.lit(4.0)


def delta_percentage(current: Column, previous: Column, volume: Column) -> Column:
    """Change of the statistic per unit of volume, divided by 100."""
    diff = current - previous
    at_zero = (
        F.when(diff > 0, F.lit(float("inf")))
        .when(diff < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
    return F.when(volume == 0, at_zero).otherwise(diff / (F.lit(100.0) * volume))


def position(delta: Column, threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Classify a delta as sell, buy or hold against a threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (
        F.when(F.isnan(delta), F.lit("hold"))
        .when(delta > t, F.lit("sell"))
        .when(delta < -t, F.lit("buy"))
        .otherwise(F.lit("hold"))
    )
