"""Exact money arithmetic.

Amounts are stored as integer minor units. Sums are taken on the long
values (cheap, codegen-friendly) and converted to ``decimal(18,2)`` major
units once at the end, so no floating point is ever involved and
sum(x / 100) equals sum(x) / 100 exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from subsight.params import FX_RATES

MONEY = DecimalType(18, 2)
CENT = Decimal("0.01")


def to_major(minor: Column) -> Column:
    """Minor units (long) to major units as an exact decimal(18,2)."""
    return (minor.cast(DecimalType(20, 0)) * F.lit(CENT)).cast(MONEY)


def fx_rate(region: Column, rates: dict[str, Decimal] | None = None) -> Column:
    """Rate into the report currency by region; NULL for any other region."""
    rates = rates or FX_RATES
    expr = None
    for code, rate in rates.items():
        value = F.lit(rate).cast(DecimalType(6, 4))
        expr = F.when(region == F.lit(code), value) if expr is None else expr.when(region == F.lit(code), value)
    return expr


def to_report_currency(minor: Column, region: Column,
                       rates: dict[str, Decimal] | None = None) -> Column:
    """Minor units of the region's currency to exact report-currency units."""
    return minor.cast(DecimalType(20, 0)) * F.lit(CENT) * fx_rate(region, rates)


def round_money(x: Column) -> Column:
    """Round half away from zero to cents, typed decimal(18,2)."""
    return F.round(x, 2).cast(MONEY)
