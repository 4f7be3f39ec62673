"""Ratio and significance helpers as column expressions."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den, null when den is 0."""
    return F.lit(100.0) * ratio(num, den)


def thousands(value: Column) -> Column:
    return value.cast("double") / F.lit(1000.0)


@pandas_udf(DoubleType())
def _erf(x: pd.Series) -> pd.Series:
    return x.map(lambda v: math.erf(v) if v is not None and v == v else None).astype("float64")


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function, exact to double precision.

    Spark has no ``erf``; this small Arrow-batched helper applies the C
    library's ``erf`` to one column of an already aggregated table.
    """
    return F.lit(0.5) * (F.lit(1.0) + _erf(z / F.lit(math.sqrt(2.0))))


# Halvings of the range in which the shape is searched; more don't change a double.
NBD_STEPS = 64


def nbd_shape(mu: Column, p0: Column) -> Column:
    """NBD parameter ``a`` with which a mean of ``mu`` contacts leaves the share ``p0`` unreached.

    Solves p0 = (1 + a) ** (-mu / a) by bisection on log(a) in a fixed number
    of steps. Null where no NBD fits: p0 is 0 or 1, or not above the Poisson
    share exp(-mu).
    """
    target = F.ln(p0)

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        # The left side rises with a, from -mu towards 0.
        below = -(mu / F.exp(middle)) * F.log1p(F.exp(middle)) < target
        return F.struct(F.when(below, middle).otherwise(span["low"]).alias("low"), F.when(below, span["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(-30.0).alias("low"), F.lit(30.0).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(NBD_STEPS)), start, halve, lambda span: F.exp((span["low"] + span["high"]) / 2))
    return F.when((p0 > 0) & (p0 < 1) & (mu > 0) & (p0 > F.exp(-mu)), found)


def nbd_reach_share(mu: Column, p0: Column, mu_target: Column) -> Column:
    """Reach share of an NBD with the shape fitted to (mu, p0) and the mean ``mu_target``.

    Falls back to the Poisson form 1 - exp(-mu_target) when no NBD fits, and
    keeps the observed reach when nobody or everybody is reached.
    """
    a = nbd_shape(mu, p0)
    k = F.try_divide(mu, a)
    scaled = F.try_divide(a * mu_target, mu)
    nbd = F.lit(1.0) - F.pow(F.lit(1.0) + scaled, -k)
    poisson = F.lit(1.0) - F.exp(-mu_target)
    observed = F.lit(1.0) - p0
    return (
        F.when((p0 <= 0) | (p0 >= 1) | mu.isNull() | (mu <= 0), observed)
        .when(a.isNull(), poisson)
        .otherwise(nbd)
    )
