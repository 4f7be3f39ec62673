"""Daily panel: weights, demography, targets, universes and base days.

A target is a named boolean predicate over panel columns. Several targets,
which may overlap, become rows through one ``explode`` of the labels a panel
row matches, so adding a target adds rows to one job instead of a scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiora.functions.calendar import date_range, middle_date

PANEL_COLUMNS = ["resp_id", "date", "weight", "household_id", "household_weight", "sex", "age", "income", "city"]

ALL = "All"
# Women 25 to 54.
W25_54 = "W25-54"


def all_people() -> Column:
    return F.lit(True)


def women_25_54() -> Column:
    return (F.col("sex") == 2) & F.col("age").between(25, 54)


def standard_targets() -> dict[str, Column]:
    """The base and the usual sales target."""
    return {ALL: all_people(), W25_54: women_25_54()}


def panel_rows(panel: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """One row per person and research date; repeated rows count once."""
    rows = panel
    if first is not None and last is not None:
        rows = rows.where(F.col("date").between(F.lit(first), F.lit(last)))
    return rows.select(*PANEL_COLUMNS).dropDuplicates(["resp_id", "date"])


def days_of_people(panel_days: DataFrame) -> DataFrame:
    """One row per person with their panel rows by date (``days``).

    Joined by person alone, it leaves a person's viewing where it is; the row
    of any date is then ``element_at(days, date)``, null on dates without one.
    """
    row = F.struct(*[c for c in panel_days.columns if c not in ("resp_id", "date")])
    dated = panel_days.where(F.col("date").isNotNull())
    return dated.groupBy("resp_id").agg(F.map_from_entries(F.collect_list(F.struct("date", row))).alias("days"))


def on_panel_days(viewing: DataFrame, panel_days: DataFrame, date: str = "date") -> DataFrame:
    """Viewing on dates with a panel row of the person, with the columns of that row; viewing stays where it is."""
    seen = viewing.join(days_of_people(panel_days), on="resp_id").withColumn("_row", F.element_at("days", F.col(date)))
    return seen.where(F.col("_row").isNotNull()).select(*viewing.columns, "_row.*")


def with_targets(df: DataFrame, targets: Mapping[str, Column], column: str = "target") -> DataFrame:
    """One row per input row and matching target label; rows matching none drop."""
    labels = F.array(*[F.when(pred, F.lit(name)) for name, pred in targets.items()])
    return df.withColumn(column, F.explode(F.filter(labels, lambda x: x.isNotNull())))


def daily_universe(panel_days: DataFrame, targets: Mapping[str, Column], by: list[str] | None = None) -> DataFrame:
    """Per target (and ``by``) and date: summed weight ``u`` and distinct people ``n``."""
    keys = ["target", "date", *(by or [])]
    return with_targets(panel_days, targets).groupBy(*keys).agg(
        F.sum("weight").alias("u"), F.count(F.lit(1)).alias("n")
    )


def period_universe(panel_days: DataFrame, targets: Mapping[str, Column], by: list[str] | None = None) -> DataFrame:
    """Per target: the universe summed over dates (``u_sum``) and the number of dates with panel rows."""
    keys = ["target", *(by or [])]
    return daily_universe(panel_days, targets, by).groupBy(*keys).agg(
        F.sum("u").alias("u_sum"), F.sum("n").alias("n_sum")
    )


def base_day_rows(panel_days: DataFrame, base_date: dt.date) -> DataFrame:
    """The panel rows of the base day: who counts for cumulative reach, and with which weight."""
    return panel_days.where(F.col("date") == F.lit(base_date))


def period_middle(first: dt.date, last: dt.date) -> dt.date:
    return middle_date(date_range(first, last))


def week_slices(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Monday-to-Sunday weeks of the period, clipped to it."""
    out = []
    day = first
    while day <= last:
        monday = day - dt.timedelta(days=day.weekday())
        sunday = monday + dt.timedelta(days=6)
        out.append((max(monday, first), min(sunday, last)))
        day = sunday + dt.timedelta(days=1)
    return out


def filter_dates(df: DataFrame, ranges: list[tuple[dt.date, dt.date]], column: str = "date") -> DataFrame:
    """Rows whose date falls in any of the inclusive ranges (an OR of ``between``, pushed to the scan)."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | F.col(column).between(F.lit(lo), F.lit(hi))
    return df.where(cond)


def filter_calendar(df: DataFrame, weekdays: list[int] | None = None, day_types: DataFrame | None = None,
                    kinds: list[str] | None = None, column: str = "date") -> DataFrame:
    """Rows on chosen weekdays (1 Monday to 7 Sunday) and, with a ``(date, day_type)`` calendar, chosen day types."""
    out = df
    if weekdays:
        out = out.where((F.weekday(F.col(column)) + 1).isin(list(weekdays)))
    if day_types is not None and kinds:
        days = day_types.where(F.col("day_type").isin(list(kinds))).select(F.col("date").alias(column))
        out = out.join(F.broadcast(days), on=column, how="left_semi")
    return out
