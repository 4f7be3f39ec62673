"""Collection rules: assign raw URLs and app codes to media products.

A rule maps a host (optionally with a path pattern) or an app code to a
media product for a range of dates. A hit takes the product of the rule that
held on its date and matched it; when several match, the lowest priority
number wins, then the lowest rule id. The join is an equi-join on the host
or app code, so each hit meets only the rules of its own host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host (lower case, without port and leading 'www.') and path of a URL column."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)", 1))
    path = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.regexp_replace(host, r"^www\.", ""), path


def _site(host: Column, app_code: Column) -> Column:
    """What a hit and its rules are joined on; null for a hit that names neither."""
    return F.when(app_code.isNotNull(), F.concat(F.lit("app "), app_code)).when(host != "", F.concat(F.lit("host "), host))


def valid_on(date: Column) -> Column:
    """Whether a rule holds on a date; both ends count, and a null end is open."""
    return (date >= F.col("date_from")) & (F.col("date_to").isNull() | (date <= F.col("date_to")))


def classify_hits(hits: DataFrame, rules: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per hit_id: date, ``keep`` columns, and media_id and rule_id of the winning rule (null without one).

    ``hits``: ``hit_id, date, url, app_code``; repeated rows of a hit count
    once. ``rules``: ``rule_id, media_id, host, path_pattern, app_code,
    date_from, date_to, priority``; a null path_pattern matches every path.
    """
    host, path = split_url("url")
    kept = ["date", *keep]
    sites = hits.select("hit_id", *kept, _site(host, F.col("app_code")).alias("site"), path.alias("path"))
    known = rules.select(
        _site(F.col("host"), F.col("app_code")).alias("rule_site"),
        "rule_id", "media_id", "path_pattern", "date_from", "date_to", "priority",
    )
    fits = (
        (F.col("site") == F.col("rule_site"))
        & valid_on(F.col("date"))
        & (F.col("path_pattern").isNull() | F.regexp_like(F.col("path"), F.col("path_pattern")))
    )
    matched = F.col("rule_id").isNotNull()
    return (
        sites.join(known, on=fits, how="left")
        .groupBy("hit_id")
        .agg(
            *[F.first(c).alias(c) for c in kept],
            F.min_by(
                F.when(matched, F.struct("media_id", "rule_id")), F.when(matched, F.struct("priority", "rule_id"))
            ).alias("best"),
        )
        .select("hit_id", *kept, "best.media_id", "best.rule_id")
    )
