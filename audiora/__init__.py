"""audiora: weighted-panel audience analytics on Spark.

Estimates for a population made from a weighted sample of people: TV ratings,
reach, share and frequency; web and online-ad audiences; survey crosstabs and
trends; share of search. Every job is a lazy DataFrame plan built from the
DataFrame API, so Catalyst prunes columns, pushes filters into the Parquet
scans and picks join strategies.

Layout:

- ``functions``: scalar column helpers (research-day clock, calendar, maths).
- ``sources``: table readers, delivery selection, partitioned stores, report sinks.
- ``operators``: reusable kernels (counted viewing, interval unions, weighted
  reach, band membership, survey answer scopes and targets).
- ``plans``: the report jobs, one function per report, taking ``(spark, root)``.
- ``streaming``: the continuously updated ad-tag hit counts.
"""

__version__ = "0.1.0"
