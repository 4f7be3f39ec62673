"""Survey kernels: answer scopes, targets, answer cells and weighted distributions.

A *scope* is a set of projects P asked about together. Its relevant answers
are the non-boost answers of P and of P's parent profiles plus the boost
answers of P. A target names properties and, for each, the options that
qualify; a respondent qualifies when, for every named property, some
relevant answer carries a listed option (AND across properties, OR within
one). Items are answer cells: single options or nets of several options;
nets may overlap, one row per cell.

Many scopes, targets and cells are handled by one job: each becomes a key
column, never a separate scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPTION_COLUMNS = ["property_option_id", "property_sys_name", "option_sys_name", "option_order"]


@dataclass(frozen=True)
class Clause:
    """Options of one property: listed names, or a closed range of option codes."""

    prop: str
    options: tuple[str, ...] = ()
    lo: str | None = None
    hi: str | None = None

    def test(self) -> Column:
        cond = F.col("property_sys_name") == self.prop
        opt = F.col("option_sys_name")
        if self.lo is not None or self.hi is not None:
            rng = F.lit(True)
            if self.lo is not None:
                rng = rng & (opt >= self.lo)
            if self.hi is not None:
                rng = rng & (opt <= self.hi)
            return cond & rng
        return cond & opt.isin(list(self.options))


@dataclass(frozen=True)
class Target:
    """A named target: clauses AND-ed together; no clause means everyone with relevant answers."""

    name: str
    clauses: tuple[Clause, ...] = field(default_factory=tuple)


def female_25_54() -> Target:
    """F25-54: SEX FEMALE and an AGE code from A25 to A50."""
    return Target("F25-54", (Clause("SEX", ("FEMALE",)), Clause("AGE", lo="A25", hi="A50")))


def everyone(name: str = "All") -> Target:
    return Target(name)


@dataclass(frozen=True)
class Item:
    """An answer cell: ``label`` covers the listed options of one property (a net when several)."""

    label: str
    prop: str
    options: tuple[str, ...]


def option_items(options: DataFrame, prop: str) -> DataFrame:
    """(property_option_id, cell) for every option of a property, the cell being the option name."""
    return options.where(F.col("property_sys_name") == prop).select(
        "property_option_id", F.col("option_sys_name").alias("cell")
    )


def item_cells(options: DataFrame, items: Sequence[Item]) -> DataFrame:
    """(property_option_id, cell) for explicit items; an option may belong to several cells."""
    rows = None
    for it in items:
        part = options.where(
            (F.col("property_sys_name") == it.prop) & F.col("option_sys_name").isin(list(it.options))
        ).select("property_option_id", F.lit(it.label).alias("cell"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def scope_sources(projects: DataFrame, scopes: DataFrame) -> DataFrame:
    """(scope, project_id, boost_ok): where the relevant answers of each scope come from.

    ``scopes`` is ``(scope, project_id)`` listing the projects of each P.
    Each project contributes all its answers; its parent profile contributes
    non-boost answers only.
    """
    own = scopes.select("scope", "project_id", F.lit(True).alias("boost_ok"))
    parents = (
        scopes.join(projects.select("project_id", "parent_profile_id"), on="project_id")
        .where(F.col("parent_profile_id").isNotNull())
        .select("scope", F.col("parent_profile_id").alias("project_id"), F.lit(False).alias("boost_ok"))
    )
    return own.unionByName(parents).groupBy("scope", "project_id").agg(F.max("boost_ok").alias("boost_ok"))


def relevant_answers(answers: DataFrame, projects: DataFrame, options: DataFrame, scopes: DataFrame) -> DataFrame:
    """Relevant answers of each scope with their option names.

    The source map has one row per project of a scope (and its profile), so
    it is broadcast; the answers are never shuffled to find their scope.
    """
    src = scope_sources(projects, scopes)
    tagged = answers.join(F.broadcast(src), on="project_id", how="inner").where(
        ~F.col("boost") | F.col("boost_ok")
    )
    return tagged.join(options.select(*OPTION_COLUMNS), on="property_option_id", how="inner").drop("boost_ok")


def memberships(relevant: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """(scope, resp_id, target) for every target a respondent meets in a scope."""
    flags = []
    for ti, t in enumerate(targets):
        for ci, c in enumerate(t.clauses):
            flags.append(F.max(F.when(c.test(), F.lit(1)).otherwise(F.lit(0))).alias(f"_t{ti}_{ci}"))
    if not flags:
        flags = [F.count(F.lit(1)).alias("_any")]
    per = relevant.groupBy("scope", "resp_id").agg(*flags)
    labels = []
    for ti, t in enumerate(targets):
        cond = F.lit(True)
        for ci, _ in enumerate(t.clauses):
            cond = cond & (F.col(f"_t{ti}_{ci}") == 1)
        labels.append(F.when(cond, F.lit(t.name)))
    return per.select(
        "scope", "resp_id", F.explode(F.filter(F.array(*labels), lambda x: x.isNotNull())).alias("target")
    )


def unique_weights(weights: DataFrame) -> DataFrame:
    """One weight per project and respondent; repeated rows count once."""
    return weights.select("project_id", "resp_id", "weight").dropDuplicates(["project_id", "resp_id"])


def scope_sizes(scopes: DataFrame) -> DataFrame:
    return scopes.groupBy("scope").agg(F.count_distinct("project_id").alias("n_projects"))


def distribution(
    relevant: DataFrame,
    members: DataFrame,
    cells: DataFrame,
    weights: DataFrame,
    scopes: DataFrame,
    by: Sequence[str] = (),
    require: Sequence[str] = (),
) -> DataFrame:
    """Universe and sample per scope, target, ``by`` and cell.

    A respondent counts once per answer-project, ``by`` value and cell, with
    the weight row of the answer's own project (a parent-profile answer uses
    the profile's weight); pairs without a weight row drop. The universe is
    divided by the number of projects in the scope.
    """
    keys = ["scope", "target", *by, "cell"]
    rel = relevant
    for col in require:
        rel = rel.where(F.col(col).isNotNull())
    cel = rel.join(F.broadcast(cells), on="property_option_id", how="inner")
    pairs = cel.join(members, on=["scope", "resp_id"], how="inner").select(
        "scope", "target", "project_id", "resp_id", *by, "cell"
    ).distinct()
    weighted = pairs.join(unique_weights(weights), on=["project_id", "resp_id"], how="inner")
    agg = weighted.groupBy(*keys).agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("sample"))
    return agg.join(F.broadcast(scope_sizes(scopes)), on="scope").select(
        *keys, (F.col("w") / F.col("n_projects")).alias("universe"), F.col("sample").cast("long").alias("sample")
    )


def base(members: DataFrame, weights: DataFrame, scopes: DataFrame) -> DataFrame:
    """Sample and universe of each scope and target: qualified respondents with a weight row in a project of the scope."""
    pairs = members.join(scopes, on="scope").join(unique_weights(weights), on=["project_id", "resp_id"], how="inner")
    agg = pairs.groupBy("scope", "target").agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("sample"))
    return agg.join(F.broadcast(scope_sizes(scopes)), on="scope").select(
        "scope", "target", F.col("sample").cast("long").alias("sample"), (F.col("w") / F.col("n_projects")).alias("universe")
    )
