"""Survey reports: bases, distributions, crosstabs, banners, trends and significance.

Jobs take ``(spark, root)`` where ``root`` holds ``survey_answers``,
``survey_weights``, ``survey_projects`` and ``survey_options``. The default
project set is the wave-5 project of category 501; the default target is
F25-54 (SEX FEMALE, AGE A25 to A50).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiora.functions.stats import normal_cdf, pct
from audiora.operators import survey as sv
from audiora.operators.frames import attach, materialize
from audiora.sources.sinks import saved_report
from audiora.sources.tables import Tables

WAVE = 5
CATEGORY = 501
MASK_BELOW = 5


class SurveyStudy:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.t = Tables(spark, root)

    @property
    def options(self) -> DataFrame:
        return self.t.survey_options

    def scopes_of(self, wave: int | None = None, category: int | None = None, per_project: bool = False,
                  waves: Sequence[int] | None = None) -> DataFrame:
        """(scope, project_id): one scope per project, per wave, or one for all matching projects."""
        p = self.t.survey_projects.where(F.col("wave_type_id") == 1)
        if wave is not None:
            p = p.where(F.col("wave_id") == wave)
        if waves is not None:
            p = p.where(F.col("wave_id").isin(list(waves)))
        if category is not None:
            p = p.where(F.col("category_id") == category)
        if per_project:
            scope = F.col("project_id").cast("string")
        elif waves is not None:
            scope = F.col("wave_id").cast("string")
        else:
            # One scope for the whole set; written as an expression of the data so joins on it stay equi-joins.
            scope = F.when(F.col("project_id").isNotNull(), F.lit("P"))
        return p.select(scope.alias("scope"), "project_id", "wave_id")

    def relevant(self, scopes: DataFrame) -> DataFrame:
        return sv.relevant_answers(self.t.survey_answers, self.t.survey_projects, self.options, scopes.select("scope", "project_id"))

    def run(self, scopes: DataFrame, targets: Sequence[sv.Target], cells: DataFrame, by: Sequence[str] = (),
            require: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
        rel = self.relevant(scopes)
        members = sv.memberships(rel, targets)
        dist = sv.distribution(rel, members, cells, self.t.survey_weights, scopes.select("scope", "project_id"), by, require)
        return dist, members


def _project_scope(study: SurveyStudy) -> DataFrame:
    return study.scopes_of(WAVE, CATEGORY)


def survey_base(spark: SparkSession, root: str) -> DataFrame:
    """Sample and universe of F25-54 in each project of wave 5."""
    study = SurveyStudy(spark, root)
    scopes = study.scopes_of(WAVE, per_project=True)
    rel = study.relevant(scopes)
    members = sv.memberships(rel, [sv.female_25_54()])
    b = sv.base(members, study.t.survey_weights, scopes.select("scope", "project_id"))
    return scopes.select("scope", "project_id").join(b, on="scope", how="left").select(
        "project_id", F.coalesce("sample", F.lit(0)).cast("long").alias("sample"), F.coalesce("universe", F.lit(0.0)).alias("universe")
    )


def option_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Universe and sample per LEISURE option and the 'Culture' net, for F25-54."""
    study = SurveyStudy(spark, root)
    cells = sv.option_items(study.options, "LEISURE").unionByName(
        sv.item_cells(study.options, [sv.Item("Culture", "LEISURE", ("CINEMA", "MUSEUMS"))])
    )
    dist, _ = study.run(_project_scope(study), [sv.female_25_54()], cells)
    return dist.select("cell", "universe", "sample")


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Category-use universe and sample by category over the five projects of wave 5."""
    study = SurveyStudy(spark, root)
    cells = sv.item_cells(study.options, [sv.Item(o, "CATEGORY_USE", (o,)) for o in ("HEAVY", "MEDIUM", "LIGHT")])
    dist, _ = study.run(study.scopes_of(WAVE), [sv.everyone()], cells, by=["category_id"], require=["category_id"])
    return dist.select("category_id", F.col("cell").alias("option_sys_name"), "universe", "sample")


def brand_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Brand awareness per brand (spontaneous, prompted, total), for F25-54."""
    study = SurveyStudy(spark, root)
    cells = sv.item_cells(
        study.options,
        [
            sv.Item("SPONT", "BRAND_AWARE", ("SPONT",)),
            sv.Item("PROMPT", "BRAND_AWARE", ("PROMPT",)),
            sv.Item("Total awareness", "BRAND_AWARE", ("SPONT", "PROMPT")),
        ],
    )
    dist, _ = study.run(_project_scope(study), [sv.female_25_54()], cells, by=["brand_id"], require=["brand_id"])
    return dist.select("brand_id", "cell", "universe", "sample")


def any_option_total(spark: SparkSession, root: str) -> DataFrame:
    """Respondents giving any brand-use option, per brand."""
    study = SurveyStudy(spark, root)
    cells = sv.item_cells(study.options, [sv.Item("any", "BRAND_USE", ("EVER", "LAST_3M", "MAIN"))])
    dist, _ = study.run(_project_scope(study), [sv.everyone()], cells, by=["brand_id"], require=["brand_id"])
    return dist.select("brand_id", "universe", "sample")


def response_matrix(spark: SparkSession, root: str, brand_id: int = 1101) -> DataFrame:
    """One row per weighted F25-54 respondent with a 0/1 main-brand response."""
    study = SurveyStudy(spark, root)
    scopes = _project_scope(study)
    rel = study.relevant(scopes)
    members = sv.memberships(rel, [sv.female_25_54()])
    hit = rel.where(
        (F.col("property_sys_name") == "BRAND_USE") & (F.col("option_sys_name") == "MAIN") & (F.col("brand_id") == brand_id)
    ).select("scope", "resp_id").distinct().withColumn("response", F.lit(1))
    w = sv.unique_weights(study.t.survey_weights)
    return (
        members.join(scopes.select("scope", "project_id"), on="scope")
        .join(w, on=["project_id", "resp_id"], how="inner")
        .join(hit, on=["scope", "resp_id"], how="left")
        .select("resp_id", "weight", F.coalesce("response", F.lit(0)).cast("int").alias("response"))
    )


def crosstab_frame(study: SurveyStudy, row_prop: str = "CATEGORY_USE", col_prop: str = "BRAND_USE") -> DataFrame:
    """Weighted crosstab of row-property options against column-property options.

    Every (row answer, column answer) pair of a qualified respondent adds the
    respondent's project weight. The pairs are never listed: per respondent
    the answers are counted per option first, and a cell receives
    weight x row count x column count.
    """
    scopes = _project_scope(study)
    rel = study.relevant(scopes)
    members = sv.memberships(rel, [sv.female_25_54()]).select("scope", "resp_id")
    own = rel.join(scopes.select("scope", "project_id"), on=["scope", "project_id"], how="left_semi").where(~F.col("boost"))
    distinct_answers = own.select(
        "scope", "project_id", "resp_id", "property_id", "property_option_id", "category_id", "brand_id", "answer",
        "property_sys_name", "option_sys_name",
    ).distinct().join(members, on=["scope", "resp_id"], how="left_semi")

    def counts(prop: str, name: str) -> DataFrame:
        return distinct_answers.where(F.col("property_sys_name") == prop).groupBy("project_id", "resp_id", "option_sys_name").agg(
            F.count(F.lit(1)).alias(f"n_{name}")
        ).withColumnRenamed("option_sys_name", name)

    rows = counts(row_prop, "row_option")
    cols = counts(col_prop, "column_option")
    w = sv.unique_weights(study.t.survey_weights)
    joined = rows.join(cols, on=["project_id", "resp_id"]).join(w, on=["project_id", "resp_id"], how="inner")
    return joined.groupBy("row_option", "column_option").agg(
        F.sum(F.col("weight") * F.col("n_row_option") * F.col("n_column_option")).alias("weight_sum")
    )


def survey_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Weighted crosstab of category-use options against brand-use options for F25-54."""
    return crosstab_frame(SurveyStudy(spark, root))


def crosstab_indices(spark: SparkSession, root: str) -> DataFrame:
    """Column percent, row percent and affinity of each crosstab cell, with a total row per column."""
    cells = crosstab_frame(SurveyStudy(spark, root))
    col_total = F.sum("weight_sum").over(Window.partitionBy("column_option"))
    row_total = F.sum("weight_sum").over(Window.partitionBy("row_option"))
    grand = F.sum("weight_sum").over(Window.partitionBy())
    c = cells.select("*", col_total.alias("ct"), row_total.alias("rt"), grand.alias("g"))
    col_pct = pct(F.col("weight_sum"), F.col("ct"))
    body = c.select(
        "row_option",
        "column_option",
        "weight_sum",
        col_pct.alias("col_pct"),
        pct(F.col("weight_sum"), F.col("rt")).alias("row_pct"),
        pct(col_pct, pct(F.col("rt"), F.col("g"))).alias("affinity"),
    )
    totals = cells.groupBy("column_option").agg(F.sum("weight_sum").alias("weight_sum")).select(
        F.lit("Total").alias("row_option"),
        "column_option",
        "weight_sum",
        F.lit(100.0).alias("col_pct"),
        F.lit(None).cast("double").alias("row_pct"),
        F.lit(100.0).alias("affinity"),
    )
    return body.unionByName(totals)


def target_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each REGION, INCOME and TV_FREQ answer as a percent of F25-54, and F25-54 as a percent of everyone."""
    study = SurveyStudy(spark, root)
    scopes = _project_scope(study)
    opts = study.options.where(F.col("property_sys_name").isin("REGION", "INCOME", "TV_FREQ"))
    cells = opts.select("property_option_id", F.concat_ws("\u0001", "property_sys_name", "option_sys_name").alias("cell"))
    target, allp = sv.female_25_54(), sv.everyone()
    rel = study.relevant(scopes)
    members = sv.memberships(rel, [target, allp])
    dist = sv.distribution(rel, members.where(F.col("target") == target.name), cells, study.t.survey_weights, scopes.select("scope", "project_id"))
    b = sv.base(members, study.t.survey_weights, scopes.select("scope", "project_id"))
    tu = b.where(F.col("target") == target.name).select("scope", F.col("universe").alias("tu"))
    au = b.where(F.col("target") == allp.name).select("scope", F.col("universe").alias("au"))
    parts = F.split(F.col("cell"), "\u0001")
    return dist.join(tu, on="scope", how="left").join(au, on="scope", how="left").select(
        parts.getItem(0).alias("property_sys_name"),
        parts.getItem(1).alias("option_sys_name"),
        "universe",
        "sample",
        pct(F.col("universe"), F.col("tu")).alias("pct_of_target"),
        pct(F.col("tu"), F.col("au")).alias("target_pct"),
    )


def banner_targets() -> list[sv.Target]:
    return [
        sv.everyone("All"),
        sv.female_25_54(),
        sv.Target("Men", (sv.Clause("SEX", ("MALE",)),)),
        sv.Target("Cinema", (sv.Clause("LEISURE", ("CINEMA",)),)),
    ]


def mask_small_samples(df: DataFrame, sample: str, columns: Sequence[str], limit: int = MASK_BELOW) -> DataFrame:
    """Hide estimates whose sample is null or under ``limit``; ``masked`` flags them."""
    masked = F.col(sample).isNull() | (F.col(sample) < limit)
    out = df.withColumn("masked", masked)
    for c in columns:
        out = out.withColumn(c, F.when(~F.col("masked"), F.col(c)))
    return out


def survey_banner(spark: SparkSession, root: str) -> DataFrame:
    """REGION answers across four overlapping targets from one pass over the answers."""
    study = SurveyStudy(spark, root)
    scopes = _project_scope(study)
    targets = banner_targets()
    cells = sv.option_items(study.options, "REGION")
    # One pass over the answers: the scope's relevant answers are written once and feed every target.
    rel = materialize(study.relevant(scopes))
    members = sv.memberships(rel, targets)
    sc = scopes.select("scope", "project_id")
    dist = sv.distribution(rel, members, cells, study.t.survey_weights, sc)
    b = sv.base(members, study.t.survey_weights, sc).select("scope", "target", F.col("universe").alias("tu"))
    all_cells = dist.where(F.col("target") == "All").select("scope", "cell", F.col("universe").alias("all_u"))
    all_base = b.where(F.col("target") == "All").select("scope", F.col("tu").alias("all_tu"))
    grid = all_cells.withColumn("target", F.explode(F.array(*[F.lit(t.name) for t in targets])))
    j = (
        grid.join(dist, on=["scope", "target", "cell"], how="left")
        .join(b, on=["scope", "target"], how="left")
        .join(all_base, on="scope", how="left")
    )
    col_pct = pct(F.col("universe"), F.col("tu"))
    all_col_pct = pct(F.col("all_u"), F.col("all_tu"))
    out = j.select(
        "target",
        F.col("cell").alias("option_sys_name"),
        F.coalesce("sample", F.lit(0)).cast("long").alias("sample"),
        "universe",
        col_pct.alias("col_pct"),
        pct(F.col("universe"), F.col("all_u")).alias("row_pct"),
        pct(col_pct, all_col_pct).alias("affinity"),
    )
    return mask_small_samples(out, "sample", ["universe", "col_pct", "row_pct", "affinity"])


BRAND_PROPERTIES = ("BRAND_AWARE", "BRAND_USE", "BRAND_INTENT")


def brand_health_targets() -> list[sv.Target]:
    women = sv.Clause("SEX", ("FEMALE",))
    return [
        sv.everyone("All"),
        sv.Target("F30-60", (women, sv.Clause("AGE", lo="A30", hi="A60"))),
        sv.Target("F25-50", (women, sv.Clause("AGE", lo="A25", hi="A50"))),
    ]


def brand_health_frame(study: SurveyStudy, wave: int = WAVE) -> DataFrame:
    """Every awareness, use and intent answer by brand for overlapping targets, one scope per project of the wave."""
    targets = brand_health_targets()
    scopes = study.scopes_of(wave, per_project=True).select("scope", "project_id")
    options = study.options.where(F.col("property_sys_name").isin(list(BRAND_PROPERTIES)))
    cells = options.select("property_option_id", F.struct("property_sys_name", "option_sys_name").alias("cell"))
    relevant = materialize(study.relevant(scopes))
    members = sv.memberships(relevant, targets)
    weights = study.t.survey_weights
    dist = sv.distribution(relevant, members, cells, weights, scopes, by=["brand_id"], require=["brand_id"])
    bases = sv.base(members, weights, scopes).select("scope", "target", F.col("universe").alias("target_universe"))
    everyone = F.col("target") == targets[0].name
    cell = ["scope", "brand_id", "cell"]
    known = dist.where(everyone).select(*cell, F.col("universe").alias("all_universe"))
    all_bases = bases.where(everyone).select("scope", F.col("target_universe").alias("all_target_universe"))
    col_pct = pct(F.col("universe"), F.col("target_universe"))
    rows = (
        known.withColumn("target", F.explode(F.array(*[F.lit(t.name) for t in targets])))
        .join(dist, on=["target", *cell], how="left")
        .join(bases, on=["scope", "target"], how="left")
        .join(all_bases, on="scope")
        .join(scopes, on="scope")
        .select(
            "project_id",
            "target",
            "brand_id",
            "cell.property_sys_name",
            "cell.option_sys_name",
            F.coalesce("sample", F.lit(0)).cast("long").alias("sample"),
            "universe",
            col_pct.alias("col_pct"),
            pct(F.col("universe"), F.col("all_universe")).alias("row_pct"),
            pct(col_pct, pct(F.col("all_universe"), F.col("all_target_universe"))).alias("affinity"),
        )
    )
    return mask_small_samples(rows, "sample", ["universe", "col_pct", "row_pct", "affinity"])


def brand_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the brand health report of a survey wave with its request, and return the report rows."""
    request = {
        "report": "brand health",
        "wave": WAVE,
        "targets": [t.name for t in brand_health_targets()],
        "properties": list(BRAND_PROPERTIES),
        "mask_below": MASK_BELOW,
        "source": root,
    }
    return saved_report(brand_health_frame(SurveyStudy(spark, root)), "brand_health_report", request)


TREND_WAVES = (1, 2, 3, 4, 5, 6)


def trend_frame(study: SurveyStudy) -> DataFrame:
    scopes = study.scopes_of(category=CATEGORY, waves=TREND_WAVES)
    sc = scopes.select("scope", "project_id")
    cells = sv.option_items(study.options, "CATEGORY_USE")
    rel_all = materialize(study.relevant(sc))
    rel = rel_all.where(F.col("category_id") == CATEGORY)
    members = sv.memberships(rel_all, [sv.everyone()])
    dist = sv.distribution(rel, members, cells, study.t.survey_weights, sc)
    b = sv.base(members, study.t.survey_weights, sc).select("scope", F.col("universe").alias("wave_universe"), F.col("sample").alias("wave_sample"))
    waves = scopes.select("scope", "wave_id").distinct()
    options = dist.select("cell").distinct()
    grid = attach(waves, options)
    return (
        grid.join(dist.drop("target"), on=["scope", "cell"], how="left")
        .join(b, on="scope", how="left")
        .select(
            F.col("wave_id").cast("long").alias("wave_id"),
            F.col("cell").alias("option_sys_name"),
            "universe",
            "sample",
            pct(F.col("universe"), F.col("wave_universe")).alias("col_pct"),
            "wave_universe",
            F.col("wave_sample").cast("long").alias("wave_sample"),
        )
    )


def survey_trend(spark: SparkSession, root: str) -> DataFrame:
    """Universe and column percent of category-use answers across waves 1 to 6."""
    return trend_frame(SurveyStudy(spark, root))


def two_proportion_test(trend: DataFrame, limit: int = 50, cell_min: float = 5, mask_below: int = MASK_BELOW) -> DataFrame:
    """Each cell against the same cell of the previous wave: z and confidence 100(2 Phi(z) - 1)."""
    prev = trend.select(
        (F.col("wave_id") + 1).alias("wave_id"),
        "option_sys_name",
        F.col("universe").alias("x1"),
        F.col("wave_universe").alias("u1"),
        F.col("wave_sample").alias("n1"),
    )
    j = trend.join(prev, on=["wave_id", "option_sys_name"], how="inner").select(
        "wave_id", "option_sys_name", F.col("universe").alias("x2"), F.col("wave_universe").alias("u2"),
        F.col("wave_sample").alias("n2"), "x1", "u1", "n1", "sample",
    )
    p1 = F.try_divide(F.col("x1"), F.col("u1"))
    p2 = F.try_divide(F.col("x2"), F.col("u2"))
    p = F.try_divide(F.col("x1") + F.col("x2"), F.col("u1") + F.col("u2"))
    inv_n = F.try_divide(F.lit(1.0), F.col("n1")) + F.try_divide(F.lit(1.0), F.col("n2"))
    se = F.sqrt(p * (F.lit(1.0) - p) * inv_n)
    z = F.try_divide(F.abs(p1 - p2), se)
    ok = (
        (F.col("n1") >= limit) & (F.col("n2") >= limit)
        & (F.col("n1") * p1 > cell_min) & (F.col("n1") * (1 - p1) > cell_min)
        & (F.col("n2") * p2 > cell_min) & (F.col("n2") * (1 - p2) > cell_min)
    )
    missing = F.col("x1").isNull() | F.col("x2").isNull()
    status = (
        F.when(missing, F.lit("missing"))
        .when(F.col("sample") < mask_below, F.lit("masked"))
        .when(~ok, F.lit("n/a"))
        .otherwise(F.lit("ok"))
    )
    staged = j.withColumn("status", status).withColumn("zv", z)
    zok = F.when(F.col("status") == "ok", F.col("zv"))
    conf = (
        F.when(F.col("status") == "missing", F.lit(0.0))
        .when(F.col("status") == "ok", F.lit(100.0) * (F.lit(2.0) * normal_cdf(F.col("zv")) - F.lit(1.0)))
    )
    return staged.select("wave_id", "option_sys_name", zok.alias("z"), conf.alias("confidence"), "status")


def wave_significance(spark: SparkSession, root: str) -> DataFrame:
    """Two-proportion test of each trend cell against the previous wave."""
    trend = trend_frame(SurveyStudy(spark, root)).where(F.col("wave_id").isin(list(TREND_WAVES)))
    return two_proportion_test(trend)


def answer_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct answered (category, brand, property) triples per project, with the category filled from the project."""
    t = Tables(spark, root)
    a = t.survey_answers.where(F.col("brand_id").isNotNull())
    proj = t.survey_projects.select("project_id", F.col("category_id").alias("p_cat"))
    opts = t.survey_options.select("property_option_id", "property_sys_name")
    j = a.join(proj, on="project_id", how="left").join(opts, on="property_option_id", how="inner")
    return j.groupBy(
        "project_id", F.coalesce("category_id", "p_cat").alias("category_id"), "brand_id", "property_sys_name"
    ).agg(F.bool_and(F.col("category_id").isNull()).alias("category_filled"))


def survey_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each project with wave and category, and the properties answered in it with respondent counts."""
    t = Tables(spark, root)
    opts = t.survey_options.select("property_option_id", "property_sys_name")
    answered = t.survey_answers.join(opts, on="property_option_id", how="inner").groupBy("project_id", "property_sys_name").agg(
        F.count_distinct("resp_id").cast("long").alias("respondents")
    )
    p = t.survey_projects.select("project_id", "project_name", "wave_name", "dt_begin", "category_id")
    return p.join(answered, on="project_id", how="inner").select(
        "project_id", "project_name", "wave_name", "dt_begin", "category_id", "property_sys_name", "respondents"
    )
