"""Survey jobs run whole over two small made-up waves of a hundred people each."""

from __future__ import annotations

import math

import pytest

from audiora.plans.survey import wave_significance
from audiora.plans.survey_store import survey_delivery_load, survey_project_delete
from tests.tables import write_tables

ANSWERS = "project_id long, resp_id long, property_id long, property_option_id long, category_id long, brand_id long, answer int, boost boolean"
PROJECTS = (
    "project_id long, parent_profile_id long, wave_id long, wave_name string, dt_begin date, dt_end date, "
    "wave_type_id int, category_id long, category_name string, project_name string"
)
OPTIONS = (
    "property_option_id long, property_id long, property_sys_name string, property_text string, "
    "option_sys_name string, option_text string, option_order int"
)
FIRST, SECOND, PROFILE = 11, 12, 90
USES, NEVER = 1, 2


def _project(project_id, parent, wave, kind):
    return (project_id, parent, wave, f"wave {wave}", None, None, kind, 501, "tea", "tea drinkers")


@pytest.fixture(scope="module")
def root(spark):
    answers = [
        (project, person, 7, USES if person < users else NEVER, 501, None, None, False)
        for project, users in ((FIRST, 40), (SECOND, 30))
        for person in range(100)
    ]
    answers.append((SECOND, 500, 7, USES, 501, None, None, True))
    return write_tables(
        spark,
        survey_answers=(ANSWERS, answers),
        survey_weights=("project_id long, resp_id long, weight double", [(p, n, 1.0) for p in (FIRST, SECOND) for n in range(100)]),
        survey_projects=(PROJECTS, [_project(FIRST, PROFILE, 1, 1), _project(SECOND, PROFILE, 2, 1), _project(PROFILE, None, None, 2)]),
        survey_options=(OPTIONS, [
            (USES, 7, "CATEGORY_USE", "Use", "USES", "Uses it", 1), (NEVER, 7, "CATEGORY_USE", "Use", "NEVER", "Never", 2),
        ]),
    )


def test_change_between_waves(spark, root):
    """40 of 100 against 30 of 100: z = 0.1 / sqrt(0.35 * 0.65 * (1/100 + 1/100))."""
    z = 0.1 / math.sqrt(0.35 * 0.65 * 0.02)
    rows = {(r["wave_id"], r["option_sys_name"]): r for r in wave_significance(spark, root).collect()}
    assert set(rows) == {(2, "USES"), (2, "NEVER")}
    for row in rows.values():
        assert row["status"] == "ok" and row["z"] == pytest.approx(z)
        assert row["confidence"] == pytest.approx(100 * math.erf(z / math.sqrt(2)), abs=1e-3)


def test_delivery_is_loaded_and_audited(spark, root):
    audit = {(r["target_table"], r["project_id"]): r for r in survey_delivery_load(spark, root).collect()}
    counts = {key: (r["source_rows"], r["before_rows"], r["after_rows"]) for key, r in audit.items()}
    assert counts == {
        ("answer", FIRST): (100, 0, 100), ("answer", SECOND): (100, 0, 100), ("boost_answer", SECOND): (1, 0, 1),
        ("weight", FIRST): (100, 0, 100), ("weight", SECOND): (100, 0, 100),
    }
    assert not any(r["mismatch"] for r in audit.values())


def test_projects_of_a_wave_are_deleted(spark, root):
    held = {(r["target_table"], r["project_id"]): r["rows"] for r in survey_project_delete(spark, root).collect()}
    assert held == {("answer", SECOND): 100, ("boost_answer", SECOND): 1, ("weight", SECOND): 100}
