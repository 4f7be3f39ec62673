"""CSV deliveries with damaged lines, all made up for the tests."""

from __future__ import annotations

import gzip

from audiora.plans.answer_files import load_answer_files

HEAD = "project_id,resp_id,property_id,property_option_id,category_id,brand_id,answer,boost"
BIG = 9007199254741015  # above 2**53


def deliver(folder, **files):
    folder.mkdir()
    for name, lines in files.items():
        with gzip.open(folder / f"{name}.csv.gz", "wt") as file:
            file.write("\n".join([HEAD, *lines]) + "\n")


def test_damaged_lines_are_set_aside_and_counted(spark, tmp_path):
    good = [f"{BIG},1,101,5,,,34,false", f"{BIG},1,101,5,,,34,false", f"{BIG},2,101,6,7,8,,true"]
    bad = [f"{BIG},3,101", f"{BIG},x4,101,5,,,1,false", f"{BIG},5,101,5,,,1,false,9", "###"]
    deliver(tmp_path / "first", a=[good[0], bad[0], good[1]], b=[bad[1], good[2], bad[2], bad[3]], c=["12,9,101,5,,,,false"])
    store = f"{tmp_path}/store"
    for _ in range(2):
        audit = {r["project_id"]: tuple(r)[1:] for r in load_answer_files(spark, f"{tmp_path}/first", store).collect()}
        assert audit == {BIG: (7, 3, 4, 2, 68), 12: (1, 1, 0, 1, None)}
        quarantine = {(r["file"].rsplit("/", 1)[1], r["line"]) for r in spark.read.parquet(f"{store}/quarantine").collect()}
        assert quarantine == {("a.csv.gz", bad[0]), *(("b.csv.gz", line) for line in bad[1:])}
    # A later delivery of one project leaves the other as it was.
    deliver(tmp_path / "second", a=["12,9,101,5,,,3,false", "12,8,101,5,,,4,false"])
    load_answer_files(spark, f"{tmp_path}/second", store).collect()
    held = {tuple(r) for r in spark.read.parquet(f"{store}/answers").groupBy("project_id").count().collect()}
    assert held == {(BIG, 3), (12, 2)}
