"""Archive scans, delivery inventories, stacking and unpivoting, on made-up files and frames."""

from __future__ import annotations

import datetime as dt
import io
import os
import tarfile
import tempfile
import zipfile

from pyspark.sql import functions as F

from audiora.operators.frames import stack_reports, unpivot_report
from audiora.operators.panel import filter_calendar, filter_dates
from audiora.sources.archives import delivery_inventory, scan_archives

SCHEMA = "SubjectID long, BrandID long, Weight double, month date"


def _csv(rows) -> bytes:
    # Made-up delivery rows, with a Cyrillic brand to exercise the cp1251 code page.
    text = "SubjectID;BrandID;Weight;month;Brand\n" + "\n".join(";".join(map(str, r)) for r in rows) + "\n"
    return text.encode("cp1251")


def test_archives_are_unpacked_on_executors(spark):
    folder = tempfile.mkdtemp(prefix="audiora-arch-")
    with zipfile.ZipFile(os.path.join(folder, "activity_2026-01-01-20260205_101500.zip"), "w") as z:
        z.writestr("activity.csv", _csv([(1, 7, 1.5, "2026-01-01", "Заря"), (2, 8, 2.0, "2026-01-01", "Acme")]))
        z.writestr("readme.txt", "not a table")
    data = _csv([(3, 9, 4.0, "2026-02-01", "Beta")])
    with tarfile.open(os.path.join(folder, "activity_2026-02-01-20260305_090000.tar.gz"), "w:gz") as t:
        info = tarfile.TarInfo("part/activity.csv")
        info.size = len(data)
        t.addfile(info, io.BytesIO(data))
    rows = scan_archives(spark, folder, spark.createDataFrame([], SCHEMA).schema).orderBy("SubjectID").collect()
    assert [(r["SubjectID"], r["Weight"], r["member"]) for r in rows] == [
        (1, 1.5, "activity.csv"), (2, 2.0, "activity.csv"), (3, 4.0, "part/activity.csv")
    ]
    inv = {(r["kind"], r["month"]): r for r in delivery_inventory(spark, folder, ["activity", "socdem"]).collect()}
    assert inv[("activity", dt.date(2026, 1, 1))]["deliveries"] == 1
    assert inv[("socdem", dt.date(2026, 2, 1))]["missing"]


def test_stack_and_unpivot(spark):
    a = spark.createDataFrame([(1, 2.0)], "media_id long, reach000 double")
    b = spark.createDataFrame([(1, 3.0)], "media_id long, share double")
    stacked = stack_reports({"reach": a, "share": b}).orderBy("report").collect()
    assert [(r["report"], r["reach000"], r["share"]) for r in stacked] == [("reach", 2.0, None), ("share", None, 3.0)]
    long = unpivot_report(a.withColumn("share", F.lit(5.0)), ["media_id"], ["reach000", "share"]).collect()
    assert sorted((r["statistic"], r["value"]) for r in long) == [("reach000", 2.0), ("share", 5.0)]


def test_date_and_calendar_filters(spark):
    days = spark.createDataFrame([(dt.date(2026, 3, d),) for d in range(2, 10)], "date date")
    picked = filter_dates(days, [(dt.date(2026, 3, 2), dt.date(2026, 3, 3)), (dt.date(2026, 3, 8), dt.date(2026, 3, 8))])
    assert picked.count() == 3
    cal = spark.createDataFrame([(dt.date(2026, 3, 9), "holiday")], "date date, day_type string")
    assert filter_calendar(days, weekdays=[1]).count() == 2
    assert [r["date"] for r in filter_calendar(days, day_types=cal, kinds=["holiday"]).collect()] == [dt.date(2026, 3, 9)]
