"""The archive of plan records through deliveries, corrections and repeats. All records are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from skein.plans.archive import archive_contents, archive_delivery, create_archive

LINES = "source_file string, line_no long, line string"


def delivered(spark, name, dates):
    lines = ["header", *[f"1,2,{date},TX,s,{i},u,7,m,n" for i, date in enumerate(dates)], "footer count is 1"]
    return spark.createDataFrame([(name, i, line) for i, line in enumerate(lines)], LINES)


def test_a_file_sent_again_replaces_its_records(spark, scratch):
    create_archive(spark, "archive_test", scratch)
    sent = {}
    for name, dates in [
        ("a.csv", ["2019-10-01"] * 25 + ["", "2019-10-1"]),
        ("b.csv", ["2019-10-01"] * 8 + ["o'clock/=%"]),
        ("a.csv", ["2019-10-01"] * 21 + ["2019-10-02"] * 2 + [""]),
        ("b.csv", ["2019-10-01"] * 8 + ["o'clock/=%"]),
        ("c.csv", []),
        ("b.csv", []),
        ("b.csv", ["2019-10-02"] * 3),
    ]:
        archive_delivery(delivered(spark, name, dates), "archive_test", scratch, max_records=5)
        sent[name] = dates
        found = {r["BusinessDate"]: r for r in archive_contents(spark, "archive_test").collect()}
        records = Counter(date for dates in sent.values() for date in dates)
        assert {date: r["records"] for date, r in found.items()} == records
        assert {date: r["source_files"] for date, r in found.items()} == {d: sum(d in dates for dates in sent.values()) for d in records}
        assert all(r["archive_files"] <= 2 * -(-r["records"] // 5) for r in found.values())
    sizes = spark.table("archive_test").groupBy(F.col("_metadata.file_path")).count()
    assert sizes.agg(F.max("count")).first()[0] <= 5
