"""The curation job's publications: every output round-trips, reruns replace or append as intended."""

from __future__ import annotations

import datetime as dt
import glob
import os

from skein.plans import curation

AS_OF = dt.datetime(2024, 1, 1, 8, 0, tzinfo=dt.timezone.utc)


def test_curate_and_report_publishes_each_output(spark, small, scratch):
    plans = spark.read.parquet(f"{small}/plan_lines.parquet")
    members = spark.read.parquet(f"{small}/member_lines.parquet")
    out = os.path.join(scratch, "curation")
    curated = curation.curate(curation.typed_of(plans), AS_OF)
    expected = sorted(map(tuple, curated.collect()), key=str)
    kpi_rows = None
    for _ in range(2):
        kpi = curation.curate_and_report(spark, plans, members, out, as_of=AS_OF, database="publication_test")
        kpi_rows = kpi.count()

    as_json = spark.read.schema(curated.schema).json(f"{out}/curated_json").select(*curated.columns)
    assert sorted(map(tuple, as_json.collect()), key=str) == expected

    first_line = open(sorted(glob.glob(f"{out}/curated_csv/part-*"))[0], encoding="utf-8").readline()
    assert first_line.rstrip("\n").split("~") == curated.columns
    delimited = spark.read.schema(curated.schema).csv(f"{out}/curated_csv", sep="~", header=True)
    assert sorted(map(tuple, delimited.collect()), key=str) == expected

    external = spark.table("publication_test.curated_plans").select(*curated.columns)
    assert sorted(map(tuple, external.collect()), key=str) == expected
    assert spark.table("publication_test.curated_plans_managed").count() == len(expected)

    assert len(glob.glob(f"{out}/enriched/*.parquet")) == 1
    assert spark.read.parquet(f"{out}/enriched").count() == curation.enriched_of(spark, small).count()

    assert spark.read.parquet(f"{out}/kpi_export").count() == 2 * kpi_rows


def test_curation_job_from_file_paths_matches_table_input(spark, small, scratch):
    plans = spark.read.parquet(f"{small}/plan_lines.parquet")
    members = spark.read.parquet(f"{small}/member_lines.parquet")
    folders = {}
    for name, table in (("plans", plans), ("members", members)):
        folder = os.path.join(scratch, name)
        os.makedirs(folder)
        for row in table.groupBy("source_file").count().collect():
            lines = table.where(table.source_file == row["source_file"]).orderBy("line_no").select("line").collect()
            with open(os.path.join(folder, row["source_file"]), "w", encoding="utf-8", newline="") as fh:
                fh.write("".join(r["line"] + "\n" for r in lines))
        folders[name] = folder
    from_files = curation.curate_and_report_files(
        spark, folders["plans"], folders["members"], os.path.join(scratch, "out"), as_of=AS_OF,
        database="publication_files_test",
    )
    from_tables = curation.kpi_of(curation.enrich(
        curation.curate(curation.typed_of(plans), AS_OF, scrub=False),
        curation.states_of(members),
        curation.customers_of(members),
    ))
    assert sorted(map(tuple, from_files.collect()), key=str) == sorted(map(tuple, from_tables.collect()), key=str)
