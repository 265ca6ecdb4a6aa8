"""SQL over curated plans and member files."""

from __future__ import annotations

from skein.plans.curation import curate_plans, enriched_of
from skein.plans.views import query_plan_views
from tests.oracle import rows_of_spark


def member_files(spark, root, folder):
    spark.read.parquet(f"{root}/member_lines.parquet").select("line").coalesce(1).write.mode("overwrite").text(folder)
    return folder


def test_default_sql_joins_as_the_enrichment_does(spark, small, scratch):
    got = query_plan_views(spark, small, member_files(spark, small, scratch))
    shared = ["BusinessDate", "yr", "mth", "NetworkURL", "protocol", "statedesc", "age", "profession"]
    assert rows_of_spark(got.select(*shared)) == rows_of_spark(enriched_of(spark, small).select(*shared))


def test_own_sql_scrubs_names_and_leaves_the_callers_views(spark, small, scratch):
    spark.range(1).createOrReplaceTempView("custview")
    sql = "SELECT remspecialcharudf(NetworkName) AS name FROM insureview"
    got = query_plan_views(spark, small, member_files(spark, small, scratch), sql)
    assert rows_of_spark(got) == rows_of_spark(curate_plans(spark, small).select("NetworkName"))
    assert spark.table("custview").columns == ["id"]
