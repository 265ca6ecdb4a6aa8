"""Laws that hold for any input: every line in exactly one class, results independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skein.functions.text import is_blank, strip_trailing_cr
from skein.operators.frame import mark_frame
from skein.plans import cleansing
from skein.plans.curation import parse_plan_lines, typed_of


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_plan_line_lands_in_one_class(spark, request, which):
    root = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{root}/plan_lines.parquet")
    marked = mark_frame(lines)
    fields = F.split("line", ",", -1)
    cls = (
        F.when(F.col("is_header"), "header")
        .when(F.col("is_footer"), "footer")
        .when(F.col("is_blank"), "blank")
        .when(F.size(fields) != 10, "reject")
        .when((F.get(fields, 0) == "") | (F.get(fields, 1) == ""), "keyless")
        .otherwise("kept")
    )
    counts = dict(marked.groupBy(cls.alias("c")).count().collect())
    assert sum(counts.values()) == lines.count()
    assert counts.get("kept", 0) == cleansing.merged_plan_records(spark, root).count()
    assert counts.get("reject", 0) == cleansing.quarantine_plan_rejects(spark, root).count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_typed_rows_and_rejects_cover_non_blank_lines_once(spark, request, which):
    root = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{root}/plan_lines.parquet")
    non_blank = lines.where(~is_blank(strip_trailing_cr("line"))).count()
    parsed = parse_plan_lines(lines)
    kept = typed_of(lines).count()
    rejected = parsed.where(F.col("reason").isNotNull()).count()
    assert kept + rejected == non_blank
    assert parsed.select("source_file", "line_no").distinct().count() == non_blank


def test_results_do_not_depend_on_partitioning(spark, small):
    lines = spark.read.parquet(f"{small}/plan_lines.parquet")
    one = sorted(map(tuple, cleansing.strip_frame_of(lines.coalesce(1)).collect()))
    many = sorted(map(tuple, cleansing.strip_frame_of(lines.repartition(13)).collect()))
    assert one == many
    counts_one = sorted(map(tuple, cleansing.stage_counts_of(lines.coalesce(1)).collect()))
    counts_many = sorted(map(tuple, cleansing.stage_counts_of(lines.repartition(7, "line")).collect()))
    assert counts_one == counts_many
