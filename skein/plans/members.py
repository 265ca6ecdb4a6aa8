"""The mixed member file: customers and states in one headerless CSV.

Customer lines have five fields ``custid, fname, lname, age, profession``;
state lines have two, ``stated, statedesc``. Two routers separate them: one
by parsed NULL pattern (the one the curation job uses), one by raw field
count. The quality queries profile the routed customers and the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import is_blank, parse_decimal, split_fields
from skein.session import table
from skein.sources.csv_lines import csv_fields, parsed_once

CUSTOMER_FIELDS = ["custid", "fname", "lname", "age", "profession"]
STATE_FIELDS = ["stated", "statedesc"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "member_lines")


def classify(lines: DataFrame, *keep: str) -> DataFrame:
    """Every line with its parsed fields ``c0..c4``, ``kind`` and the columns ``keep``.

    ``kind`` is 'blank' for lines of characters up to U+0020, 'customer' when
    all five fields are set, 'state' when the last three are NULL, and NULL
    (neither) otherwise.
    """
    p = parsed_once(lines, csv_fields("line", [f"c{i}" for i in range(5)]), "source_file", "line_no", "line", *keep)
    c = [F.col(f"c{i}") for i in range(5)]
    is_customer = c[0].isNotNull() & c[1].isNotNull() & c[2].isNotNull() & c[3].isNotNull() & c[4].isNotNull()
    is_state = c[2].isNull() & c[3].isNull() & c[4].isNull()
    kind = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(is_customer, F.lit("customer"))
        .when(is_state, F.lit("state"))
    )
    return p.select("source_file", "line_no", "line", *keep, kind.alias("kind"), *[x.alias(f"c{i}") for i, x in enumerate(c)])


def route_by_nulls(lines: DataFrame, *keep: str) -> DataFrame:
    """Customers (five set fields) and states (last three fields NULL), tagged by ``kind``."""
    routed = classify(lines, *keep).where(F.col("kind").isin("customer", "state"))
    cust = F.col("kind") == "customer"
    return routed.select(
        "kind",
        "source_file",
        "line_no",
        *keep,
        *[F.when(cust, F.col(f"c{i}")).alias(n) for i, n in enumerate(CUSTOMER_FIELDS)],
        F.when(~cust, F.col("c0")).alias("stated"),
        F.when(~cust, F.col("c1")).alias("statedesc"),
    )


def customers_of(lines: DataFrame, *keep: str) -> DataFrame:
    customers = route_by_nulls(lines, *keep).where(F.col("kind") == "customer")
    return customers.select("source_file", "line_no", *keep, *CUSTOMER_FIELDS)


def states_of(lines: DataFrame) -> DataFrame:
    return route_by_nulls(lines).where(F.col("kind") == "state").select("source_file", "line_no", *STATE_FIELDS)


def route_member_lines_by_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Every customer or state line of the member file, tagged by kind."""
    return route_by_nulls(_lines(spark, root))


def route_member_lines_by_arity(spark: SparkSession, root: str) -> DataFrame:
    """Each member line classified by its raw field count (trailing empty fields dropped)."""
    lines = _lines(spark, root)
    n = F.size(split_fields("line", keep_trailing=False))
    route = F.when(n == 5, F.lit("customer")).when(n == 2, F.lit("state")).otherwise(F.lit("neither"))
    return lines.select("source_file", "line_no", n.cast("int").alias("field_count"), route.alias("route"))


def customer_age_by_profession(spark: SparkSession, root: str) -> DataFrame:
    """Per profession: customer lines, readable and unreadable ages, and age statistics."""
    cust = customers_of(_lines(spark, root)).withColumn("age_num", parse_decimal("age"))
    agg = cust.groupBy("profession").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("age_num").alias("numeric"),
        F.avg("age_num").alias("avg_age"),
        F.min("age_num").alias("min_age"),
        F.max("age_num").alias("max_age"),
    )
    return agg.select(
        "profession",
        "customers",
        "numeric",
        (F.col("customers") - F.col("numeric")).alias("unreadable"),
        "avg_age",
        "min_age",
        "max_age",
    )


def customer_dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids on more than one line, and whether the copies disagree."""
    cust = customers_of(_lines(spark, root))
    per_variant = cust.groupBy("custid", "fname", "lname", "age", "profession").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_variant.groupBy("custid").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("variants")
    )
    return per_id.where(F.col("lines") > 1).select(
        "custid", "lines", "variants", (F.col("variants") > 1).alias("conflicting")
    )


def member_file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per member file: lines split into blank, customers, states and neither, plus repeats."""
    tagged = classify(_lines(spark, root))
    per_text = tagged.groupBy("source_file", "line").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "customer").alias("customers"),
        F.count_if(F.col("kind") == "state").alias("states"),
    )
    report = per_text.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("blank").cast("bigint").alias("blank"),
        F.sum("customers").cast("bigint").alias("customers"),
        F.sum("states").cast("bigint").alias("states"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )
    return report.select(
        "source_file",
        "lines",
        "blank",
        "customers",
        "states",
        (F.col("lines") - F.col("blank") - F.col("customers") - F.col("states")).alias("neither"),
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
    )
