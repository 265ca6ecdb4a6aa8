"""What changes over time: customers between deliveries, networks and the age KPI between business dates.

Queries take ``(spark, root)`` where ``root`` holds ``plan_lines``,
``member_lines`` and ``member_deliveries`` (member lines with a ``load_date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import parse_int32
from skein.operators.joins import lookup_join
from skein.plans.cleansing import merged_of, records_of
from skein.plans.curation import KPI_KEYS, curate_plans, enriched_of, kpi_of
from skein.plans.members import CUSTOMER_FIELDS, customers_of
from skein.session import run_dir, table
from skein.sinks.files import append_table

NETWORK = ["IssuerId", "NetworkName"]
WATCHED_FIELDS = ["StateCode", "NetworkURL", "MarketCoverage"]


# ---------------------------------------------------------------- customers


def versions_of(deliveries: DataFrame) -> DataFrame:
    """One row per change of a customer, with the dates between which it holds.

    Of the lines that a customer has for one load date the last one counts. A
    missing load date comes before all others. Lines are reduced to one per
    customer and date before any are put in order, so a customer delivered
    very often costs no more than its number of dates.
    """
    details = CUSTOMER_FIELDS[1:]
    daily = (
        customers_of(deliveries, "load_date")
        .groupBy("custid", "load_date")
        .agg(F.max_by(F.struct(*details), F.struct("source_file", "line_no")).alias("details"))
    )
    by_date = Window.partitionBy("custid").orderBy(F.col("load_date").asc_nulls_first())
    changes = daily.withColumn("before", F.lag("details").over(by_date)).where(
        ~F.col("details").eqNullSafe(F.col("before"))
    )
    versions = changes.withColumn("valid_to", F.lead("load_date").over(by_date))
    return versions.select(
        "custid", "details.*", F.col("load_date").alias("valid_from"), "valid_to", F.isnull("valid_to").alias("is_current")
    )


def customer_history(spark: SparkSession, root: str, current_table: str = "skein_current_customers") -> DataFrame:
    """Every version of every customer; the current ones also replace the table ``current_table``."""
    versions = versions_of(table(spark, root, "member_deliveries"))
    folder = run_dir(spark, "customer_history")
    versions.where("is_current").write.mode("overwrite").option("path", folder).saveAsTable(current_table)
    return versions


def plans_customer_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Curated plans with their customer as known on the business date, so later corrections change no report."""
    versions = (
        versions_of(table(spark, root, "member_deliveries"))
        .select(parse_int32("custid").alias("custnum"), "custid", "age", "profession", "valid_from", "valid_to")
        .where("custnum is not null")
    )
    plans = curate_plans(spark, root).select("BusinessDate", "stcd", "issueridcomposite", "NetworkURL", "custnum")
    in_force = "(valid_from is null or valid_from <= BusinessDate) and (valid_to is null or valid_to > BusinessDate)"
    return (
        lookup_join(plans, versions, "custnum")
        .where(in_force)
        .select(*plans.columns, "custid", "age", "profession", "valid_from")
    )


# ---------------------------------------------------------------- networks


def plan_record_changes(
    spark: SparkSession, root: str, before: str = "2019-10-01", after: str = "2019-10-02"
) -> DataFrame:
    """States, URLs and market coverages that an issuer's networks gain or lose between two business dates."""
    records = merged_of(records_of(table(spark, root, "plan_lines"))).where(F.col("BusinessDate").isin(before, after))
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in WATCHED_FIELDS])
    found = (
        records.select(*NETWORK, "BusinessDate", F.inline(values))
        .groupBy(*NETWORK, "field", "value")
        .agg(
            F.bool_or(F.col("BusinessDate") == before).alias("was"),
            F.bool_or(F.col("BusinessDate") == after).alias("is"),
        )
    )
    networks = found.groupBy(*NETWORK).agg((F.bool_or("was") & F.bool_or("is")).alias("in_both"))
    changed = found.where(F.col("was") != F.col("is"))
    change = F.when(F.col("is"), F.lit("added")).otherwise(F.lit("removed"))
    return lookup_join(changed, networks, NETWORK).select(*NETWORK, "field", "value", change.alias("change"), "in_both")


# ---------------------------------------------------------------- daily KPI


def append_daily_kpi(daily: DataFrame, name: str, location: str) -> None:
    """Add the business dates that the table ``name`` does not hold yet; dates in it stay as they are."""
    spark = daily.sparkSession
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in daily.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    append_table(lookup_join(daily, spark.table(name).select("BusinessDate").distinct(), "BusinessDate", "left_anti"), name)


def with_count_change(daily: DataFrame) -> DataFrame:
    """Each group's count against the business date before, where a group without rows counts as 0."""
    # One row per date, so ordering them all in one task stays small.
    dates = daily.select("BusinessDate").distinct()
    dates = dates.withColumn("date_before", F.lag("BusinessDate").over(Window.orderBy("BusinessDate")))
    by_date = Window.partitionBy(*KPI_KEYS).orderBy("BusinessDate")
    last_date, last_count = F.lag("BusinessDate").over(by_date), F.lag("count_age").over(by_date)
    rows = lookup_join(daily.withColumns({"last_date": last_date, "last_count": last_count}), dates, "BusinessDate")
    earlier = F.when(F.col("last_date") == F.col("date_before"), F.col("last_count")).otherwise(0)
    change = F.when(F.col("date_before").isNotNull(), F.col("count_age") - earlier)
    return rows.select("BusinessDate", *KPI_KEYS, "avg_age", "count_age", change.alias("count_change"))


def kpi_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """The age KPI of each business date, kept in one table, and how each group's count moves."""
    folder = run_dir(spark, "kpi_daily_history")
    name = f"skein_daily_kpi_{folder.rpartition('/')[2]}"
    append_daily_kpi(kpi_of(enriched_of(spark, root), ["BusinessDate", *KPI_KEYS]), name, folder)
    return with_count_change(spark.table(name))
