"""Requests for erasure: customers are removed from stored tables and stay out of later loads.

Stored tables lie in one database: the customers' versions with a table of the current ones, the
curated plans and the enriched plans. Requests are kept there, too. Customer ids are compared as
32-bit integers, so ``050`` is 50, and an id that is no such integer is never erased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import parse_int32
from skein.operators.joins import lookup_join
from skein.plans.curation import curate_plans, enriched_of
from skein.plans.history import versions_of
from skein.session import run_dir, table
from skein.sinks.files import append_table, overwrite_table, save_managed_table

# Stored tables and the column that names the customer.
CUSTOMER_COLUMNS = {"customer_history": "custid", "curate_plans": "custnum", "enrich_plans": "custid"}
CURRENT = "current_customers"
REQUESTS = "erasure_requests"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """The database with its table of requests, unless they exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{REQUESTS} (custid INT, requested_at TIMESTAMP) USING parquet")


def _requested(rows: DataFrame, column: str, database: str, how: str) -> DataFrame:
    """Rows of customers with a request (``left_semi``) or of all others (``left_anti``)."""
    requests = rows.sparkSession.table(f"{database}.{REQUESTS}").select(F.col("custid").alias("erased_id")).distinct()
    keyed = rows.withColumn("erased_id", parse_int32(F.col(column).cast("string")))
    return lookup_join(keyed, requests, "erased_id", how).select(*rows.columns)


def load_customer_tables(spark: SparkSession, root: str, database: str) -> None:
    """Store the tables anew from the inputs under ``root``, without customers whose erasure was requested."""
    loaded = {
        "customer_history": versions_of(table(spark, root, "member_deliveries")),
        "curate_plans": curate_plans(spark, root),
        "enrich_plans": enriched_of(spark, root),
    }
    for name, rows in loaded.items():
        save_managed_table(_requested(rows, CUSTOMER_COLUMNS[name], database, "left_anti"), f"{database}.{name}")
    save_managed_table(spark.table(f"{database}.customer_history").where("is_current"), f"{database}.{CURRENT}")


def _erase(spark: SparkSession, database: str, name: str, column: str) -> tuple[int, int]:
    """Rewrite a table without the customers to erase; rows before, and rows erased.

    The rows that stay are written beside the table first, so they are safe if replacing it is
    interrupted. A table without rows to erase isn't touched.
    """
    stored = spark.table(f"{database}.{name}")
    before, erased = stored.count(), _requested(stored, column, database, "left_semi").count()
    if erased:
        staged = f"{run_dir(spark, 'erasure')}/{name}"
        _requested(stored, column, database, "left_anti").write.parquet(staged)
        overwrite_table(spark.read.schema(stored.schema).parquet(staged), f"{database}.{name}")
        path = spark._jvm.org.apache.hadoop.fs.Path(staged)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        spark.catalog.refreshTable(f"{database}.{name}")
    return before, erased


def erase_customers(spark: SparkSession, database: str, custids: DataFrame) -> DataFrame:
    """Erase the customers in column ``custid`` of ``custids`` from all stored tables, and keep the requests.

    Returns ``table_name``, ``rows_before``, ``rows_erased`` and ``rows_left``, counted in the table
    afterwards. Ids asked for twice, unknown or null do no harm, and erasing again removes nothing.
    """
    asked = custids.select(parse_int32(F.col("custid").cast("string")).alias("custid")).where("custid is not null").distinct()
    known = spark.table(f"{database}.{REQUESTS}").select("custid")
    # A table can't be read while it is added to, so new requests are written first.
    staged = run_dir(spark, "erasure_requests")
    asked.join(known, "custid", "left_anti").withColumn("requested_at", F.current_timestamp()).write.parquet(staged)
    append_table(spark.read.parquet(staged), f"{database}.{REQUESTS}")
    report = []
    for name, column in CUSTOMER_COLUMNS.items():
        before, erased = _erase(spark, database, name, column)
        report.append((name, before, erased, spark.table(f"{database}.{name}").count()))
    _erase(spark, database, CURRENT, "custid")
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_left long")
