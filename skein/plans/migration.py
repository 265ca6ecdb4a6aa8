"""Migration of the text archive of plan records to the typed schema, without losing a record or a value.

The typed table is written beside the text archive, which stays as it is. A value that doesn't fit its
column's type becomes NULL there, and is kept in its original form in a table of unfit values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import parse_int32, parse_ymd_date
from skein.operators.frame import PLAN_FIELDS
from skein.plans.cleansing import merged_of, records_of
from skein.plans.curation import DATE_FIELDS, INT_FIELDS
from skein.session import run_dir, table
from skein.sinks.files import write_parquet


def migrate_records(archive: DataFrame, out_dir: str) -> DataFrame:
    """Write ``archive`` (``source_file, line_no`` and ten text fields) with typed columns, and return what was written.

    Under ``out_dir``, ``typed`` holds every record with the names of its ``unfit`` fields, and ``unfit`` a row for
    each of their values. Empty text becomes NULL in every field. Fails if the row counts of old and new table differ.
    """
    parsers = {**dict.fromkeys(INT_FIELDS, parse_int32), **dict.fromkeys(DATE_FIELDS, parse_ymd_date)}
    unfit = {f: F.when((F.col(f) != "") & parsers[f](f).isNull(), F.lit(f)) for f in PLAN_FIELDS if f in parsers}
    read, written = Observation(), Observation()
    counted = archive.observe(read, F.count(F.lit(1)).alias("rows")).withColumn("unfit", F.array_compact(F.array(*unfit.values())))
    typed = counted.select(
        "source_file",
        "line_no",
        *[(parsers[f](f) if f in parsers else F.nullif(f, F.lit(""))).alias(f) for f in PLAN_FIELDS],
        "unfit",
    )
    write_parquet(typed.observe(written, F.count(F.lit(1)).alias("rows")), f"{out_dir}/typed")
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), u.isNotNull().alias("odd")) for f, u in unfit.items()])
    write_parquet(archive.select("source_file", "line_no", F.inline(values)).where("odd").drop("odd"), f"{out_dir}/unfit")
    migrated = archive.sparkSession.read.parquet(f"{out_dir}/typed")
    if not read.get["rows"] == written.get["rows"] == migrated.count():
        raise AssertionError(f"{read.get['rows']} records read, {written.get['rows']} written")
    return migrated


def migrate_plan_schema(spark: SparkSession, root: str) -> DataFrame:
    """The archive of cleansed plan records with the column types of the curation job."""
    folder = run_dir(spark, "migrate_plan_schema")
    write_parquet(merged_of(records_of(table(spark, root, "plan_lines"))), f"{folder}/archive")
    return migrate_records(spark.read.parquet(f"{folder}/archive"), folder)
