"""An archive of plan records by business date that stays in few files.

Deliveries come in all the time, and a file may be sent again in a corrected form. The archive
is a catalog table with one partition for each business date, as its text is written in the records.
A delivery rewrites only the dates that it touches: those of its own records, and those that earlier
records of its files lie in. Their rows are written anew to folders of their own and then named in
the catalog, one date at a time, so running reads end well. Folders that are no longer named stay
until whoever owns the storage deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.frame import PLAN_FIELDS
from skein.operators.joins import fits_broadcast
from skein.plans.cleansing import merged_of, records_of

MAX_RECORDS = 100_000
COLUMNS = ["source_file", "line_no", *PLAN_FIELDS]


def create_archive(spark: SparkSession, name: str, location: str) -> None:
    """Declare the archive unless it exists. The date is a column of its files, too, as a partition can't be named by an empty one."""
    columns = ", ".join(f"`{c}` {'BIGINT' if c == 'line_no' else 'STRING'}" for c in COLUMNS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, dated STRING) USING parquet PARTITIONED BY (dated) LOCATION '{location}'")


def archive_delivery(lines: DataFrame, name: str, location: str, max_records: int = MAX_RECORDS) -> None:
    """Put the records of delivered plan files into the archive, in place of all that earlier deliveries of these files held.

    ``lines`` has whole files as ``source_file, line_no, line``. No file of the archive holds more
    than ``max_records`` rows, and no date has more than twice the files it needs for that.
    """
    spark = lines.sparkSession
    spark.catalog.refreshTable(name)
    folder = f"{location.rstrip('/')}/delivery-{uuid.uuid4().hex}"
    merged_of(records_of(lines)).select(*COLUMNS, _dated()).write.parquet(f"{folder}/new")
    new = spark.read.parquet(f"{folder}/new")
    files = lines.select("source_file").distinct()
    files = F.broadcast(files) if fits_broadcast(files) else files
    archived = spark.table(name)
    touched = new.select("dated").union(archived.join(files, "source_file", "left_semi").select("dated")).distinct()
    dates = [row["dated"] for row in touched.collect()]  # as many as the archive has partitions at most
    kept = archived.where(F.col("dated").isin(dates)).join(files, "source_file", "left_anti")
    rows = kept.select(*COLUMNS, "dated").unionByName(new)
    _in_even_files(rows, max_records).write.option("maxRecordsPerFile", max_records).partitionBy("folder").parquet(f"{folder}/dates")
    filled = {row["dated"]: row["folder"] for row in rows.select("dated", _folder()).distinct().collect()}
    known = {row[0].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for date in sorted(dates):
        place = f"LOCATION '{folder}/dates/folder={filled[date]}'" if date in filled else ""
        partition = f"PARTITION (dated = '{date}')"
        if not place:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")
        elif date in known:
            spark.sql(f"ALTER TABLE {name} {partition} SET {place}")
        else:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} {place}")
    spark.catalog.refreshTable(name)


def archive_contents(spark: SparkSession, name: str) -> DataFrame:
    """For each business date its records, the delivered files they come from, and the archive files that hold them."""
    spark.catalog.refreshTable(name)
    each = spark.table(name).select("BusinessDate", "source_file", F.col("_metadata.file_path").alias("path"))
    return each.groupBy("BusinessDate").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("source_file").alias("source_files"),
        F.count_distinct("path").alias("archive_files"),
    )


def _dated() -> Column:
    """The partition of a record: its business date in a form that any text can take as a folder's name."""
    return F.concat(F.lit("d"), F.hex(F.encode("BusinessDate", "UTF-8"))).alias("dated")


def _folder() -> Column:
    return F.sha2("dated", 256).alias("folder")


def _in_even_files(rows: DataFrame, max_records: int) -> DataFrame:
    """Rows dealt so that each date is written by as few tasks as its number of records needs."""
    sizes = rows.groupBy("dated").agg(F.ceil(F.count(F.lit(1)) / max_records).cast("int").alias("files"))
    share = F.pmod(F.xxhash64("source_file", "line_no"), F.col("files")).alias("share")
    dealt = rows.join(F.broadcast(sizes) if fits_broadcast(sizes) else sizes, "dated")
    return dealt.select(*COLUMNS, "dated", share, _folder()).repartition("dated", "share").drop("share", "dated")
