"""Reading text files as one row per line, numbered within each file.

Spark splits large files into several read splits and packs splits of many
files into one task, so a row's position in the scan is not its line
number. Each row instead carries its file, the byte offset of its read
split, and an id that rises by one per row inside a task. Per split, the
line count and the first id are aggregated (one row per split); a window
over those few rows per file gives the lines of all earlier splits. A line's
number is then the lines before its split plus its distance from the
split's first id. No file is ever read by a single task.

Only LF ends a line, so a CR before it stays part of the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators.joins import lookup_join


def scan_lines(spark: SparkSession, paths: str | list[str], line_sep: str = "\n") -> DataFrame:
    """Raw lines with ``path``, ``source_file`` (file name only), ``block`` (split start) and ``line``."""
    raw = spark.read.option("lineSep", line_sep).text(paths if isinstance(paths, list) else [paths])
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame, held: list[DataFrame] | None = None) -> DataFrame:
    """Add zero-based ``line_no`` per file to rows of ``path, source_file, block, line``.

    The rows must come straight from a file scan (row order inside each read
    split is file order). The scan is planned identically each time it is
    evaluated, so ids agree between the per-split aggregate and the rows.
    """
    with_id = lines.withColumn("__id", F.monotonically_increasing_id())
    splits = with_id.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path", "block", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")
    )
    numbered = lookup_join(with_id, splits, ["path", "block"], "inner", held=held)
    return numbered.select(
        "source_file",
        (F.col("__before") + F.col("__id") - F.col("__first")).cast("bigint").alias("line_no"),
        "line",
    )


def read_lines(spark: SparkSession, paths: str | list[str], line_sep: str = "\n") -> DataFrame:
    """``source_file, line_no, line`` for every line of every file in ``paths``, in one scan."""
    return number_lines(scan_lines(spark, paths, line_sep))
