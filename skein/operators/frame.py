"""Header, footer and blank-line removal for line-numbered text files.

Input rows are ``(file, line number, line)``. Per file, the header is the
text of line 0; every line equal to it goes. Of the rest, the line with the
largest number is the footer and goes whatever it holds. Then blank lines go.

Nothing here groups a whole file into one task: the last line number is a
per-file hash aggregate (partially aggregated map-side), the header and last
line are fetched for it, and the per-file row is joined back with a
size-checked broadcast, so a file holding a third of all lines is handled
by every task that reads a piece of it. Only files whose last line repeats the header need a second,
restricted pass for the largest non-header line number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.text import is_blank, split_fields, strip_trailing_cr
from skein.operators.joins import lookup_join

# Field names of a plan record, bound by position.
PLAN_FIELDS = [
    "IssuerId",
    "IssuerId2",
    "BusinessDate",
    "StateCode",
    "SourceName",
    "NetworkName",
    "NetworkURL",
    "custnum",
    "MarketCoverage",
    "DentalOnlyPlan",
]


def mark_frame(
    lines: DataFrame,
    file_col: str = "source_file",
    pos_col: str = "line_no",
    line_col: str = "line",
    held: list[DataFrame] | None = None,
) -> DataFrame:
    """Annotate every line with its frame role.

    Output columns: ``source_file, line_no, raw, line`` (one trailing CR
    dropped), ``header`` (the file's line 0), ``is_header``, ``is_footer``,
    ``is_blank`` (blank and neither header nor footer) and ``is_data``.
    Per-file lookups it persists are appended to ``held`` when given.
    """
    base = lines.select(
        F.col(file_col).alias("source_file"),
        F.col(pos_col).alias("line_no"),
        F.col(line_col).alias("raw"),
        strip_trailing_cr(line_col).alias("line"),
    )
    # Only numbers are aggregated over all lines (a hash aggregate); the two
    # texts each file needs, its line 0 and its last line, are then fetched
    # with a broadcast join and aggregated over at most two rows per file.
    last = base.groupBy("source_file").agg(F.max("line_no").alias("last_no"))
    ends = lookup_join(base, last, "source_file", "inner", held=held).where(
        (F.col("line_no") == 0) | (F.col("line_no") == F.col("last_no"))
    )
    stats = ends.groupBy("source_file").agg(
        F.min(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"),
        F.max("last_no").alias("last_no"),
        F.min(F.when(F.col("line_no") == F.col("last_no"), F.col("line"))).alias("last_line"),
    )
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    if held is not None:
        held.append(stats)
    # The footer is the last line unless that line repeats the header; only
    # such files need the largest line number among non-header lines.
    stuck = stats.where(F.col("last_line") == F.col("header")).select("source_file", "header")
    if stuck.isEmpty():
        footers = stats.select("source_file", "header", F.col("last_no").alias("footer_no"))
    else:
        behind = (
            lookup_join(base, stuck, "source_file", "inner", held=held)
            .where(F.col("line") != F.col("header"))
            .groupBy("source_file")
            .agg(F.max("line_no").alias("__inner_no"))
        )
        footers = stats.join(behind, "source_file", "left").select(
            "source_file",
            "header",
            F.when(F.col("last_line") == F.col("header"), F.col("__inner_no"))
            .otherwise(F.col("last_no"))
            .alias("footer_no"),
        )
    marked = lookup_join(base, footers, "source_file", "left", held=held).withColumn(
        "is_header", F.coalesce(F.col("line") == F.col("header"), F.lit(False))
    )
    is_footer = ~F.col("is_header") & F.coalesce(F.col("line_no") == F.col("footer_no"), F.lit(False))
    blank = ~F.col("is_header") & ~is_footer & is_blank("line")
    return marked.select(
        "source_file",
        "line_no",
        "raw",
        "line",
        "header",
        "is_header",
        is_footer.alias("is_footer"),
        blank.alias("is_blank"),
        (~F.col("is_header") & ~is_footer & ~blank).alias("is_data"),
    )


def strip_frame(lines: DataFrame, held: list[DataFrame] | None = None, **cols: str) -> DataFrame:
    """The data lines of each file: ``source_file, line_no, line``."""
    return mark_frame(lines, held=held, **cols).where("is_data").select("source_file", "line_no", "line")


def with_fields(framed: DataFrame, width: int = 10) -> DataFrame:
    """Split data lines on every comma (quotes ignored, trailing empties kept).

    Adds ``fields``, ``field_count`` and ``is_record`` (exactly ``width`` fields).
    """
    return (
        framed.withColumn("fields", split_fields("line"))
        .withColumn("field_count", F.size("fields"))
        .withColumn("is_record", F.col("field_count") == width)
    )


def bind_fields(df: DataFrame, names: list[str] = PLAN_FIELDS) -> DataFrame:
    """Turn the ``fields`` array into named string columns by position."""
    return df.select(
        *[c for c in df.columns if c != "fields"],
        *[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(names)],
    )


def has_keys(cols: list[str]) -> F.Column:
    """True when none of the key fields is the empty string (a space is not empty)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != "")
    return cond
