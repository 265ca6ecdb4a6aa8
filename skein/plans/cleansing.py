"""Cleansing of raw insurance plan files.

Plan files arrive as comma-separated text with a header, a footer
(``footer count is N``), blank lines and malformed rows. These queries strip
each file's frame, split lines into ten fields, quarantine the rest, merge
the files, remove repeats and split the result by business date, together
with the audits a data team uses to check each step.

All queries take ``(spark, root)`` where ``root`` holds ``plan_lines``:
one row per physical line with ``source_file``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import first_field, join_fields, parse_int32, parse_ymd_date
from skein.operators.frame import PLAN_FIELDS, bind_fields, has_keys, mark_frame, strip_frame, with_fields
from skein.operators.joins import lookup_join
from skein.session import run_dir, table
from skein.sinks.files import write_json, write_lines
from skein.sources.text_files import read_lines

# Business dates that get an output of their own.
DEFAULT_DATES = ["2019-10-01", "2019-10-02"]

# The exact header a plan file should start with.
PLAN_HEADER = (
    "IssuerId,IssuerId2,BusinessDate,StateCode,SourceName,NetworkName,NetworkURL,custnum,MarketCoverage,DentalOnlyPlan"
)

KEY_FIELDS = ["IssuerId", "IssuerId2"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "plan_lines")


# ---------------------------------------------------------------- building blocks


def records_of(lines: DataFrame, width: int = 10, held: list[DataFrame] | None = None) -> DataFrame:
    """Data lines split into fields, with ``field_count`` and ``is_record``."""
    return with_fields(strip_frame(lines, held=held), width)


def merged_of(split: DataFrame, keys: list[str] = KEY_FIELDS, fields: list[str] = PLAN_FIELDS) -> DataFrame:
    """Whole records with non-empty keys: ``source_file, line_no`` and the named fields."""
    return bind_fields(split.where("is_record"), fields).where(has_keys(keys)).select("source_file", "line_no", *fields)


def rejects_of(split: DataFrame) -> DataFrame:
    """Lines of the wrong field count, with their source (file name without a final .csv)."""
    return split.where(~F.col("is_record")).select(
        F.regexp_replace("source_file", r"\.csv\z", "").alias("source"),
        "line_no",
        F.col("field_count").cast("int").alias("field_count"),
        first_field("line").alias("first_field"),
        F.col("line").alias("raw_line"),
    )


def stage_counts_of(lines: DataFrame, names: list[str] = PLAN_FIELDS, keys: list[str] = KEY_FIELDS) -> DataFrame:
    """Per file, lines left after each cleansing stage, in one aggregate pass."""
    marked = mark_frame(lines)
    fields = F.split("line", ",", -1)
    is_record = F.col("is_data") & (F.size(fields) == len(names))
    kept = is_record
    for key in keys:
        kept = kept & (F.get(fields, names.index(key)) != "")
    counts = marked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(~F.col("is_header")).alias("after_header"),
        F.count_if(~F.col("is_header") & ~F.col("is_footer")).alias("after_footer"),
        F.count_if("is_data").alias("after_blank"),
        F.count_if(is_record).alias("records"),
        F.count_if(kept).alias("kept"),
    )
    return counts.select(
        "source_file",
        "lines_read",
        "after_header",
        "after_footer",
        "after_blank",
        "records",
        (F.col("after_blank") - F.col("records")).alias("rejects"),
        "kept",
        (F.col("lines_read") - F.col("records")).alias("lines_removed"),
    )


def strip_frame_of(lines: DataFrame) -> DataFrame:
    """Data lines of each file: ``source_file, line_no, line``."""
    return strip_frame(lines)


# ---------------------------------------------------------------- queries


def strip_plan_file_frame(spark: SparkSession, root: str) -> DataFrame:
    """Each plan file without its header copies, footer and blank lines."""
    return strip_frame(_lines(spark, root))


def merged_plan_records(spark: SparkSession, root: str) -> DataFrame:
    """Every kept plan record of every file, repeats included, with its origin; also written as lines."""
    merged = merged_of(records_of(_lines(spark, root)))
    write_lines(merged, PLAN_FIELDS, run_dir(spark, "merged_plan_records"))
    return merged


def quarantine_plan_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are not ten comma-separated fields, written per source and returned."""
    rejects = rejects_of(records_of(_lines(spark, root)))
    out = run_dir(spark, "quarantine_plan_rejects")
    write_json(rejects, out, partition_by="source")
    return spark.read.schema(rejects.schema).json(out).select(*rejects.columns)


def reject_field_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejects per source and field count, with the smallest first field as an example."""
    rejects = rejects_of(records_of(_lines(spark, root)))
    return rejects.groupBy("source", "field_count").agg(
        F.count(F.lit(1)).alias("rejects"), F.min("first_field").alias("example_first_field")
    )


def cleansing_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per plan file, how many lines survive each cleansing stage."""
    return stage_counts_of(_lines(spark, root))


def reconcile_plan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-file kept counts summed, against the merged record count."""
    lines = _lines(spark, root)
    expected = stage_counts_of(lines).agg(F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("expected"))
    actual = merged_of(records_of(lines)).agg(F.count(F.lit(1)).alias("actual"))
    return expected.select(
        "expected", actual.scalar().alias("actual")
    ).select("expected", "actual", (F.col("expected") == F.col("actual")).alias("matched"))


def count_duplicate_plans(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows, distinct ten-field records, and the repeats between them.

    Counting per record first collapses copies map-side, so a record
    repeated across a third of all rows never lands in one task whole.
    """
    per_record = merged_of(records_of(_lines(spark, root))).groupBy(*PLAN_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    totals = per_record.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("merged_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return totals.select(
        "merged_rows", "distinct_rows", (F.col("merged_rows") - F.col("distinct_rows")).alias("duplicate_rows")
    )


def duplicate_records_across_files(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once, with their number of rows and files."""
    merged = merged_of(records_of(_lines(spark, root)))
    per_file = merged.groupBy(*PLAN_FIELDS, "source_file").agg(F.count(F.lit(1)).alias("n"))
    per_record = per_file.groupBy(*PLAN_FIELDS).agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("files")
    )
    return per_record.where(F.col("occurrences") > 1).select(
        join_fields(PLAN_FIELDS).alias("record"), "occurrences", "files"
    )


def distinct_plan_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ten-field records of the merged set."""
    return merged_of(records_of(_lines(spark, root))).select(*PLAN_FIELDS).distinct()


def split_plans_by_business_date(
    spark: SparkSession, root: str, dates: list[str] | None = None
) -> DataFrame:
    """Distinct records whose BusinessDate text equals a listed date, written one folder per date."""
    dates = dates or DEFAULT_DATES
    chosen = distinct_plan_records(spark, root).where(F.col("BusinessDate").isin(dates))
    out = run_dir(spark, "split_plans_by_business_date")
    write_lines(chosen, PLAN_FIELDS, out, partition_by="BusinessDate")
    return chosen


def unsplit_business_dates(spark: SparkSession, root: str, dates: list[str] | None = None) -> DataFrame:
    """BusinessDate values of distinct records that go to no date output."""
    dates = dates or DEFAULT_DATES
    return (
        distinct_plan_records(spark, root)
        .where(~F.col("BusinessDate").isin(dates))
        .groupBy("BusinessDate")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def plan_file_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Each file's header and its first and last data lines after cleansing."""
    marked = mark_frame(_lines(spark, root))
    data = F.when(F.col("is_data"), F.col("line_no"))
    ends = marked.groupBy("source_file").agg(F.min(data).alias("first_no"), F.max(data).alias("last_no"))
    # Texts are taken only from the three lines of each file that are wanted.
    wanted = lookup_join(marked, ends, "source_file").where("line_no = 0 or line_no = first_no or line_no = last_no")
    return wanted.groupBy("source_file").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"),
        F.max(F.when(F.col("line_no") == F.col("first_no"), F.col("line"))).alias("first_line"),
        F.max(F.when(F.col("line_no") == F.col("last_no"), F.col("line"))).alias("last_line"),
    )


def plan_file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file: header check, declared footer count against data lines, blanks, CR endings."""
    marked = mark_frame(_lines(spark, root))
    footer = F.when(
        F.col("is_footer") & F.col("line").rlike(r"\Afooter count is [0-9]+\z"),
        F.regexp_extract("line", r"([0-9]+)\z", 1).try_cast("bigint"),
    )
    report = marked.groupBy("source_file").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 0, F.col("line") == F.lit(PLAN_HEADER))), F.lit(False)).alias(
            "header_ok"
        ),
        F.count_if((F.col("line_no") > 0) & F.col("is_header")).alias("header_repeats"),
        F.max(footer).alias("footer_declared"),
        F.count_if("is_data").alias("data_lines"),
        F.count_if("is_blank").alias("blank_lines"),
        F.bool_and(F.col("raw").endswith("\r")).alias("crlf"),
    )
    return report.select(
        "source_file",
        "header_ok",
        "header_repeats",
        "footer_declared",
        "data_lines",
        F.coalesce(F.col("footer_declared") == F.col("data_lines"), F.lit(False)).alias("footer_ok"),
        "blank_lines",
        "crlf",
    )


def plan_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per plan field: gaps, padding, distinct values, how many fit a type, and the most frequent value.

    Values are counted first, so a frequent one reaches the later steps as one row.
    """
    merged = merged_of(records_of(_lines(spark, root)))
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in PLAN_FIELDS])
    counted = merged.select(F.inline(values)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))

    def rows_with(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    value = F.col("value")
    profile = {
        "records": F.sum("n"),
        "empty": rows_with(value == ""),
        "padded": rows_with(value.startswith(" ") | value.endswith(" ")),
        "distinct_values": F.count(F.lit(1)),
        "integers": rows_with(parse_int32(value).isNotNull()),
        "dates": rows_with(parse_ymd_date(value).isNotNull()),
    }
    found = counted.groupBy("field").agg(
        *[c.alias(name) for name, c in profile.items()],
        F.max(F.length(value)).alias("max_length"),
        F.min_by(value, F.struct(-F.col("n"), value)).alias("top_value"),
        F.max("n").alias("top_count"),
    )
    every = spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in PLAN_FIELDS])).alias("field"))
    return every.join(found, "field", "left").fillna(0, [*profile, "top_count"])


# ---------------------------------------------------------------- the whole job


def cleanse_files(
    lines: DataFrame,
    out_dir: str,
    fields: list[str] = PLAN_FIELDS,
    dates: list[str] | None = None,
    keys: list[str] = KEY_FIELDS,
) -> DataFrame:
    """Whole cleansing job over line-numbered plan files.

    Writes under ``out_dir``: ``merged`` (kept records, repeats included, as
    comma-joined lines), ``by_date/BusinessDate=<d>`` (distinct records of
    each listed date) and ``rejects/source=<file>`` (wrong field counts, only
    for files that have some). Checks that as many records and rejects are written
    as were counted on the way, without another scan, and returns the distinct records. Every output is
    overwritten, so a rerun gives the same files. Records have ``fields``,
    which include BusinessDate and the ``keys``.
    """
    if missing := {"BusinessDate", *keys} - {*fields}:
        raise ValueError(f"no such fields: {sorted(missing)}")
    dates = dates or DEFAULT_DATES
    split = records_of(lines, len(fields)).persist(StorageLevel.MEMORY_AND_DISK)
    kept = F.col("is_record")
    for key in keys:
        kept = kept & (F.get(F.col("fields"), fields.index(key)) != "")
    read, written, rejected = Observation(), Observation(), Observation()
    counted = split.observe(read, F.count_if(kept).alias("kept"), F.count_if(~F.col("is_record")).alias("rejects"))
    merged = merged_of(counted, keys, fields)
    write_lines(merged.observe(written, F.count(F.lit(1)).alias("rows")), fields, f"{out_dir}/merged")
    rejects = rejects_of(split).observe(rejected, F.count(F.lit(1)).alias("rows"))
    write_json(rejects, f"{out_dir}/rejects", partition_by="source")
    expected, actual = read.get, {"kept": written.get["rows"], "rejects": rejected.get["rows"]}
    if expected != actual:
        raise AssertionError(f"lines counted as {expected}, but written as {actual}")

    merged = merged_of(split, keys, fields)
    distinct = merged.select(*fields).distinct()
    write_lines(distinct.where(F.col("BusinessDate").isin(dates)), fields, f"{out_dir}/by_date", partition_by="BusinessDate")
    return distinct


def cleanse_plan_file_paths(
    spark: SparkSession,
    paths: str | list[str],
    out_dir: str,
    fields: list[str] = PLAN_FIELDS,
    dates: list[str] | None = None,
) -> DataFrame:
    """The cleansing job over plan CSV files at ``paths`` (all read in one scan)."""
    return cleanse_files(read_lines(spark, paths), out_dir, fields, dates)


def cleanse_plan_files(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole cleansing job into a fresh folder and return the distinct records."""
    return cleanse_files(_lines(spark, root), run_dir(spark, "cleanse_plan_files"))
