"""Parsing delimited text that is already loaded as one row per line.

The lines keep their file name and position, so every parsed row can be
traced back (and rejected rows quarantined with their origin). Parsing uses
Spark's own CSV reader through ``from_csv``: comma separator, double-quote
quoting, backslash escaping a quote, empty fields as NULL, spaces kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.text import is_blank, parse_int32, parse_ymd_date, strip_trailing_cr

CORRUPT = "_corrupt"


# Fields that the usual parser has room for, and the one that only longer lines are given to.
USUAL_FIELDS, MOST_FIELDS = 20_480, 1 << 22


def csv_fields(line: Column | str, names: list[str], flag_width: bool = False) -> Column:
    """Parse a line into a struct of string fields named ``names``.

    Missing fields are NULL and fields past the last name are ignored. With
    ``flag_width`` the struct also holds ``_corrupt``, the raw line whenever
    the line does not have exactly ``len(names)`` fields. A line may have up to
    ``MOST_FIELDS`` fields.
    """
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    options = {"mode": "PERMISSIVE", "maxColumns": str(USUAL_FIELDS)}
    if flag_width:
        ddl += f", `{CORRUPT}` STRING"
        options["columnNameOfCorruptRecord"] = CORRUPT
    text = F.col(line) if isinstance(line, str) else line
    roomy = F.from_csv(text, ddl, {**options, "maxColumns": str(MOST_FIELDS)})
    return F.when(F.length(text) >= USUAL_FIELDS, roomy).otherwise(F.from_csv(text, ddl, options))


def parsed_once(df: DataFrame, parsed: Column, *keep: str) -> DataFrame:
    """``keep`` columns plus the fields of the struct ``parsed``, parsing each row exactly once.

    The struct is expanded by a generator, which filters are never pushed
    below; without it the optimizer would inline the parser into every
    predicate that reads one of its fields and parse the line once per field.
    """
    return df.select(*keep, F.inline(F.array(parsed)))


def non_blank_lines(lines: DataFrame, strip_cr: bool = False) -> DataFrame:
    """``source_file, line_no, line`` for lines holding a character above U+0020."""
    line = strip_trailing_cr("line") if strip_cr else F.col("line")
    return lines.select("source_file", "line_no", line.alias("line")).where(~is_blank("line"))


def validate_typed(
    parsed: DataFrame, int_fields: list[str], date_fields: list[str]
) -> Column:
    """First failed check of a parsed line: 'field_count', 'bad_integer', 'bad_date', or NULL."""
    ints_ok = F.lit(True)
    for c in int_fields:
        ints_ok = ints_ok & (F.col(c).isNull() | parse_int32(c).isNotNull())
    dates_ok = F.lit(True)
    for c in date_fields:
        dates_ok = dates_ok & (F.col(c).isNull() | parse_ymd_date(c).isNotNull())
    return (
        F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count"))
        .when(~ints_ok, F.lit("bad_integer"))
        .when(~dates_ok, F.lit("bad_date"))
    )


def read_positional_csv(spark, paths: str | list[str], width: int) -> DataFrame:
    """Headerless CSV files as ``width`` string columns ``_c0..``.

    Short rows are padded with NULL, fields past the last column are ignored however many there are, and
    blank lines are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).where(~is_blank("value"))
    return parsed_once(lines, csv_fields("value", [f"_c{i}" for i in range(width)]))
