"""Curation of typed plan rows, enrichment with customers and states, and the age KPI.

The typed read parses every plan line with the declared ten-column schema
and keeps only lines that fully parse; curation renames and derives
columns, stamps one load time per run, drops incomplete rows and scrubs
network names; enrichment joins plans to the states and customers of the
member file and derives the URL protocol; the KPI averages customer age per
state, protocol and profession. The whole job publishes each stage to
files, catalog tables and a database.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import classify_protocol, composite_key, parse_decimal, parse_int32, parse_ymd_date
from skein.functions.text import scrub_special_chars
from skein.operators.frame import PLAN_FIELDS
from skein.operators.joins import lookup_join
from skein.operators.relational import cache_shared
from skein.plans.cleansing import records_of, rejects_of
from skein.plans.members import customers_of, states_of
from skein.session import run_dir, table
from skein.sinks.files import (
    compacted,
    create_external_table,
    overwrite_table,
    save_managed_table,
    write_delimited,
    write_jdbc,
    write_json,
    write_parquet,
)
from skein.sources.text_files import read_lines
from skein.sources.csv_lines import (
    CORRUPT,
    csv_fields,
    non_blank_lines,
    parsed_once,
    validate_typed,
)

INT_FIELDS = ["IssuerId", "IssuerId2", "custnum"]
DATE_FIELDS = ["BusinessDate"]

CURATED_COLUMNS = [
    "BusinessDate",
    "stcd",
    "srcnm",
    "NetworkName",
    "NetworkURL",
    "custnum",
    "MarketCoverage",
    "issueridcomposite",
    "sysdt",
    "systs",
]

CURATED_DDL = (
    "BusinessDate DATE, stcd STRING, srcnm STRING, NetworkName STRING, NetworkURL STRING, custnum INT, "
    "MarketCoverage STRING, issueridcomposite STRING, sysdt DATE, systs TIMESTAMP"
)

KPI_KEYS = ["statedesc", "protocol", "profession"]


def _plan_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "plan_lines")


def _member_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "member_lines")


def _as_of(as_of: dt.datetime | None) -> dt.datetime:
    return as_of or dt.datetime.now(dt.timezone.utc)


# ---------------------------------------------------------------- typed read


def parse_plan_lines(lines: DataFrame, spread: int | None = None) -> DataFrame:
    """Non-blank plan lines (one trailing CR dropped) with string fields and the first failed check.

    ``spread`` deals the lines over so many tasks first, for a small table that arrives as one split.
    """
    nb = non_blank_lines(lines.repartition(spread) if spread else lines, strip_cr=True)
    parsed = parsed_once(nb, csv_fields("line", PLAN_FIELDS, flag_width=True), "source_file", "line_no", "line")
    return parsed.withColumn("reason", validate_typed(parsed, INT_FIELDS, DATE_FIELDS))


def typed_of(lines: DataFrame) -> DataFrame:
    """Lines that parse with the declared schema, typed: ``source_file, line_no`` and ten columns."""
    ok = parse_plan_lines(lines).where(F.col("reason").isNull())
    typed = []
    for name in PLAN_FIELDS:
        if name in INT_FIELDS:
            typed.append(parse_int32(name).alias(name))
        elif name in DATE_FIELDS:
            typed.append(parse_ymd_date(name).alias(name))
        else:
            typed.append(F.col(name))
    return ok.select("source_file", "line_no", *typed)


def read_plan_files_typed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed rows straight from plan CSV files (any number of files, one scan)."""
    return typed_of(read_lines(spark, paths))


def read_plans_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed plan rows; lines that do not parse are dropped silently."""
    return typed_of(_plan_lines(spark, root))


def typed_plan_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line the typed read drops, with its first failed check, written apart."""
    rejects = (
        parse_plan_lines(_plan_lines(spark, root))
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "line", "reason")
        .drop(CORRUPT)
    )
    out = run_dir(spark, "typed_plan_rejects")
    write_parquet(rejects, out)
    return spark.read.parquet(out)


def without_surplus_fields(line: str, width: int) -> Column:
    """A CSV line less the empty fields at its end, as long as it has more than ``width`` fields."""
    text = F.regexp_replace(line, r'(?<![^,])""(?![^,])', "")
    separators = F.regexp_replace(text, r'(?<![^,])"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    surplus = F.length(separators) - F.length(F.replace(separators, F.lit(","))) + 1 - width
    empty = F.length(text) - F.length(F.rtrim(text, F.lit(",")))
    return F.left(text, F.length(text) - F.greatest(F.lit(0), F.least(surplus, empty)))


def recover_rejects(rejects: DataFrame, out_dir: str) -> DataFrame:
    """Quarantined plan lines that are whole records once quotes and surplus commas are minded.

    A line counts as one if it has ten fields then, both issuer ids, and integers and a date that the
    typed read accepts. Returns ``source``, ``line_no`` and the ten fields as text, an empty field as
    empty text. The other rejects are written to ``lost`` under ``out_dir``, those recovered to
    ``recovered``; both are replaced.
    """
    fields = csv_fields("line", PLAN_FIELDS, flag_width=True)
    parsed = parsed_once(rejects.withColumn("line", without_surplus_fields("raw_line", len(PLAN_FIELDS))), fields, *rejects.columns)
    whole = validate_typed(parsed, INT_FIELDS, DATE_FIELDS).isNull() & F.col("IssuerId").isNotNull() & F.col("IssuerId2").isNotNull()
    judged = cache_shared(parsed.withColumn("whole", whole))
    write_json(judged.where("not whole").select(*rejects.columns), f"{out_dir}/lost", partition_by="source")
    write_parquet(
        judged.where("whole").select("source", "line_no", *[F.coalesce(f, F.lit("")).alias(f) for f in PLAN_FIELDS]),
        f"{out_dir}/recovered",
    )
    judged.unpersist()
    return rejects.sparkSession.read.parquet(f"{out_dir}/recovered")


def recover_plan_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Plan records that only a quoted comma or surplus trailing commas had sent to quarantine."""
    rejects = cache_shared(rejects_of(records_of(_plan_lines(spark, root))))
    recovered = recover_rejects(rejects, run_dir(spark, "recover_plan_rejects"))
    rejects.unpersist()
    return recovered


# ---------------------------------------------------------------- curation


def curate(typed: DataFrame, as_of: dt.datetime, scrub: bool = True) -> DataFrame:
    """Renamed, keyed, stamped and complete plan rows, in the curated column order.

    ``issueridcomposite`` joins the two ids with no separator. ``sysdt`` and
    ``systs`` hold the one ``as_of`` of the run. Rows with a NULL in any
    remaining column are dropped before the optional network-name scrub.
    """
    stamp = F.lit(as_of).cast("timestamp")
    curated = typed.select(
        "BusinessDate",
        F.col("StateCode").alias("stcd"),
        F.col("SourceName").alias("srcnm"),
        "NetworkName",
        "NetworkURL",
        "custnum",
        "MarketCoverage",
        composite_key("IssuerId", "IssuerId2").alias("issueridcomposite"),
        F.to_date(stamp).alias("sysdt"),
        stamp.alias("systs"),
    ).na.drop(how="any")
    if scrub:
        curated = curated.withColumn("NetworkName", scrub_special_chars("NetworkName"))
    return curated


def curate_plans(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Curated plan rows with scrubbed network names."""
    return curate(read_plans_typed(spark, root), _as_of(as_of))


def select_by_type(df: DataFrame, dtype: str) -> DataFrame:
    """All columns of one Spark type (such as 'string', 'int', 'date'), in their order."""
    return df.select(*[f.name for f in df.schema.fields if f.dataType.simpleString() == dtype])


def select_columns_by_type(spark: SparkSession, root: str, dtype: str = "string") -> DataFrame:
    """The curated columns of one data type."""
    return select_by_type(curate_plans(spark, root), dtype)


def network_name_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw network names with their scrubbed form and how many plan rows use them."""
    typed = read_plans_typed(spark, root).where(F.col("NetworkName").isNotNull())
    return (
        typed.groupBy(F.col("NetworkName").alias("network_name"))
        .agg(F.count(F.lit(1)).alias("plan_rows"))
        .select("network_name", scrub_special_chars("network_name").alias("scrubbed"), "plan_rows")
    )


def issuer_network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per issuer: plan rows, networks, states, mismatched second ids and the date range."""
    typed = read_plans_typed(spark, root).where(F.col("IssuerId").isNotNull())
    return typed.groupBy("IssuerId").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_distinct("NetworkName").alias("networks"),
        F.count_distinct("StateCode").alias("states"),
        F.count_if(F.col("IssuerId2").isNotNull() & (F.col("IssuerId2") != F.col("IssuerId"))).alias("mismatched"),
        F.min("BusinessDate").alias("first_date"),
        F.max("BusinessDate").alias("last_date"),
    )


def plan_state_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Curated plans, issuers and customers per state code and business date."""
    cur = curate_plans(spark, root)
    return cur.groupBy("stcd", "BusinessDate").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_distinct("issueridcomposite").alias("issuers"),
        F.count_distinct("custnum").alias("customers"),
    )


# ---------------------------------------------------------------- enrichment


def enrich(curated: DataFrame, states: DataFrame, customers: DataFrame) -> DataFrame:
    """Plans joined to states on the exact code and to customers on the integer id.

    Both lookups are size-checked broadcasts: the plan side, where one state
    code or one customer can hold a large share of the rows, is never
    shuffled by those keys when the lookups fit; beyond the limit the shuffle
    join relies on adaptive skew handling.
    """
    st = states.select(F.col("stated").alias("stcd"), "stated", "statedesc").where(F.col("stcd").isNotNull())
    cu = customers.select(
        parse_int32("custid").alias("custnum"), "custid", "age", "profession"
    ).where(F.col("custnum").isNotNull())
    joined = lookup_join(curated, st, "stcd", "inner")
    joined = lookup_join(joined, cu, "custnum", "inner")
    return joined.select(
        "custid",
        "BusinessDate",
        F.year("BusinessDate").alias("yr"),
        F.dayofmonth("BusinessDate").alias("mth"),
        "NetworkURL",
        classify_protocol("NetworkURL").alias("protocol"),
        "statedesc",
        "stated",
        "age",
        "profession",
    )


def enriched_of(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    plans = curate(read_plans_typed(spark, root), _as_of(as_of), scrub=False)
    members = _member_lines(spark, root)
    return enrich(plans, states_of(members), customers_of(members))


def enrich_plans(spark: SparkSession, root: str) -> DataFrame:
    """Enriched plans, as published in Parquet files of a good size: a single one while they are few."""
    out = run_dir(spark, "enrich_plans")
    write_parquet(compacted(enriched_of(spark, root)), out)
    return spark.read.parquet(out)


def kpi_of(enriched: DataFrame, keys: list[str] = KPI_KEYS) -> DataFrame:
    """Mean numeric age and count of set ages per state, protocol and profession."""
    return enriched.groupBy(*keys).agg(
        F.avg(parse_decimal("age")).alias("avg_age"), F.count("age").alias("count_age")
    ).select("avg_age", "count_age", *keys)


def age_kpi(spark: SparkSession, root: str) -> DataFrame:
    return kpi_of(enriched_of(spark, root))


def kpi_with_protocol_seqno(spark: SparkSession, root: str) -> DataFrame:
    """The KPI with a running number per protocol, by count descending."""
    order = Window.partitionBy("protocol").orderBy(
        F.col("count_age").desc(), F.col("statedesc").asc_nulls_first(), F.col("profession").asc_nulls_first()
    )
    kpi = age_kpi(spark, root)
    # KPI rows are bounded by states x protocols x professions, so three window
    # partitions (one per protocol) stay small however many plans there are.
    return kpi.select(F.row_number().over(order).cast("int").alias("seqno"), *kpi.columns)


def second_oldest_profession(spark: SparkSession, root: str) -> DataFrame:
    """Per state and protocol, the professions with the second highest average age."""
    kpi = age_kpi(spark, root).where(F.col("avg_age").isNotNull())
    rank = F.dense_rank().over(Window.partitionBy("statedesc", "protocol").orderBy(F.col("avg_age").desc()))
    return kpi.withColumn("__rank", rank).where(F.col("__rank") == 2).drop("__rank")


def protocol_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each URL protocol among a state's enriched plans."""
    counts = enriched_of(spark, root).groupBy("statedesc", "protocol").agg(F.count(F.lit(1)).alias("plans"))
    total = F.sum("plans").over(Window.partitionBy("statedesc"))
    return counts.select("statedesc", "protocol", "plans", (F.col("plans") / total).alias("share"))


def orphan_plan_references(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows that lose their state or customer in the enrichment joins."""
    members = _member_lines(spark, root)
    plans = curate_plans(spark, root)
    state_keys = (
        states_of(members)
        .select(F.col("stated").alias("stcd"))
        .where(F.col("stcd").isNotNull())
        .distinct()
        .withColumn("__state", F.lit(True))
    )
    cust_keys = (
        customers_of(members)
        .select(parse_int32("custid").alias("custnum"))
        .where(F.col("custnum").isNotNull())
        .distinct()
        .withColumn("__customer", F.lit(True))
    )
    flagged = lookup_join(plans, state_keys, "stcd", "left")
    flagged = lookup_join(flagged, cust_keys, "custnum", "left")
    return flagged.select(
        "stcd",
        "custnum",
        "issueridcomposite",
        "BusinessDate",
        F.col("__state").isNull().alias("missing_state"),
        F.col("__customer").isNull().alias("missing_customer"),
    ).where(F.col("missing_state") | F.col("missing_customer"))


def approx_age_quantiles_by_state(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of numeric customer age per state.

    ``percentile_approx`` keeps a bounded quantile sketch per group, so the
    rank error stays below ``rows / accuracy`` however many rows a state has.
    """
    ages = enriched_of(spark, root).select("statedesc", parse_decimal("age").alias("age_num"))
    q = ages.where(F.col("age_num").isNotNull()).groupBy("statedesc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("age_num", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("statedesc", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_customers_per_state(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Plans per state and a HyperLogLog estimate of its distinct customers."""
    e = enriched_of(spark, root)
    return e.groupBy("statedesc").agg(
        F.count(F.lit(1)).alias("plans"), F.approx_count_distinct("custid", rsd).alias("approx_customers")
    )


# ---------------------------------------------------------------- publication


def curated_table_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows written to a comma-delimited external table and read back unchanged."""
    as_of = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    folder = run_dir(spark, "curated_table_round_trip")
    location, name = f"{folder}/table", f"skein_curated_{folder.rpartition('/')[2]}"
    create_external_table(spark, name, CURATED_DDL, location)
    overwrite_table(curate(read_plans_typed(spark, root), as_of), name)
    return spark.table(name)


def curate_and_report(
    spark: SparkSession,
    plan_lines: DataFrame,
    member_lines: DataFrame,
    out_dir: str,
    as_of: dt.datetime | None = None,
    database: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = "age_kpi",
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Whole curation job: typed load, curation, four publications, enrichment and the KPI export.

    Publishes under ``out_dir``: curated rows as JSON lines (``curated_json``)
    and as '~'-delimited text with a header (``curated_csv``); a delimited
    external table ``<database>.curated_plans`` (created if absent, then
    overwritten) and a managed table ``<database>.curated_plans_managed``
    (replaced); the enriched rows in few Parquet files (``enriched``). The KPI
    rows are appended to ``jdbc_table`` at ``jdbc_url``; without a URL they
    are appended to Parquet under ``kpi_export``, so a rerun appends again in
    both cases. One ``as_of`` stamps every output. Returns the KPI.

    Without a ``database`` the tables go to one that belongs to ``out_dir``. A
    given one has to lie in ``out_dir``, so that no run changes another's tables.
    """
    database = database or f"skein_curation_{hashlib.sha256(out_dir.encode()).hexdigest()[:12]}"
    as_of = _as_of(as_of)
    typed = typed_of(plan_lines)
    # Curated rows feed five outputs: keep them instead of parsing the files five times.
    unscrubbed = cache_shared(curate(typed, as_of, scrub=False))
    curated = unscrubbed.withColumn("NetworkName", scrub_special_chars("NetworkName"))

    write_json(curated, f"{out_dir}/curated_json")
    write_delimited(curated, f"{out_dir}/curated_csv", sep="~", header=True)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out_dir}/warehouse'")
    stored = spark.catalog.getDatabase(database).locationUri
    if not urlsplit(stored).path.endswith(urlsplit(f"{out_dir}/warehouse").path):
        raise ValueError(f"database {database} lies in {stored}, not in {out_dir}")
    create_external_table(spark, f"{database}.curated_plans", CURATED_DDL, f"{out_dir}/curated_table")
    overwrite_table(curated, f"{database}.curated_plans")
    save_managed_table(curated, f"{database}.curated_plans_managed")

    enriched = enrich(unscrubbed, states_of(member_lines), customers_of(member_lines))
    write_parquet(kpi_of(enriched), f"{out_dir}/kpi")
    kpi = spark.read.parquet(f"{out_dir}/kpi")
    if jdbc_url:
        write_jdbc(kpi, jdbc_url, jdbc_table, jdbc_properties)
    else:
        kpi.write.mode("append").parquet(f"{out_dir}/kpi_export")
    write_parquet(compacted(enriched), f"{out_dir}/enriched")
    unscrubbed.unpersist()
    return kpi


def curate_and_report_files(
    spark: SparkSession,
    plan_paths: str | list[str],
    member_paths: str | list[str],
    out_dir: str,
    as_of: dt.datetime | None = None,
    **publish: str,
) -> DataFrame:
    """The curation job over plan CSV files and member files at the given paths."""
    return curate_and_report(
        spark, read_lines(spark, plan_paths), read_lines(spark, member_paths), out_dir, as_of, **publish
    )


def run_curate_and_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole curation job into a fresh folder and return the KPI rows."""
    return curate_and_report(
        spark, _plan_lines(spark, root), _member_lines(spark, root), run_dir(spark, "curate_and_report")
    )



def plans_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per customer among enriched plans: plan rows, distinct states and protocols, and the date range.

    A customer referenced by most files is partially aggregated map-side, so
    it never sends all its rows to one task.
    """
    e = enriched_of(spark, root)
    return e.groupBy("custid").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_distinct("statedesc").alias("states"),
        F.count_distinct("protocol").alias("protocols"),
        F.min("BusinessDate").alias("first_date"),
        F.max("BusinessDate").alias("last_date"),
    )
