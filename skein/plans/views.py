"""Curated plans, customers and states by name for analysts who write SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import register_scrub_function
from skein.operators.relational import sql_over_views
from skein.plans.curation import curate, read_plans_typed
from skein.plans.members import CUSTOMER_FIELDS, STATE_FIELDS
from skein.sources.csv_lines import read_positional_csv

SCRUB = "remspecialcharudf"

# Every plan with its state and customer, and the network name with and without special characters.
DEFAULT_SQL = f"""
SELECT p.BusinessDate, year(p.BusinessDate) AS yr, dayofmonth(p.BusinessDate) AS mth, p.stcd, p.srcnm, p.NetworkName,
       {SCRUB}(p.NetworkName) AS cleannetworkname, p.NetworkURL,
       CASE WHEN startswith(p.NetworkURL, 'https') THEN 'secured' WHEN startswith(p.NetworkURL, 'http') THEN 'non secured'
            ELSE 'no protocol' END AS protocol,
       p.custnum, p.MarketCoverage, p.issueridcomposite, p.sysdt, p.systs, s.statedesc, c.age, c.profession
FROM insureview p JOIN statesview s ON s.stated = p.stcd JOIN custview c ON c.custid RLIKE '^[+-]?[0-9]+$' AND try_cast(c.custid AS INT) = p.custnum"""


def query_plan_views(
    spark: SparkSession,
    root: str,
    member_paths: str | list[str],
    sql: str = DEFAULT_SQL,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Run ``sql`` over the views ``insureview``, ``custview`` and ``statesview``.

    They hold the curated plans of ``root/plan_lines`` with their network names
    as delivered, and the customers and states of the member files. The function ``remspecialcharudf``
    scrubs a name. Views and function live in a session of their own, so those
    of the caller stay as they are.
    """
    spark = spark.newSession()
    members = read_positional_csv(spark, member_paths, len(CUSTOMER_FIELDS))
    fields = [F.col(c) for c in members.columns]
    customers = members.na.drop().toDF(*CUSTOMER_FIELDS)
    states = members.where(fields[2].isNull() & fields[3].isNull() & fields[4].isNull())
    register_scrub_function(spark, SCRUB)
    plans = curate(read_plans_typed(spark, root), as_of or dt.datetime.now(dt.timezone.utc), scrub=False)
    return sql_over_views(
        spark, sql, insureview=plans, custview=customers, statesview=states.select(*fields[:2]).toDF(*STATE_FIELDS)
    )
