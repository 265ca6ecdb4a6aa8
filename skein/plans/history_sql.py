"""Result SQL (DuckDB) for the queries of ``skein.plans.history``."""

from skein.plans.cleansing_sql import MERGED_PLAN_RECORDS_SQL
from skein.plans.curation_sql import BASE
from skein.plans.members_sql import DECIMAL_AGE, ROUTE_MEMBER_LINES_BY_NULLS_SQL

VERSIONS = f"""
lines AS (
  SELECT r.*, d.load_date
  FROM ({ROUTE_MEMBER_LINES_BY_NULLS_SQL.replace("member_lines", "member_deliveries")}) r
  JOIN (SELECT DISTINCT source_file, line_no, load_date FROM member_deliveries) d USING (source_file, line_no)
  WHERE r.kind = 'customer'
), daily AS (
  SELECT * FROM lines
  QUALIFY row_number() OVER (PARTITION BY custid, load_date ORDER BY source_file DESC, line_no DESC) = 1
), changes AS (
  SELECT *, (fname, lname, age, profession) AS details FROM daily
  QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY custid ORDER BY load_date NULLS FIRST)
), versions AS (
  SELECT custid, fname, lname, age, profession, load_date AS valid_from,
         lead(load_date) OVER (PARTITION BY custid ORDER BY load_date NULLS FIRST) AS valid_to
  FROM changes
)"""

CUSTOMER_HISTORY_SQL = f"WITH {VERSIONS} SELECT *, valid_to IS NULL AS is_current FROM versions"

PLAN_RECORD_CHANGES_SQL = f"""
WITH records AS (
  SELECT * FROM ({MERGED_PLAN_RECORDS_SQL}) WHERE BusinessDate IN ('2019-10-01', '2019-10-02')
), found AS (
  SELECT DISTINCT IssuerId, NetworkName, BusinessDate, 'StateCode' AS field, StateCode AS value FROM records
  UNION ALL SELECT DISTINCT IssuerId, NetworkName, BusinessDate, 'NetworkURL', NetworkURL FROM records
  UNION ALL SELECT DISTINCT IssuerId, NetworkName, BusinessDate, 'MarketCoverage', MarketCoverage FROM records
), networks AS (
  SELECT IssuerId, NetworkName, count(DISTINCT BusinessDate) = 2 AS in_both FROM records GROUP BY ALL
)
SELECT IssuerId, NetworkName, field, value,
       CASE max(BusinessDate) WHEN '2019-10-02' THEN 'added' ELSE 'removed' END AS change, any_value(in_both) AS in_both
FROM found JOIN networks USING (IssuerId, NetworkName)
GROUP BY IssuerId, NetworkName, field, value HAVING count(*) = 1"""

KPI_DAILY_HISTORY_SQL = (
    BASE
    + f""", daily AS (
  SELECT BusinessDate, statedesc, protocol, profession, avg({DECIMAL_AGE}) AS avg_age, count(age) AS count_age
  FROM enriched GROUP BY ALL
), dates AS (
  SELECT BusinessDate, lag(BusinessDate) OVER (ORDER BY BusinessDate) AS date_before
  FROM (SELECT DISTINCT BusinessDate FROM daily)
)
SELECT d.*, CASE WHEN date_before IS NOT NULL THEN d.count_age - coalesce(e.count_age, 0) END AS count_change
FROM daily d JOIN dates USING (BusinessDate)
LEFT JOIN daily e ON e.BusinessDate = date_before AND e.statedesc IS NOT DISTINCT FROM d.statedesc
  AND e.protocol IS NOT DISTINCT FROM d.protocol AND e.profession IS NOT DISTINCT FROM d.profession"""
)
