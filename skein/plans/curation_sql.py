"""Result SQL (DuckDB dialect) stating what the typed-read, curation and KPI queries return.

The load stamp depends on the run, so queries returning ``sysdt``/``systs``
take it from a ``{as_of}`` placeholder that tests fill with a fixed time.
"""

from skein.plans.cleansing_sql import MERGED_PLAN_RECORDS_SQL, PLAN_FRAME_CTE
from skein.plans.members_sql import DECIMAL_AGE, MEMBER_CTE

# Plan lines parsed as CSV, with the first failed check of each non-blank line.
TYPED_CTE = r"""
, pl AS (
  SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS line FROM plan_lines
), pt AS (
  SELECT source_file, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                        lambda f: nullif(CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                              THEN f[2:-2] ELSE f END, '')) AS f
  FROM pl WHERE regexp_matches(line, '[^\x00-\x20]')
), pv AS (
  SELECT source_file, line_no, line, f,
         CASE WHEN len(f) <> 10 THEN 'field_count'
              WHEN NOT ((f[1] IS NULL OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
                    AND (f[2] IS NULL OR (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))
                    AND (f[8] IS NULL OR (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL)))
                   THEN 'bad_integer'
              WHEN NOT (f[3] IS NULL OR (regexp_full_match(f[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                          AND try_strptime(f[3], '%Y-%m-%d') IS NOT NULL))
                   THEN 'bad_date'
         END AS reason
  FROM pt
), typed AS (
  SELECT source_file, line_no,
         CAST(f[1] AS INTEGER) AS IssuerId, CAST(f[2] AS INTEGER) AS IssuerId2,
         CAST(strptime(f[3], '%Y-%m-%d') AS DATE) AS BusinessDate,
         f[4] AS StateCode, f[5] AS SourceName, f[6] AS NetworkName, f[7] AS NetworkURL,
         CAST(f[8] AS INTEGER) AS custnum, f[9] AS MarketCoverage, f[10] AS DentalOnlyPlan
  FROM pv WHERE reason IS NULL
), curated_raw AS (
  SELECT BusinessDate, StateCode AS stcd, SourceName AS srcnm, NetworkName, NetworkURL, custnum, MarketCoverage,
         CAST(IssuerId AS VARCHAR) || CAST(IssuerId2 AS VARCHAR) AS issueridcomposite
  FROM typed
  WHERE BusinessDate IS NOT NULL AND StateCode IS NOT NULL AND SourceName IS NOT NULL AND NetworkName IS NOT NULL
    AND NetworkURL IS NOT NULL AND custnum IS NOT NULL AND MarketCoverage IS NOT NULL
    AND IssuerId IS NOT NULL AND IssuerId2 IS NOT NULL
), curated AS (
  SELECT BusinessDate, stcd, srcnm, regexp_replace(NetworkName, '[\x20-\x3F\[\]_]', '', 'g') AS NetworkName,
         NetworkURL, custnum, MarketCoverage, issueridcomposite
  FROM curated_raw
), cust_keyed AS (
  SELECT *, CASE WHEN regexp_full_match(custid, '[+-]?[0-9]+') THEN TRY_CAST(custid AS INTEGER) END
            AS custid_int
  FROM customers
), enriched AS (
  SELECT c.custid, p.BusinessDate, CAST(year(p.BusinessDate) AS INTEGER) AS yr,
         CAST(dayofmonth(p.BusinessDate) AS INTEGER) AS mth, p.NetworkURL,
         CASE WHEN starts_with(p.NetworkURL, 'https') THEN 'secured'
              WHEN starts_with(p.NetworkURL, 'http') THEN 'non secured' ELSE 'no protocol' END AS protocol,
         s.statedesc, s.stated, c.age, c.profession
  FROM curated_raw p
  JOIN states s ON p.stcd = s.stated
  JOIN cust_keyed c ON p.custnum = c.custid_int
), kpi AS (
  SELECT avg(""" + DECIMAL_AGE + """) AS avg_age, count(age) AS count_age, statedesc, protocol, profession
  FROM enriched GROUP BY statedesc, protocol, profession
)
"""

BASE = MEMBER_CTE + TYPED_CTE

READ_PLANS_TYPED_SQL = BASE + "SELECT * FROM typed"

TYPED_PLAN_REJECTS_SQL = BASE + "SELECT source_file, line_no, line, reason FROM pv WHERE reason IS NOT NULL"

CURATE_PLANS_SQL_TEMPLATE = BASE + """
SELECT *, CAST(TIMESTAMP '{as_of}' AS DATE) AS sysdt, TIMESTAMP '{as_of}' AS systs FROM curated
"""

SELECT_COLUMNS_BY_TYPE_SQL = BASE + """
SELECT stcd, srcnm, NetworkName, NetworkURL, MarketCoverage, issueridcomposite FROM curated
"""

NETWORK_NAME_CATALOG_SQL = BASE + r"""
SELECT NetworkName AS network_name, regexp_replace(NetworkName, '[\x20-\x3F\[\]_]', '', 'g') AS scrubbed,
       count(*) AS plan_rows
FROM typed WHERE NetworkName IS NOT NULL GROUP BY NetworkName
"""

ISSUER_NETWORK_SUMMARY_SQL = BASE + """
SELECT IssuerId, count(*) AS plans, count(DISTINCT NetworkName) AS networks, count(DISTINCT StateCode) AS states,
       count(*) FILTER (WHERE IssuerId2 IS NOT NULL AND IssuerId2 <> IssuerId) AS mismatched,
       min(BusinessDate) AS first_date, max(BusinessDate) AS last_date
FROM typed WHERE IssuerId IS NOT NULL GROUP BY IssuerId
"""

PLAN_STATE_DATE_COVERAGE_SQL = BASE + """
SELECT stcd, BusinessDate, count(*) AS plans, count(DISTINCT issueridcomposite) AS issuers,
       count(DISTINCT custnum) AS customers
FROM curated GROUP BY stcd, BusinessDate
"""

ENRICH_PLANS_SQL = BASE + "SELECT * FROM enriched"

AGE_KPI_SQL = BASE + "SELECT * FROM kpi"

KPI_WITH_PROTOCOL_SEQNO_SQL = BASE + """
SELECT CAST(row_number() OVER (PARTITION BY protocol
                               ORDER BY count_age DESC, statedesc ASC NULLS FIRST, profession ASC NULLS FIRST)
            AS INTEGER) AS seqno, *
FROM kpi
"""

SECOND_OLDEST_PROFESSION_SQL = BASE + """
SELECT avg_age, count_age, statedesc, protocol, profession FROM (
  SELECT *, dense_rank() OVER (PARTITION BY statedesc, protocol ORDER BY avg_age DESC) AS r
  FROM kpi WHERE avg_age IS NOT NULL
) WHERE r = 2
"""

PROTOCOL_SHARE_BY_STATE_SQL = BASE + """
SELECT statedesc, protocol, count(*) AS plans,
       count(*) / sum(count(*)) OVER (PARTITION BY statedesc) AS share
FROM enriched GROUP BY statedesc, protocol
"""

ORPHAN_PLAN_REFERENCES_SQL = BASE + """
SELECT stcd, custnum, issueridcomposite, BusinessDate,
       NOT EXISTS (SELECT 1 FROM states s WHERE s.stated = p.stcd) AS missing_state,
       NOT EXISTS (SELECT 1 FROM cust_keyed c WHERE c.custid_int = p.custnum) AS missing_customer
FROM curated p
WHERE NOT EXISTS (SELECT 1 FROM states s WHERE s.stated = p.stcd)
   OR NOT EXISTS (SELECT 1 FROM cust_keyed c WHERE c.custid_int = p.custnum)
"""

PLANS_PER_CUSTOMER_SQL = BASE + """
SELECT custid, count(*) AS plans, count(DISTINCT statedesc) AS states, count(DISTINCT protocol) AS protocols,
       min(BusinessDate) AS first_date, max(BusinessDate) AS last_date
FROM enriched GROUP BY custid
"""

# Quarantined lines split with quotes minded; past the tenth field only empty ones may follow.
RECOVER_PLAN_REJECTS_SQL = PLAN_FRAME_CTE + r"""
, parsed AS (
  SELECT source, line_no,
         list_transform(regexp_extract_all(',' || raw_line, ',("[^"]*"|[^,]*)', 1),
                        lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN f[2:-2] ELSE f END) AS f
  FROM rejects
)
SELECT source, line_no, f[1] AS IssuerId, f[2] AS IssuerId2, f[3] AS BusinessDate, f[4] AS StateCode, f[5] AS SourceName,
       f[6] AS NetworkName, f[7] AS NetworkURL, f[8] AS custnum, f[9] AS MarketCoverage, f[10] AS DentalOnlyPlan
FROM parsed
WHERE len(f) >= 10 AND len(list_filter(f[11:], lambda x: x <> '')) = 0
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND (f[8] = '' OR (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL))
  AND (f[3] = '' OR (regexp_full_match(f[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(f[3], '%Y-%m-%d') IS NOT NULL))
"""

_INTEGER = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END"

MIGRATE_PLAN_SCHEMA_SQL = f"""
WITH fitted AS (
  SELECT *, {_INTEGER.format("IssuerId")} AS i1, {_INTEGER.format("IssuerId2")} AS i2, {_INTEGER.format("custnum")} AS c,
         CASE WHEN regexp_full_match(BusinessDate, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
              THEN CAST(try_strptime(BusinessDate, '%Y-%m-%d') AS DATE) END AS d
  FROM ({MERGED_PLAN_RECORDS_SQL})
)
SELECT source_file, line_no, i1 AS IssuerId, i2 AS IssuerId2, d AS BusinessDate, nullif(StateCode, '') AS StateCode,
       nullif(SourceName, '') AS SourceName, nullif(NetworkName, '') AS NetworkName, nullif(NetworkURL, '') AS NetworkURL,
       c AS custnum, nullif(MarketCoverage, '') AS MarketCoverage, nullif(DentalOnlyPlan, '') AS DentalOnlyPlan,
       list_filter([CASE WHEN IssuerId <> '' AND i1 IS NULL THEN 'IssuerId' END, CASE WHEN IssuerId2 <> '' AND i2 IS NULL THEN 'IssuerId2' END,
                    CASE WHEN BusinessDate <> '' AND d IS NULL THEN 'BusinessDate' END,
                    CASE WHEN custnum <> '' AND c IS NULL THEN 'custnum' END], lambda f: f IS NOT NULL) AS unfit
FROM fitted
"""
