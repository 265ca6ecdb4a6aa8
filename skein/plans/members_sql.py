"""Result SQL (DuckDB dialect) stating what the member-file queries return.

CSV fields are taken with a tokenizer that splits at commas outside double
quotes and strips the enclosing quotes, which is how the Spark CSV reader
treats the member and plan lines.
"""

# Every member line with its five CSV fields (NULL when empty or missing) and its kind.
MEMBER_CTE = r"""
WITH ml AS (
  SELECT source_file, line_no, line,
         NOT regexp_matches(line, '[^\x00-\x20]') AS blank,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                        lambda f: nullif(CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                              THEN f[2:-2] ELSE f END, '')) AS f
  FROM member_lines
), mk AS (
  SELECT source_file, line_no, line, f[1] AS c0, f[2] AS c1, f[3] AS c2, f[4] AS c3, f[5] AS c4,
         CASE WHEN blank THEN 'blank'
              WHEN f[1] IS NOT NULL AND f[2] IS NOT NULL AND f[3] IS NOT NULL AND f[4] IS NOT NULL
                   AND f[5] IS NOT NULL THEN 'customer'
              WHEN f[3] IS NULL AND f[4] IS NULL AND f[5] IS NULL THEN 'state' END AS kind
  FROM ml
), routed AS (
  SELECT kind, source_file, line_no,
         CASE WHEN kind = 'customer' THEN c0 END AS custid,
         CASE WHEN kind = 'customer' THEN c1 END AS fname,
         CASE WHEN kind = 'customer' THEN c2 END AS lname,
         CASE WHEN kind = 'customer' THEN c3 END AS age,
         CASE WHEN kind = 'customer' THEN c4 END AS profession,
         CASE WHEN kind = 'state' THEN c0 END AS stated,
         CASE WHEN kind = 'state' THEN c1 END AS statedesc
  FROM mk WHERE kind IN ('customer', 'state')
), customers AS (
  SELECT source_file, line_no, custid, fname, lname, age, profession FROM routed WHERE kind = 'customer'
), states AS (
  SELECT source_file, line_no, stated, statedesc FROM routed WHERE kind = 'state'
)
"""

# Text trimmed of spaces and read as a decimal number, else NULL.
DECIMAL_AGE = r"""CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                 THEN CAST(trim(age) AS DOUBLE) END"""

ROUTE_MEMBER_LINES_BY_NULLS_SQL = MEMBER_CTE + "SELECT * FROM routed"

ROUTE_MEMBER_LINES_BY_ARITY_SQL = r"""
WITH a AS (
  SELECT source_file, line_no, line, regexp_replace(line, ',+$', '') AS stripped FROM member_lines
), n AS (
  SELECT source_file, line_no,
         CAST(CASE WHEN stripped = '' AND contains(line, ',') THEN 0 ELSE len(string_split(stripped, ',')) END
              AS INTEGER) AS field_count
  FROM a
)
SELECT source_file, line_no, field_count,
       CASE field_count WHEN 5 THEN 'customer' WHEN 2 THEN 'state' ELSE 'neither' END AS route
FROM n
"""

CUSTOMER_AGE_BY_PROFESSION_SQL = MEMBER_CTE + f"""
, c AS (SELECT profession, {DECIMAL_AGE} AS age_num FROM customers)
SELECT profession, count(*) AS customers, count(age_num) AS numeric, count(*) - count(age_num) AS unreadable,
       avg(age_num) AS avg_age, min(age_num) AS min_age, max(age_num) AS max_age
FROM c GROUP BY profession
"""

CUSTOMER_DIMENSION_CONFLICTS_SQL = MEMBER_CTE + """
SELECT custid, count(*) AS lines, count(DISTINCT (fname, lname, age, profession)) AS variants,
       count(DISTINCT (fname, lname, age, profession)) > 1 AS conflicting
FROM customers GROUP BY custid HAVING count(*) > 1
"""

MEMBER_FILE_QUALITY_REPORT_SQL = MEMBER_CTE + """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'customer') AS customers,
       count(*) FILTER (WHERE kind = 'state') AS states,
       count(*) FILTER (WHERE kind IS NULL) AS neither,
       count(*) - count(DISTINCT line) AS repeated_lines
FROM mk GROUP BY source_file
"""
