"""Result SQL (DuckDB dialect) stating what the cleansing queries return.

Each constant reads the ``plan_lines`` view and states one query's result
independently of the Spark plan; tests compare the two row for row.
"""

# Lines with one trailing CR dropped, annotated with header, footer and blank roles.
PLAN_FRAME_CTE = r"""
WITH l AS (
  SELECT source_file, line_no, line AS raw, regexp_replace(line, '\r$', '') AS line FROM plan_lines
), h AS (
  SELECT source_file, min(line) AS header FROM l WHERE line_no = 0 GROUP BY source_file
), m AS (
  SELECT l.*, h.header, coalesce(l.line = h.header, false) AS is_header
  FROM l LEFT JOIN h USING (source_file)
), f AS (
  SELECT source_file, max(line_no) AS footer_no FROM m WHERE NOT is_header GROUP BY source_file
), k AS (
  SELECT m.*, (NOT m.is_header AND coalesce(m.line_no = f.footer_no, false)) AS is_footer
  FROM m LEFT JOIN f USING (source_file)
), marked AS (
  SELECT k.*,
         (NOT is_header AND NOT is_footer AND NOT regexp_matches(line, '[^\x00-\x20]')) AS is_blank,
         (NOT is_header AND NOT is_footer AND regexp_matches(line, '[^\x00-\x20]')) AS is_data
  FROM k
), framed AS (
  SELECT source_file, line_no, line FROM marked WHERE is_data
), split AS (
  SELECT source_file, line_no, line, string_split(line, ',') AS fields, len(string_split(line, ',')) AS field_count
  FROM framed
), merged AS (
  SELECT source_file, line_no,
         fields[1] AS IssuerId, fields[2] AS IssuerId2, fields[3] AS BusinessDate, fields[4] AS StateCode,
         fields[5] AS SourceName, fields[6] AS NetworkName, fields[7] AS NetworkURL, fields[8] AS custnum,
         fields[9] AS MarketCoverage, fields[10] AS DentalOnlyPlan
  FROM split WHERE field_count = 10 AND fields[1] <> '' AND fields[2] <> ''
), rejects AS (
  SELECT regexp_replace(source_file, '\.csv$', '') AS source, line_no, CAST(field_count AS INTEGER) AS field_count,
         fields[1] AS first_field, line AS raw_line
  FROM split WHERE field_count <> 10
), distinct_records AS (
  SELECT DISTINCT IssuerId, IssuerId2, BusinessDate, StateCode, SourceName, NetworkName, NetworkURL, custnum,
         MarketCoverage, DentalOnlyPlan FROM merged
)
"""

STRIP_PLAN_FILE_FRAME_SQL = PLAN_FRAME_CTE + "SELECT source_file, line_no, line FROM framed"

MERGED_PLAN_RECORDS_SQL = PLAN_FRAME_CTE + "SELECT * FROM merged"

QUARANTINE_PLAN_REJECTS_SQL = PLAN_FRAME_CTE + "SELECT * FROM rejects"

REJECT_FIELD_COUNT_SUMMARY_SQL = PLAN_FRAME_CTE + """
SELECT source, field_count, count(*) AS rejects, min(first_field) AS example_first_field
FROM rejects GROUP BY source, field_count
"""

CLEANSING_STAGE_COUNTS_SQL = PLAN_FRAME_CTE + """
, c AS (
  SELECT source_file,
         count(*) AS lines_read,
         count(*) FILTER (WHERE NOT is_header) AS after_header,
         count(*) FILTER (WHERE NOT is_header AND NOT is_footer) AS after_footer,
         count(*) FILTER (WHERE is_data) AS after_blank,
         count(*) FILTER (WHERE is_data AND len(string_split(line, ',')) = 10) AS records,
         count(*) FILTER (WHERE is_data AND len(string_split(line, ',')) = 10
                          AND string_split(line, ',')[1] <> '' AND string_split(line, ',')[2] <> '') AS kept
  FROM marked GROUP BY source_file
)
SELECT source_file, lines_read, after_header, after_footer, after_blank, records,
       after_blank - records AS rejects, kept, lines_read - records AS lines_removed
FROM c
"""

RECONCILE_PLAN_COUNTS_SQL = PLAN_FRAME_CTE + """
, e AS (
  SELECT CAST(count(*) AS BIGINT) AS expected FROM marked
  WHERE is_data AND len(string_split(line, ',')) = 10
    AND string_split(line, ',')[1] <> '' AND string_split(line, ',')[2] <> ''
), a AS (SELECT CAST(count(*) AS BIGINT) AS actual FROM merged)
SELECT expected, actual, expected = actual AS matched FROM e, a
"""

COUNT_DUPLICATE_PLANS_SQL = PLAN_FRAME_CTE + """
SELECT m.n AS merged_rows, d.n AS distinct_rows, m.n - d.n AS duplicate_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM merged) m, (SELECT CAST(count(*) AS BIGINT) AS n FROM distinct_records) d
"""

DUPLICATE_RECORDS_ACROSS_FILES_SQL = PLAN_FRAME_CTE + """
SELECT concat_ws(',', IssuerId, IssuerId2, BusinessDate, StateCode, SourceName, NetworkName, NetworkURL, custnum,
                 MarketCoverage, DentalOnlyPlan) AS record,
       count(*) AS occurrences, count(DISTINCT source_file) AS files
FROM merged
GROUP BY IssuerId, IssuerId2, BusinessDate, StateCode, SourceName, NetworkName, NetworkURL, custnum,
         MarketCoverage, DentalOnlyPlan
HAVING count(*) > 1
"""

CLEANSE_PLAN_FILES_SQL = PLAN_FRAME_CTE + "SELECT * FROM distinct_records"

SPLIT_PLANS_BY_BUSINESS_DATE_SQL = PLAN_FRAME_CTE + """
SELECT * FROM distinct_records WHERE BusinessDate IN ('2019-10-01', '2019-10-02')
"""

UNSPLIT_BUSINESS_DATES_SQL = PLAN_FRAME_CTE + """
SELECT BusinessDate, count(*) AS records FROM distinct_records
WHERE BusinessDate NOT IN ('2019-10-01', '2019-10-02') GROUP BY BusinessDate
"""

PLAN_FILE_BOUNDARIES_SQL = PLAN_FRAME_CTE + """
SELECT source_file,
       max(CASE WHEN line_no = 0 THEN line END) AS header,
       arg_min(line, line_no) FILTER (WHERE is_data) AS first_line,
       arg_max(line, line_no) FILTER (WHERE is_data) AS last_line
FROM marked GROUP BY source_file
"""

PLAN_FILE_QUALITY_REPORT_SQL = PLAN_FRAME_CTE + """
, r AS (
  SELECT source_file,
         coalesce(bool_or(line_no = 0 AND line = 'IssuerId,IssuerId2,BusinessDate,StateCode,SourceName,NetworkName,NetworkURL,custnum,MarketCoverage,DentalOnlyPlan'), false) AS header_ok,
         count(*) FILTER (WHERE line_no > 0 AND is_header) AS header_repeats,
         max(CASE WHEN is_footer AND regexp_full_match(line, 'footer count is [0-9]+')
                  THEN TRY_CAST(regexp_extract(line, '([0-9]+)$', 1) AS BIGINT) END) AS footer_declared,
         count(*) FILTER (WHERE is_data) AS data_lines,
         count(*) FILTER (WHERE is_blank) AS blank_lines,
         bool_and(ends_with(raw, chr(13))) AS crlf
  FROM marked GROUP BY source_file
)
SELECT source_file, header_ok, header_repeats, footer_declared, data_lines,
       coalesce(footer_declared = data_lines, false) AS footer_ok, blank_lines, crlf
FROM r
"""

PLAN_COLUMN_PROFILE_SQL = f"""
WITH held AS (
  UNPIVOT (SELECT * EXCLUDE (source_file, line_no) FROM ({MERGED_PLAN_RECORDS_SQL})) ON * INTO NAME field VALUE value
), counted AS (SELECT field, value, count(*) AS n FROM held GROUP BY ALL)
SELECT field, sum(n)::BIGINT AS records, coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty,
       coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT AS padded,
       count(*) AS distinct_values,
       coalesce(sum(n) FILTER (regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INT) IS NOT NULL), 0)::BIGINT
         AS integers,
       coalesce(sum(n) FILTER (regexp_full_match(value, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         AND try_cast(value AS DATE) IS NOT NULL), 0)::BIGINT AS dates,
       max(length(value))::INT AS max_length, first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM counted GROUP BY field"""
