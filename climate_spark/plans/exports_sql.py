"""DuckDB statements restating the registry and export-file queries, over views named after the tables."""

from __future__ import annotations

from climate_spark.plans.sql_text import FEED_READINGS, comfort, detail, heat_day, heat_month, hourly, monthly, pattern, summary, weekly

# Required CSV headers in reporting order, as a DuckDB list.
_REQUIRED = "['Date', 'Temperature_Celsius(℃)', 'Relative_Humidity(%)', 'DPT(℃)', 'VPD(kPa)', 'Abs Humidity(g/m³)']"

RESOLVE_ROOM_SOURCES_SQL = """
WITH v AS (
  SELECT path, count(*) AS versions, arg_max(file_id, (exported_at, file_id)) AS file_id, max(exported_at) AS exported_at
  FROM room_files GROUP BY path
)
SELECT r.room_id, r.room_name, r.csv_path, v.file_id IS NOT NULL AS present, coalesce(v.versions, 0) AS versions,
       v.file_id, v.exported_at
FROM rooms r LEFT JOIN v ON v.path = r.csv_path
"""

DUPLICATE_ROOM_NAMES_SQL = """
SELECT room_name, count(*) AS n, list(room_id ORDER BY room_id) AS room_ids
FROM rooms GROUP BY room_name HAVING count(*) >= 2
"""

CSV_SCHEMA_CHECK_SQL = f"""
WITH h AS (
  SELECT file_id,
         string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', ''), ',') AS names
  FROM csv_lines WHERE line_no = 1
),
j AS (SELECT f.file_id, f.path, coalesce(h.names, []::VARCHAR[]) AS names FROM room_files f LEFT JOIN h USING (file_id))
SELECT file_id, path,
       list_filter({_REQUIRED}, lambda x: NOT list_contains(names, x)) AS missing,
       list_filter(names, lambda x: NOT list_contains({_REQUIRED}, x)) AS extra,
       len(list_filter({_REQUIRED}, lambda x: NOT list_contains(names, x))) = 0 AS ok
FROM j
"""


def _field(i: str) -> str:
    return f"fields[{i}]"


def _num(x: str) -> str:
    s = f"trim({x}, ' \t\r\n\f\v')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(CAST({s} AS DOUBLE)) THEN CAST({s} AS DOUBLE) END)"
    )


def _ts(x: str) -> str:
    s = f"trim({x}, ' \t\r\n\f\v')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
        f"THEN try_strptime({s}, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) END)"
    )


# Each registered room's current export, its header check, and every non-empty
# data line parsed by position; double-quoted fields are read with a pattern.
_CURRENT = """
v AS (SELECT path, arg_max(file_id, (exported_at, file_id)) AS file_id FROM room_files GROUP BY path),
cur AS (SELECT r.room_id, v.file_id FROM rooms r JOIN v ON v.path = r.csv_path),"""
_PARSED = f"""
hdr AS (
  SELECT file_id, string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', ''), ',') AS names
  FROM csv_lines WHERE line_no = 1
),
good AS (
  SELECT cur.room_id, cur.file_id,
         list_position(names, 'Date') AS p_ts, list_position(names, 'Temperature_Celsius(℃)') AS p_temp,
         list_position(names, 'Relative_Humidity(%)') AS p_rh, list_position(names, 'DPT(℃)') AS p_dpt,
         list_position(names, 'VPD(kPa)') AS p_vpd, list_position(names, 'Abs Humidity(g/m³)') AS p_abs
  FROM cur JOIN hdr USING (file_id)
  WHERE len(list_filter({_REQUIRED}, lambda x: NOT list_contains(names, x))) = 0
),
body AS (
  SELECT g.*, l.line_no, l.line, regexp_replace(l.line, '\\r$', '') AS t
  FROM csv_lines l JOIN good g USING (file_id) WHERE l.line_no > 1
),
split_ AS (
  SELECT *, CASE WHEN contains(t, '"') THEN
      [CASE WHEN x[1] = '"' AND x[-1] = '"' AND len(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END
       FOR x IN regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1)]
    ELSE string_split(t, ',') END AS fields
  FROM body WHERE t <> ''
),
parsed AS (
  SELECT room_id, file_id, line_no, line,
         {_ts(_field('p_ts'))} AS ts, {_num(_field('p_temp'))} AS temp, {_num(_field('p_rh'))} AS rh,
         {_num(_field('p_dpt'))} AS dpt, {_num(_field('p_vpd'))} AS vpd, {_num(_field('p_abs'))} AS abs_hum
  FROM split_
),
kept AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND temp IS NOT NULL AND rh IS NOT NULL),
c AS (SELECT room_id, line_no AS seq, ts, temp, rh, dpt, vpd, abs_hum FROM kept)
"""
CSV_PARSED = _CURRENT + _PARSED

_C = "WITH " + CSV_PARSED

INGEST_ROOM_CSV_SQL = _C + "SELECT room_id, file_id, line_no, ts, temp, rh, dpt, vpd, abs_hum FROM kept"

REJECT_LINES_SQL = _C + """
SELECT room_id, file_id, line_no, line, ts IS NULL AS bad_ts, temp IS NULL AS bad_temp, rh IS NULL AS bad_rh
FROM parsed WHERE ts IS NULL OR temp IS NULL OR rh IS NULL
"""

INGEST_REJECT_COUNTS_SQL = _C + """
SELECT g.room_id, g.file_id, count(p.line_no) AS read,
       count_if(p.ts IS NOT NULL AND p.temp IS NOT NULL AND p.rh IS NOT NULL) AS kept,
       count(p.line_no) - count_if(p.ts IS NOT NULL AND p.temp IS NOT NULL AND p.rh IS NOT NULL) AS dropped
FROM good g LEFT JOIN parsed p USING (room_id, file_id) GROUP BY g.room_id, g.file_id
"""

CSV_ROOM_SUMMARY_SQL = _C + summary("c")
CSV_WEEKLY_EXTREMES_SQL = _C + weekly("c")
CSV_MONTHLY_EXTREMES_SQL = _C + monthly("c")
CSV_HOURLY_ROLLUP_SQL = _C + hourly("c")
CSV_DAILY_DETAIL_SQL = _C + detail("c", 5)
CSV_HEATMAP_DAY_HOUR_SQL = _C + heat_day("c")
CSV_HEATMAP_MONTH_HOUR_SQL = _C + heat_month("c")
CSV_HOUR_OF_DAY_PATTERN_SQL = _C + pattern("c")
CSV_COMFORT_OVERALL_SQL = _C + comfort("c")

AUDIT_FILE_VERSIONS_SQL = "WITH cur AS (SELECT NULL AS room_id, file_id FROM room_files)," + _PARSED + """
, d AS (SELECT DISTINCT file_id, {'t': ts, 'v': [temp, rh, dpt, vpd, abs_hum]} AS x FROM kept),
s AS (SELECT file_id, list(x) AS xs FROM d GROUP BY file_id),
w AS (SELECT file_id, path, lag(file_id) OVER (PARTITION BY path ORDER BY exported_at, file_id) AS previous_id FROM room_files),
n AS (SELECT w.*, coalesce(len(a.xs), 0) AS now, coalesce(len(b.xs), 0) AS before,
             coalesce(len(list_intersect(a.xs, b.xs)), 0) AS kept
      FROM w LEFT JOIN s a ON a.file_id = w.file_id LEFT JOIN s b ON b.file_id = w.previous_id WHERE previous_id IS NOT NULL)
SELECT file_id, previous_id, path, kept, now - kept AS added, before - kept AS lost, before = kept AS complete FROM n
"""
ROOM_HISTORY_SQL = _C + ", " + FEED_READINGS + """
SELECT 'feed' AS source, msg_id AS source_id, 0 AS line_no, room_id, ts, temp, rh, dpt, vpd, abs_hum FROM feed
UNION ALL
SELECT 'csv', file_id, line_no, room_id, ts, temp, rh, dpt, vpd, abs_hum FROM kept
WHERE (room_id, date_trunc('minute', ts)) NOT IN (SELECT (room_id, date_trunc('minute', ts)) FROM feed)
"""
