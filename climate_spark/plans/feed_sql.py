"""DuckDB statements restating the feed and request queries, over views named after the tables."""

from __future__ import annotations

from climate_spark.plans.sql_text import (
    FEED_READINGS,
    MONTH_SHORT_SQL,
    comfort,
    detail,
    dmy,
    half_even,
    heat_day,
    heat_month,
    hourly,
    mean,
    monthly,
    pattern,
    pct,
    summary,
    weekly,
)

_W = "WITH " + FEED_READINGS

ROOM_SUMMARY_SQL = _W + summary("r")
WEEKLY_EXTREMES_SQL = _W + weekly("r")
MONTHLY_EXTREMES_SQL = _W + monthly("r")
LATEST_WEEK_SQL = _W + f", w AS ({weekly('r')}) SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY week_start DESC) = 1"
HOURLY_ROLLUP_SQL = _W + hourly("r")
HOURLY_RH_RANGE_SQL = _W + "SELECT room_id, date_trunc('hour', ts) AS hour_ts, min(rh) AS rh_min, max(rh) AS rh_max FROM r GROUP BY ALL"
DAILY_TABLE_SQL = _W + f"""
SELECT room_id, CAST(ts AS DATE) AS day, min(temp) AS temp_min, max(temp) AS temp_max, {mean('temp', 2)} AS temp_mean,
       min(rh) AS rh_min, max(rh) AS rh_max, {mean('rh', 1)} AS rh_mean, count(*) AS n
FROM r GROUP BY ALL
"""
HEATMAP_DAY_HOUR_SQL = _W + heat_day("r")
HEATMAP_MONTH_HOUR_SQL = _W + heat_month("r")
HOUR_OF_DAY_PATTERN_SQL = _W + pattern("r")
COMFORT_FLAGS_SQL = _W + """
SELECT room_id, seq AS msg_id, temp BETWEEN 18 AND 24 AS in_temp, rh BETWEEN 40 AND 60 AS in_rh,
       temp BETWEEN 18 AND 24 AND rh BETWEEN 40 AND 60 AS in_both
FROM r
"""
COMFORT_OVERALL_SQL = _W + comfort("r")
CHRONOLOGICAL_ORDER_SQL = _W + """
SELECT room_id, seq AS msg_id, ts, row_number() OVER (PARTITION BY room_id ORDER BY ts, seq) - 1 AS pos FROM r
"""
DAILY_DETAIL_SQL = _W + detail("r", 5)
MINUTE_DETAIL_SQL = _W + detail("r", 1)
_D = _W + f", d AS ({detail('r', 5)}) "
LATEST_DAY_SQL = _D + "SELECT * FROM d WHERE (room_id, day) IN (SELECT room_id, max(day) FROM d GROUP BY room_id)"

_COMFORT_DAY = f"""
SELECT room_id, day, count_if(temp IS NOT NULL AND rh IS NOT NULL) AS n,
  {pct('count_if(temp BETWEEN 18 AND 24 AND rh IS NOT NULL)', 'count_if(temp IS NOT NULL AND rh IS NOT NULL)', '0.0')} AS temp_pct,
  {pct('count_if(rh BETWEEN 40 AND 60 AND temp IS NOT NULL)', 'count_if(temp IS NOT NULL AND rh IS NOT NULL)', '0.0')} AS rh_pct,
  {pct('count_if(temp BETWEEN 18 AND 24 AND rh BETWEEN 40 AND 60)', 'count_if(temp IS NOT NULL AND rh IS NOT NULL)', '0.0')} AS both_pct
FROM d GROUP BY room_id, day
"""
COMFORT_BY_DAY_SQL = _D + _COMFORT_DAY

_PROFILE = f"""
profile AS (
  SELECT g.room_id, g.day, CAST(g.hour AS INTEGER) AS hour, c.temp, c.rh
  FROM (SELECT k.*, h.hour FROM (SELECT DISTINCT room_id, day FROM d) k, range(24) h(hour)) g
  LEFT JOIN (SELECT room_id, day, CAST(substr(hm, 1, 2) AS INTEGER) AS hour, {mean('temp', 2)} AS temp,
                    {mean('rh', 1)} AS rh FROM d GROUP BY ALL) c USING (room_id, day, hour)
)
"""
DAY_HOURLY_PROFILE_SQL = _D + ", " + _PROFILE + " SELECT * FROM profile"

DAY_CATALOG_SQL = _W + """
SELECT room_id, list(DISTINCT CAST(ts AS DATE) ORDER BY CAST(ts AS DATE)) AS days,
       CAST(count(DISTINCT CAST(ts AS DATE)) AS INTEGER) AS n_days,
       min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day,
       CAST(date_trunc('week', min(ts)) AS DATE) AS week_lo,
       CAST(date_trunc('week', max(ts)) + INTERVAL 6 DAY AS DATE) AS week_hi
FROM r GROUP BY room_id
"""

FEED_REJECT_COUNTS_SQL = """
SELECT room_id, sum(copies) AS delivered, count(*) AS messages, count_if(valid) AS kept, count(*) - count_if(valid) AS dropped
FROM (SELECT room_id, msg_id, count(*) AS copies,
             bool_or(ts IS NOT NULL AND temp IS NOT NULL AND rh IS NOT NULL AND NOT isnan(temp) AND NOT isnan(rh)) AS valid
      FROM sensor_readings GROUP BY room_id, msg_id)
GROUP BY room_id
"""

CLEAN_SENSOR_READINGS_SQL = _W + "SELECT msg_id, room_id, device, ts, received_at, temp, rh, dpt, vpd, abs_hum FROM feed"

_H = _W + f", h AS ({hourly('r')}) "
SELECT_SERIES_SQL = _H + """
SELECT room_id, hour_ts, 'temp' AS measure, temp AS value FROM h UNION ALL
SELECT room_id, hour_ts, 'rh', rh FROM h UNION ALL
SELECT room_id, hour_ts, 'dpt', dpt FROM h UNION ALL
SELECT room_id, hour_ts, 'vpd', vpd FROM h UNION ALL
SELECT room_id, hour_ts, 'abs', abs_hum FROM h
"""

_BUCKETS = f"""
long AS (
  SELECT room_id, m.measure, CASE m.measure WHEN 'temp' THEN temp ELSE rh END AS value, g.grain,
         CAST(CASE g.grain WHEN 'day' THEN date_trunc('day', hour_ts) WHEN 'week' THEN date_trunc('week', hour_ts)
                           WHEN 'month' THEN date_trunc('month', hour_ts) ELSE date_trunc('year', hour_ts) END AS DATE) AS start
  FROM h, (VALUES ('temp'), ('rh')) m(measure), (VALUES ('day'), ('week'), ('month'), ('year')) g(grain)
),
cmp AS (
  SELECT measure, grain, room_id,
         CASE grain WHEN 'day' THEN strftime(start, '%Y-%m-%d') WHEN 'week' THEN strftime(start, '%Y-%m-%d')
                    WHEN 'month' THEN strftime(start, '%Y-%m') ELSE strftime(start, '%Y') END AS bucket_key,
         CASE grain WHEN 'day' THEN strftime(start, '%d/%m') WHEN 'week' THEN strftime(start, '%d/%m')
                    WHEN 'month' THEN {MONTH_SHORT_SQL}[month(start)] || ' ' || strftime(start, '%Y')
                    ELSE strftime(start, '%Y') END AS label,
         {mean('value', 2)} AS value, count(*) AS hours
  FROM long WHERE value IS NOT NULL GROUP BY measure, grain, room_id, start
)
"""
COMPARE_ROOMS_SQL = _H + ", " + _BUCKETS + " SELECT * FROM cmp"

_REQ_DAY = "req AS (SELECT request_id, room_id, day FROM dashboard_requests WHERE view = 'day' AND day IS NOT NULL)"

WEEK_LOOKUP_SQL = _W + f""", w AS ({weekly('r')}),
b AS (SELECT room_id, min(week_start) AS first_w, max(week_start) AS last_w FROM w GROUP BY room_id),
q AS (
  SELECT q.request_id, q.room_id, q.day, w.week_start IS NOT NULL AS matched,
         CASE WHEN w.week_start IS NOT NULL THEN w.week_start WHEN q.day < b.first_w THEN b.first_w ELSE b.last_w END AS target
  FROM dashboard_requests q JOIN b USING (room_id)
  LEFT JOIN w ON w.room_id = q.room_id AND q.day BETWEEN w.week_start AND w.week_end
  WHERE q.view = 'week' AND q.day IS NOT NULL
)
SELECT q.request_id, q.room_id, q.day, q.matched, w.week_start, w.label, w.temp_max, w.temp_min, w.rh_max, w.rh_min
FROM q JOIN w ON w.room_id = q.room_id AND w.week_start = q.target
"""

PERIOD_AT_SQL = _W + f""", m AS (
  SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY month_start) - 1 AS idx,
         count(*) OVER (PARTITION BY room_id) AS n_periods FROM ({monthly('r')})
)
SELECT q.request_id, q.room_id, q.period_idx, m.month_start, m.label, m.temp_max, m.temp_min, m.rh_max, m.rh_min
FROM dashboard_requests q
JOIN (SELECT DISTINCT room_id, n_periods FROM m) c USING (room_id)
JOIN m ON m.room_id = q.room_id AND m.idx = least(q.period_idx, c.n_periods - 1)
WHERE q.view = 'month' AND q.period_idx IS NOT NULL AND q.period_idx >= 0
"""

DAY_SLICE_SQL = _D + f", {_REQ_DAY} " + """
SELECT req.request_id, d.room_id, d.day, d.pos, d.hm, d.temp, d.rh, d.dpt, d.vpd, d.abs_hum
FROM req JOIN d USING (room_id, day)
"""

HEATMAP_SINGLE_DAY_SQL = _D + f", {_PROFILE}, {_REQ_DAY} " + f"""
SELECT req.request_id, req.room_id, req.day, {dmy('req.day')} AS label,
       list(p.temp ORDER BY p.hour) AS temps
FROM req JOIN profile p USING (room_id, day)
GROUP BY req.request_id, req.room_id, req.day
"""

DAY_VS_TYPICAL_SQL = _D + f", {_PROFILE}, {_REQ_DAY}, pat AS (SELECT room_id, hour(ts) AS hour, {mean('temp', 2)} AS temp, {mean('rh', 1)} AS rh FROM r GROUP BY ALL) " + """
SELECT req.request_id, req.room_id, req.day, CAST(h.hour AS INTEGER) AS hour, pat.temp AS typical_temp, pat.rh AS typical_rh,
       p.temp AS day_temp, p.rh AS day_rh
FROM req JOIN (SELECT DISTINCT room_id FROM r) rr USING (room_id) CROSS JOIN range(24) h(hour)
LEFT JOIN pat ON pat.room_id = req.room_id AND pat.hour = h.hour
LEFT JOIN profile p ON p.room_id = req.room_id AND p.day = req.day AND p.hour = h.hour
"""

COMPARE_REQUESTS_SQL = _H + ", " + _BUCKETS + """,
q AS (
  SELECT request_id, room_id, coalesce(lower(trim(measure)), 'temp') AS measure, coalesce(lower(trim(grain)), 'month') AS grain
  FROM dashboard_requests WHERE view = 'compare'
)
SELECT q.request_id, q.room_id, q.measure, q.grain, cmp.bucket_key, cmp.label, cmp.value
FROM q JOIN cmp USING (room_id, measure, grain)
"""

DAY_DRILLDOWN_SQL = _D + f", {_REQ_DAY}, cd AS ({_COMFORT_DAY}), " + f"""
hd AS (SELECT room_id, day, count(*) AS points, arg_min(hm, pos) AS first_hm, arg_max(hm, pos) AS last_hm FROM d GROUP BY ALL)
SELECT req.request_id, req.room_id, req.day, {dmy('req.day')} AS label, hd.points IS NOT NULL AS has_data,
       coalesce(hd.points, 0) AS points, hd.first_hm, hd.last_hm, cd.temp_pct, cd.rh_pct, cd.both_pct
FROM req LEFT JOIN hd USING (room_id, day) LEFT JOIN cd USING (room_id, day)
"""

APPROX_TEMP_QUANTILES_SQL = None  # approximate by design: checked by rank bounds in the tests

HOURLY_SERIES_ARRAYS_SQL = _H + """
SELECT room_id, list(strftime(hour_ts, '%Y-%m-%dT%H:%M') ORDER BY hour_ts) AS t,
       list(temp ORDER BY hour_ts) AS temp, list(temp_min ORDER BY hour_ts) AS temp_min,
       list(temp_max ORDER BY hour_ts) AS temp_max, list(rh ORDER BY hour_ts) AS rh,
       list(dpt ORDER BY hour_ts) AS dpt, list(vpd ORDER BY hour_ts) AS vpd, list(abs_hum ORDER BY hour_ts) AS abs
FROM h GROUP BY room_id
"""

_HOUR_LABELS = "[lpad(CAST(x AS VARCHAR), 2, '0') || ':00' FOR x IN range(24)]"

PATTERN_SECTION_SQL = _W + f", p AS ({pattern('r')}) " + f"""
SELECT room_id, {_HOUR_LABELS} AS hours, list(temp ORDER BY hour) AS temp, list(rh ORDER BY hour) AS rh
FROM p GROUP BY room_id
"""

HEATMAP_DAY_MATRIX_SQL = _W + f", hd AS ({heat_day('r')}), " + f"""
rows_ AS (SELECT room_id, day, list(temp ORDER BY hour) AS z_row FROM hd GROUP BY room_id, day)
SELECT room_id, list(strftime(day, '%Y-%m-%d') ORDER BY day) AS days, {_HOUR_LABELS} AS hours,
       list(z_row ORDER BY day) AS z
FROM rows_ GROUP BY room_id
"""

HEATMAP_MONTH_MATRIX_SQL = _W + f", hm AS ({heat_month('r')}), " + f"""
rows_ AS (SELECT room_id, month, any_value(month_name) AS month_name, list(temp ORDER BY hour) AS z_row
          FROM hm GROUP BY room_id, month)
SELECT room_id, list(month_name ORDER BY month) AS months, {_HOUR_LABELS} AS hours, list(z_row ORDER BY month) AS z
FROM rows_ GROUP BY room_id
"""

DAILY_DETAIL_MAP_SQL = _D + """
, per_day AS (
  SELECT room_id, strftime(day, '%Y-%m-%d') AS k,
         {'hm': list(hm ORDER BY pos), 'temp': list(temp ORDER BY pos), 'rh': list(rh ORDER BY pos),
          'dpt': list(dpt ORDER BY pos), 'vpd': list(vpd ORDER BY pos), 'abs': list(abs_hum ORDER BY pos)} AS v
  FROM d GROUP BY room_id, day
)
SELECT room_id, map_from_entries(list({'k': k, 'v': v})) AS detail FROM per_day GROUP BY room_id
"""


SENSOR_ERROR_READINGS_SQL = _W + """
, m AS (SELECT *, count(*) FILTER (temp IN (85, -40)) OVER d AS device_errors, count(*) OVER d AS device_readings,
               temp IN (max(temp) OVER k, min(temp) OVER k) AS sets_extreme
        FROM feed WINDOW d AS (PARTITION BY device), k AS (PARTITION BY room_id))
SELECT msg_id, room_id, device, ts, temp, rh, device_errors, device_readings, sets_extreme FROM m WHERE temp IN (85, -40)
"""
FEED_OUTAGES_SQL = _W + """
, g AS (SELECT room_id, device, ts AS gap_start, lead(ts) OVER (PARTITION BY room_id, device ORDER BY ts) AS gap_end FROM feed)
SELECT *, epoch(gap_end - gap_start) AS seconds,
       CAST(greatest(epoch(date_trunc('hour', gap_end) - date_trunc('hour', gap_start)) / 3600 - 1, 0) AS BIGINT) AS empty_hours
FROM g WHERE gap_end - gap_start > INTERVAL 1 HOUR
"""
ARRIVAL_DELAY_SQL = _W + """
, d AS (SELECT *, CAST(epoch(received_at - ts) AS DOUBLE) AS delay FROM feed)
SELECT room_id, CAST(ts AS DATE) AS day, count(*) AS n, quantile_disc(delay, 0.5) AS delay_p50, quantile_disc(delay, 0.95) AS delay_p95,
       max(delay) AS delay_max, count(*) FILTER (received_at > date_trunc('hour', ts) + INTERVAL 3 HOUR) AS late
FROM d GROUP BY ALL
"""
CONDENSATION_RISK_HOURS_SQL = _W + """
, d AS (SELECT room_id, date_trunc('hour', ts) AS hour_ts, round(abs(temp - dpt), 6) AS distance FROM feed WHERE dpt IS NOT NULL)
SELECT room_id, hour_ts, count(*) FILTER (distance <= 2) AS at_risk, count(*) AS readings, min(distance) AS min_distance
FROM d GROUP BY ALL HAVING at_risk > 0
"""
DISCOMFORT_SPELLS_SQL = _H + """
, b AS (SELECT *, hour_ts - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY room_id ORDER BY hour_ts) AS run
        FROM h WHERE temp < 18 OR temp > 24 OR rh < 40 OR rh > 60)
SELECT room_id, min(hour_ts) AS start_hour, max(hour_ts) AS end_hour, count(*) AS hours,
       min(temp) AS temp_min, max(temp) AS temp_max, min(rh) AS rh_min, max(rh) AS rh_max
FROM b GROUP BY room_id, run
"""
INDOOR_OUTDOOR_HOURS_SQL = _H + f"""
, p AS (SELECT h.*, site, kind FROM h JOIN rooms USING (room_id)),
o AS (SELECT site, hour_ts, count(*) AS n, {mean('temp', 2)} AS t, {mean('abs_hum', 2)} AS a FROM p WHERE kind = 'outdoor' GROUP BY ALL)
SELECT room_id, hour_ts, temp, abs_hum, coalesce(n, 0) AS outdoor_rooms, t AS outdoor_temp, a AS outdoor_abs_hum,
       round(temp - t, 2) AS temp_diff, round(abs_hum - a, 2) AS abs_hum_diff
FROM p LEFT JOIN o USING (site, hour_ts) WHERE kind <> 'outdoor'
"""
ROLLING_DAY_CLIMATE_SQL = _W + f"""
, w AS (SELECT msg_id, room_id, ts, count(*) OVER d AS n, min(temp) OVER d AS temp_min, max(temp) OVER d AS temp_max,
               min(rh) OVER d AS rh_min, max(rh) OVER d AS rh_max,
               sum(CAST(round(temp * 10) AS HUGEINT)) OVER d AS t, sum(CAST(round(rh * 10) AS HUGEINT)) OVER d AS h
        FROM feed
        WINDOW d AS (PARTITION BY room_id ORDER BY ts RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW))
SELECT *, CAST({half_even('t * 10', 'n')} AS DOUBLE) / 100 AS temp_mean, CAST({half_even('h', 'n')} AS DOUBLE) / 10 AS rh_mean FROM w
"""
PEAK_KEEPING_CURVES_SQL = _W + """
, s AS (SELECT msg_id, room_id, CAST(ts AS DATE) AS day, ts, unnest([{'measure': 'temp', 'value': temp}, {'measure': 'rh', 'value': rh}], recursive := true),
               time_bucket(INTERVAL 20 MINUTE, ts) AS slot FROM feed)
SELECT measure, msg_id, room_id, day, ts, value FROM s
QUALIFY 1 IN (row_number() OVER (PARTITION BY measure, room_id, slot ORDER BY ts, msg_id),
              row_number() OVER (PARTITION BY measure, room_id, slot ORDER BY ts DESC, msg_id DESC),
              row_number() OVER (PARTITION BY measure, room_id, slot ORDER BY value, ts, msg_id),
              row_number() OVER (PARTITION BY measure, room_id, slot ORDER BY value DESC, ts, msg_id))
"""
TIME_WEIGHTED_COMFORT_SQL = _W + """
, n AS (SELECT *, least(coalesce(lead(ts) OVER (PARTITION BY room_id, device ORDER BY ts, msg_id), TIMESTAMP '9999-01-01'), ts + INTERVAL 1 HOUR) AS until FROM feed),
p AS (SELECT room_id, temp, rh, date_trunc('hour', ts) AS hour_ts, epoch(least(until, date_trunc('hour', ts) + INTERVAL 1 HOUR) - ts) AS held FROM n
      UNION ALL
      SELECT room_id, temp, rh, date_trunc('hour', ts) + INTERVAL 1 HOUR, epoch(until - date_trunc('hour', ts) - INTERVAL 1 HOUR) FROM n)
SELECT room_id, hour_ts, sum(held) AS seconds, sum(CASE WHEN temp BETWEEN 18 AND 24 THEN held ELSE 0 END) AS temp_seconds,
       sum(CASE WHEN rh BETWEEN 40 AND 60 THEN held ELSE 0 END) AS rh_seconds,
       sum(CASE WHEN temp BETWEEN 18 AND 24 AND rh BETWEEN 40 AND 60 THEN held ELSE 0 END) AS both_seconds,
       sum(temp * held) / sum(held) AS temp_mean, sum(rh * held) / sum(held) AS rh_mean
FROM p WHERE held > 0 GROUP BY ALL
"""
OUTDOOR_AT_READING_SQL = _W + """
, p AS (SELECT feed.*, site, kind FROM feed JOIN rooms USING (room_id)),
o AS (SELECT * FROM p WHERE kind = 'outdoor' QUALIFY row_number() OVER (PARTITION BY site, ts ORDER BY msg_id DESC) = 1)
SELECT i.msg_id, i.room_id, i.ts, i.temp, i.rh, i.abs_hum, o.msg_id AS outdoor_msg_id, o.ts AS outdoor_ts, o.temp AS outdoor_temp,
       o.rh AS outdoor_rh, o.abs_hum AS outdoor_abs_hum
FROM (SELECT i.*, b.ts AS near FROM (FROM p WHERE kind <> 'outdoor') i ASOF LEFT JOIN o b ON i.site = b.site AND i.ts >= b.ts) i
LEFT JOIN o ON o.site = i.site AND o.ts = i.near AND i.ts - i.near <= INTERVAL 10 MINUTE
"""
SPELLS_WITH_OUTAGES_SQL = f"""
SELECT s.room_id, start_hour, end_hour, device, gap_start, gap_end,
       CAST(epoch(least(end_hour + INTERVAL 1 HOUR, gap_end) - greatest(start_hour, gap_start)) AS DOUBLE) AS overlap_seconds,
       gap_start < start_hour AS open_start, gap_end > end_hour + INTERVAL 1 HOUR AS open_end
FROM ({DISCOMFORT_SPELLS_SQL}) s JOIN ({FEED_OUTAGES_SQL}) o
  ON s.room_id = o.room_id AND gap_start < end_hour + INTERVAL 1 HOUR AND gap_end > start_hour
"""
SORTED_DAILY_TABLE_SQL = f"""
WITH d AS ({DAILY_TABLE_SQL}),
s AS (SELECT d.*, k.sort_by, CASE k.sort_by WHEN 'day' THEN epoch(day) WHEN 'temp_min' THEN temp_min WHEN 'temp_max' THEN temp_max
             WHEN 'temp_mean' THEN temp_mean WHEN 'rh_min' THEN rh_min WHEN 'rh_max' THEN rh_max ELSE rh_mean END AS key
      FROM d, (VALUES ('day'), ('temp_min'), ('temp_max'), ('temp_mean'), ('rh_min'), ('rh_max'), ('rh_mean')) k(sort_by))
SELECT *, row_number() OVER (PARTITION BY room_id, sort_by ORDER BY key, day) - 1 AS position FROM s
"""
COMPLETE_READINGS_SQL = _W + """
, s AS (SELECT *, 6.112 * exp(17.62 * temp / (243.12 + temp)) AS s FROM feed),
g AS (SELECT *, s * rh / 100 AS e, CASE WHEN rh > 0 THEN ln(s * rh / 100 / 6.112) END AS g FROM s WHERE temp BETWEEN -100 AND 100 AND rh BETWEEN 0 AND 100),
c AS (SELECT msg_id, CAST(round_even(243.12 * g / (17.62 - g), 2) AS DOUBLE) AS d, CAST(round_even((s - e) / 10, 3) AS DOUBLE) AS v,
             CAST(round_even(216.7 * e / (273.15 + temp), 2) AS DOUBLE) AS a FROM g)
SELECT msg_id, room_id, device, ts, temp, rh, coalesce(dpt, d) AS dpt, coalesce(vpd, v) AS vpd, coalesce(abs_hum, a) AS abs_hum,
       list_filter([CASE WHEN dpt IS NULL AND d IS NOT NULL THEN 'dpt' END, CASE WHEN vpd IS NULL AND v IS NOT NULL THEN 'vpd' END,
                    CASE WHEN abs_hum IS NULL AND a IS NOT NULL THEN 'abs_hum' END], lambda x: x IS NOT NULL) AS filled
FROM feed LEFT JOIN c USING (msg_id)
"""
INCREMENTAL_ROLLUPS_SQL = _W + f"""
SELECT g.grain, room_id, CAST(date_trunc(g.grain, ts) AS TIMESTAMP) AS start, count(*) AS n, {mean('temp', 2)} AS temp_mean, min(temp) AS temp_min,
       max(temp) AS temp_max, {mean('rh', 1)} AS rh_mean, min(rh) AS rh_min, max(rh) AS rh_max
FROM feed, (VALUES ('hour'), ('day'), ('week'), ('month')) g(grain) GROUP BY ALL
"""
DEVICE_SILENCE_ALARMS_SQL = """
WITH n AS (SELECT room_id, device, received_at, lead(received_at) OVER (PARTITION BY room_id, device ORDER BY received_at) AS cleared_at,
                  max(received_at) OVER () AS now FROM sensor_readings)
SELECT room_id, device, received_at AS last_received, received_at + INTERVAL 2 HOUR AS raised_at, cleared_at
FROM n WHERE received_at + INTERVAL 2 HOUR < coalesce(cleared_at, now)
"""
