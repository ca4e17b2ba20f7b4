"""Building blocks for the DuckDB statements that restate the queries.

The statements test the Spark jobs against an independent engine over the same
tables.  Means are computed in 128-bit integers and rounded half to even by
hand, because a floating-point mean decides rounding ties by representation
error.
"""

from __future__ import annotations

# Valid feed messages, one row each, NaN optional measures as null.
FEED_READINGS = """
feed AS (
  SELECT msg_id, room_id, device, ts, received_at, temp, rh, CASE WHEN isnan(dpt) THEN NULL ELSE dpt END AS dpt,
         CASE WHEN isnan(vpd) THEN NULL ELSE vpd END AS vpd, CASE WHEN isnan(abs_hum) THEN NULL ELSE abs_hum END AS abs_hum
  FROM sensor_readings
  WHERE ts IS NOT NULL AND temp IS NOT NULL AND rh IS NOT NULL AND NOT isnan(temp) AND NOT isnan(rh)
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1
),
r AS (SELECT room_id, msg_id AS seq, ts, temp, rh, dpt, vpd, abs_hum FROM feed)
"""


def half_even(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half to even (``den`` > 0)."""
    a = f"abs({num})"
    q = f"({a} // ({den}))"
    twice_r = f"(2 * ({a} % ({den})))"
    up = f"CASE WHEN {twice_r} > ({den}) OR ({twice_r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(sign({num}) * ({q} + {up}))"


def mean(x: str, digits: int) -> str:
    """Exact decimal mean of ``x`` rounded half to even; null when no value."""
    s = f"sum(CAST(CAST({x} AS DECIMAL(38,6)) * 1000000 AS HUGEINT))"
    d = f"(count({x}) * CAST({10 ** (6 - digits)} AS HUGEINT))"
    return f"(CASE WHEN count({x}) > 0 THEN CAST({half_even(s, d)} AS DOUBLE) / {10 ** digits}.0 END)"


def pct(hits: str, rows: str, empty: str = "NULL") -> str:
    """``100 * hits / rows`` half to even to 1 decimal; ``empty`` when rows is 0."""
    num = f"(CAST({hits} AS HUGEINT) * 1000)"
    den = f"CAST({rows} AS HUGEINT)"
    return f"(CASE WHEN {rows} > 0 THEN CAST({half_even(num, den)} AS DOUBLE) / 10.0 ELSE {empty} END)"


def rnd(x: str, digits: int) -> str:
    """One value rounded half to even on its decimal form."""
    return f"CAST(round_even(CAST({x} AS DECIMAL(38,6)), {digits}) AS DOUBLE)"


def first_ts(measure: str, largest: bool) -> str:
    """Time of the first reading (by ts, then seq) holding the group's extreme."""
    key = f"-{measure}" if largest else measure
    return f"arg_min(ts, ({key}, ts, seq))"


def dmy(d: str) -> str:
    return f"strftime({d}, '%d/%m/%Y')"


MONTH_NAMES_SQL = (
    "['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto',"
    "'Septiembre','Octubre','Noviembre','Diciembre']"
)
MONTH_SHORT_SQL = "['Ene','Feb','Mar','Abr','May','Jun','Jul','Ago','Sep','Oct','Nov','Dic']"

EXTREMES = f"""
  {rnd('max(temp)', 1)} AS temp_max, {first_ts('temp', True)} AS temp_max_ts,
  {rnd('min(temp)', 1)} AS temp_min, {first_ts('temp', False)} AS temp_min_ts,
  CAST(trunc(max(rh)) AS INTEGER) AS rh_max, {first_ts('rh', True)} AS rh_max_ts,
  CAST(trunc(min(rh)) AS INTEGER) AS rh_min, {first_ts('rh', False)} AS rh_min_ts
"""


def weekly(source: str) -> str:
    """Weekly extremes over a readings relation."""
    return f"""
SELECT room_id, week_start, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end,
       {dmy('week_start')} || ' – ' || {dmy('week_start + INTERVAL 6 DAY')} AS label,
       temp_max, temp_max_ts, temp_min, temp_min_ts, rh_max, rh_max_ts, rh_min, rh_min_ts
FROM (SELECT room_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, {EXTREMES}
      FROM {source} GROUP BY ALL)
"""


def monthly(source: str) -> str:
    return f"""
SELECT room_id, month_start, {MONTH_NAMES_SQL}[month(month_start)] || ' ' || CAST(year(month_start) AS VARCHAR) AS label,
       temp_max, temp_max_ts, temp_min, temp_min_ts, rh_max, rh_max_ts, rh_min, rh_min_ts
FROM (SELECT room_id, CAST(date_trunc('month', ts) AS DATE) AS month_start, {EXTREMES}
      FROM {source} GROUP BY ALL)
"""


def summary(source: str) -> str:
    return f"""
SELECT room_id, {rnd('max(temp)', 1)} AS temp_max, {first_ts('temp', True)} AS temp_max_ts,
       {rnd('min(temp)', 1)} AS temp_min, {first_ts('temp', False)} AS temp_min_ts,
       CAST(trunc(max(rh)) AS INTEGER) AS rh_max, CAST(trunc(min(rh)) AS INTEGER) AS rh_min,
       {mean('rh', 1)} AS rh_avg, CAST(min(ts) AS DATE) AS date_start, CAST(max(ts) AS DATE) AS date_end,
       count(*) AS n
FROM {source} GROUP BY room_id
"""


def hourly(source: str) -> str:
    return f"""
SELECT room_id, date_trunc('hour', ts) AS hour_ts, {mean('temp', 2)} AS temp,
       {rnd('min(temp)', 2)} AS temp_min, {rnd('max(temp)', 2)} AS temp_max,
       {mean('rh', 1)} AS rh, {mean('dpt', 2)} AS dpt, {mean('vpd', 3)} AS vpd, {mean('abs_hum', 2)} AS abs_hum
FROM {source} GROUP BY ALL
"""


def positions(source: str) -> str:
    """Rows numbered per room and day by (ts, seq)."""
    return f"""
SELECT *, CAST(ts AS DATE) AS day,
       row_number() OVER (PARTITION BY room_id, CAST(ts AS DATE) ORDER BY ts, seq) - 1 AS pos
FROM {source}
"""


def detail(source: str, step: int) -> str:
    return f"""
SELECT room_id, day, CAST(pos AS INTEGER) AS pos, strftime(ts, '%H:%M') AS hm,
       {rnd('temp', 1)} AS temp, {rnd('rh', 0)} AS rh, {rnd('dpt', 1)} AS dpt,
       {rnd('vpd', 2)} AS vpd, {rnd('abs_hum', 2)} AS abs_hum
FROM ({positions(source)}) WHERE pos % {step} = 0
"""


def dense(cells: str, keys: str) -> str:
    """Every key of ``cells`` with hours 0-23."""
    return f"""
(SELECT k.*, h.hour FROM (SELECT DISTINCT {keys} FROM {cells}) k, range(24) h(hour))
"""


def heat_day(source: str) -> str:
    cells = f"(SELECT room_id, CAST(ts AS DATE) AS day, hour(ts) AS hour, {mean('temp', 1)} AS temp FROM {source} GROUP BY ALL)"
    return f"""
SELECT g.room_id, g.day, CAST(g.hour AS INTEGER) AS hour, c.temp
FROM {dense(cells, 'room_id, day')} g LEFT JOIN {cells} c USING (room_id, day, hour)
"""


def heat_month(source: str) -> str:
    cells = f"(SELECT room_id, month(ts) AS month, hour(ts) AS hour, {mean('temp', 1)} AS temp FROM {source} GROUP BY ALL)"
    return f"""
SELECT g.room_id, CAST(g.month AS INTEGER) AS month, {MONTH_NAMES_SQL}[g.month] AS month_name,
       CAST(g.hour AS INTEGER) AS hour, c.temp
FROM {dense(cells, 'room_id, month')} g LEFT JOIN {cells} c USING (room_id, month, hour)
"""


def pattern(source: str) -> str:
    cells = f"(SELECT room_id, hour(ts) AS hour, {mean('temp', 2)} AS temp, {mean('rh', 1)} AS rh FROM {source} GROUP BY ALL)"
    return f"""
SELECT g.room_id, CAST(g.hour AS INTEGER) AS hour, lpad(CAST(g.hour AS VARCHAR), 2, '0') || ':00' AS hour_label,
       c.temp, c.rh
FROM {dense(cells, 'room_id')} g LEFT JOIN {cells} c USING (room_id, hour)
"""


def comfort(source: str) -> str:
    t = "temp BETWEEN 18 AND 24"
    h = "rh BETWEEN 40 AND 60"
    return f"""
SELECT room_id, 18 AS t_lo, 24 AS t_hi, 40 AS h_lo, 60 AS h_hi,
       {pct(f'count_if({t})', 'count(*)')} AS temp_pct,
       {pct(f'count_if({h})', 'count(*)')} AS rh_pct,
       {pct(f'count_if({t} AND {h})', 'count(*)')} AS both_pct
FROM {source} GROUP BY room_id
"""
