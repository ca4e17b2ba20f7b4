"""Rolling windows, curves, time-weighted comfort and outdoor readings against plain loops over made-up readings."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime as dt
from datetime import timedelta as td
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from climate_spark.operators import airing, completion, monitoring, quantiles, trends
from climate_spark.sources import feed

SCHEMA = (
    "msg_id long, room_id long, device string, ts timestamp_ntz, received_at timestamp_ntz, temp double, rh double, "
    "dpt double, vpd double, abs_hum double"
)
HOUR = td(hours=1)


@pytest.fixture(scope="module")
def rows():
    """Two rooms over four days around New Year: shared times, readings on full hours, and a day without any."""
    draw = random.Random(5)
    start, out = dt(2025, 12, 30), []
    for i in range(400):
        minute = draw.choice([0, 60, 600, draw.randrange(4 * 1440), draw.randrange(4 * 1440)])
        minute += 1440 if 1440 <= minute < 2880 else 0
        t = start + td(minutes=minute, seconds=draw.choice([0, 0, 30]))
        out.append((i, draw.choice([1, 2]), draw.choice(["a", "b"]), t, t, draw.randrange(150, 280) / 10, float(draw.randrange(20, 80)), None, 1.0, None))
    return out


@pytest.fixture(scope="module")
def clean(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _rounded(values, digits):
    total = sum(Decimal(str(v)) for v in values) / len(values)
    return float(total.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_EVEN))


def test_rolling_windows(rows, clean):
    want = {}
    for r in rows:
        own = [x for x in rows if x[1] == r[1] and r[3] - td(hours=24) < x[3] <= r[3]]
        t, h = [x[5] for x in own], [x[6] for x in own]
        want[r[0]] = (r[1], r[3], len(own), _rounded(t, 2), min(t), max(t), _rounded(h, 1), min(h), max(h))
    assert {r[0]: tuple(r)[1:] for r in trends.rolling_climate(clean).collect()} == want


def test_curves_keep_every_peak(rows, clean):
    want, slots = set(), defaultdict(list)
    for r in rows:
        slots[r[1], r[3].date(), (r[3].hour * 60 + r[3].minute) // 20].append(r)
    for (room, day, _), own in slots.items():
        own.sort(key=lambda r: (r[3], r[0]))
        for name, c in (("temp", 5), ("rh", 6)):
            for r in (own[0], own[-1], min(own, key=lambda r: r[c]), max(own, key=lambda r: r[c])):
                want.add((name, r[0], room, day, r[3], r[c]))
    got = [tuple(r) for r in trends.peak_curves(clean).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_time_weighted_comfort(rows, clean):
    want = defaultdict(lambda: [0.0] * 6)
    for key in {(r[1], r[2]) for r in rows}:
        own = sorted((r for r in rows if (r[1], r[2]) == key), key=lambda r: (r[3], r[0]))
        for r, after in zip(own, [*own[1:], None]):
            until, at = min(r[3] + HOUR, after[3] if after else dt.max), r[3]
            while at < until:
                hour = at.replace(minute=0, second=0)
                stop = min(until, hour + HOUR)
                s = (stop - at).total_seconds()
                warm, damp = 18 <= r[5] <= 24, 40 <= r[6] <= 60
                for i, x in enumerate((s, s * warm, s * damp, s * (warm and damp), s * r[5], s * r[6])):
                    want[key[0], hour][i] += x
                at = stop
    got = {(r.room_id, r.hour_ts): list(r)[2:] for r in trends.time_weighted_comfort(clean).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k] == pytest.approx([*w[:4], w[4] / w[0], w[5] / w[0]])


def test_outdoor_reading_of_the_site_up_to_ten_minutes_before(spark, rows, clean):
    rooms = spark.createDataFrame([(1, "north", "indoor"), (2, "north", "outdoor"), (3, "south", "outdoor")], "room_id long, site string, kind string")
    want = {}
    for r in rows:
        if r[1] == 1:
            near = [x for x in rows if x[1] == 2 and r[3] - td(minutes=10) <= x[3] <= r[3]]
            best = max(near, key=lambda x: (x[3], x[0]), default=None)
            want[r[0]] = (best[0], best[3], best[5], best[6], None) if best else (None,) * 5
    assert {r[0]: tuple(r)[6:] for r in airing.outdoor_at_reading(clean, rooms).collect()} == want


def test_spells_meet_each_outage_once(spark):
    at = lambda day, hour=0: dt(2026, 2, day, hour)
    spells = spark.createDataFrame([(1, at(1, 10), at(4, 9)), (1, at(6, 0), at(6, 0))], "room_id long, start_hour timestamp_ntz, end_hour timestamp_ntz")
    gaps = [(1, "a", at(1, 8), at(3, 1)), (1, "b", at(2), at(6, 0)), (1, "c", at(6, 1), at(7)), (2, "a", at(1), at(9))]
    outages = spark.createDataFrame(gaps, "room_id long, device string, gap_start timestamp_ntz, gap_end timestamp_ntz")
    got = [(r.start_hour.day, r.device, r.overlap_seconds / 3600, r.open_start, r.open_end) for r in airing.spells_with_outages(spells, outages).orderBy("device").collect()]
    assert got == [(1, "a", 39.0, True, False), (1, "b", 58.0, False, True)]


def test_quantiles_of_any_period_come_from_daily_summaries(spark):
    draw = random.Random(2)
    start = dt(2025, 12, 29)
    rows = [(1, start + td(minutes=i), round(draw.gauss(20, 4), 1), float(i % 7)) for i in range(40 * 1440)]
    summaries = quantiles.daily_summaries(spark.createDataFrame(rows, "room_id long, ts timestamp_ntz, temp double, rh double"))
    got = quantiles.period_quantiles(summaries).collect()
    assert len(got) == 2 * (6 + 3 + 2 + 1)
    for r in got:
        begin = dt.combine(r.start, dt.min.time())
        own = [x[2 if r.measure == "temp" else 3] for x in rows if r.grain == "all" or (
            x[1].isocalendar()[:2] == begin.isocalendar()[:2] if r.grain == "week" else x[1].year == begin.year and (r.grain == "year" or x[1].month == begin.month))]
        assert r.n == len(own)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert v in own and sum(x < v for x in own) <= (q + 0.01) * len(own) and sum(x <= v for x in own) >= (q - 0.01) * len(own)


def test_missing_moisture_is_computed_and_the_rest_stays(spark):
    rows = [(i, 1, "a", None, None, t, rh, dpt, None, None) for i, (t, rh, dpt) in enumerate([(20.0, 50.0, None), (20.0, 50.0, 3.0), (20.0, 0.0, None), (20.0, 101.0, None), (120.0, 50.0, None)])]
    got = [tuple(r)[6:] for r in completion.complete_readings(spark.createDataFrame(rows, SCHEMA)).orderBy("msg_id").collect()]
    assert got == [
        (9.26, 1.166, 8.62, ["dpt", "vpd", "abs_hum"]), (3.0, 1.166, 8.62, ["vpd", "abs_hum"]),
        (None, 2.333, 0.0, ["vpd", "abs_hum"]), (None, None, None, []), (None, None, None, [])]


def test_a_message_comes_whole_from_its_earliest_valid_copy(spark):
    nan = float("nan")
    copies = [
        (1, 7, "a", dt(2026, 1, 2), dt(2026, 1, 3), 21.0, 50.0, 9.0, 1.0, 1.0),
        (1, 7, "b", dt(2026, 1, 1), dt(2026, 1, 2), 20.0, 51.0, nan, None, 2.0),
        (1, 7, "c", dt(2026, 1, 1), dt(2026, 1, 1), nan, 52.0, 8.0, 3.0, 3.0),
    ]
    assert [tuple(r) for r in feed.clean_readings(spark.createDataFrame(copies, SCHEMA)).collect()] == [
        (1, 7, "b", dt(2026, 1, 1), dt(2026, 1, 2), 20.0, 51.0, None, None, 2.0)]
    assert monitoring.outages(feed.clean_readings(spark.createDataFrame(copies, SCHEMA))).count() == 0
