"""Rollups and alarms that are kept current end as if made at once, however the feed is cut and where a run stops."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime as dt
from datetime import timedelta as td

import pytest

from climate_spark.streaming import alarms, rollups

SCHEMA = (
    "msg_id long, room_id long, device string, ts timestamp_ntz, received_at timestamp_ntz, temp double, rh double, "
    "dpt double, vpd double, abs_hum double"
)


@pytest.fixture(scope="module")
def rows():
    """Made-up messages over two months: late ones, repeated ones, and copies without a value."""
    draw, out = random.Random(8), []
    for i in range(300):
        t = dt(2026, 1, 20) + td(minutes=draw.randrange(40 * 1440))
        came = t + td(minutes=draw.choice([1, 5, 5000]))
        row = [i, draw.choice([1, 2]), draw.choice("ab"), t, came, draw.randrange(200) / 10, float(draw.randrange(100)), None, None, None]
        if i % 7 == 0:
            out.append((*row[:4], came - td(minutes=1), None, *row[6:]))
        out += [tuple(row)] + [(*row[:4], came + td(days=draw.randrange(30)), *row[5:])] * (i % 5 == 0)
    return sorted(out, key=lambda r: r[4])


def test_rollups_of_many_runs_equal_those_of_one(spark, rows, monkeypatch):
    whole, steps = (tempfile.mkdtemp(prefix="rollups-") for _ in range(2))
    feed = spark.createDataFrame(rows, SCHEMA).cache()
    rollups.update_rollups(feed, whole)
    cutoffs = [rows[40][4], rows[40][4], rows[200][4], None]
    for k, cutoff in enumerate(cutoffs):
        if k == 2:  # a run that stops before its last step
            with monkeypatch.context() as m:
                m.setattr(spark, "createDataFrame", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    rollups.update_rollups(feed, steps, rows[150][4])
        rollups.update_rollups(feed, steps, cutoff)
    want, got = ({tuple(r) for r in rollups.read_rollups(spark, d).collect()} for d in (whole, steps))
    assert got == want
    totals = {}
    for r in got:
        totals[r[0], r[1]] = totals.get((r[0], r[1]), 0) + r[3]
    assert all(len({totals[g, room] for g in rollups.GRAINS}) == 1 for room in (1, 2)) and sum(totals.values()) == 4 * 300


@pytest.mark.parametrize("cuts", [[], [100, 101, 250]])
def test_alarms_don_t_depend_on_batches(spark, rows, cuts):
    want = set()
    for key in {r[1:3] for r in rows}:
        came = sorted({r[4] for r in rows if r[1:3] == key})
        for a, b in zip(came, [*came[1:], None]):
            if (b or rows[-1][4]) - a > td(hours=2):
                want.add((*key, a, a + td(hours=2), b))
    out = tempfile.mkdtemp(prefix="alarms-")
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        batch = spark.createDataFrame(rows[a:b], SCHEMA)
        for _ in range(1 + (i == 1)):  # the second batch runs again, as after a stop
            alarms.silence_batch(batch, i, out)
    got = [tuple(r) for r in alarms.read_alarms(spark, out).collect()]
    assert set(got) == want and len(got) == len(want)
