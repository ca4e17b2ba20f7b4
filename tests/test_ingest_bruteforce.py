"""CSV ingest against a plain-Python reading of the same stored lines."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re

import pytest

from climate_spark.plans import exports
from climate_spark.sources.csv_exports import REQUIRED_HEADERS

DATE = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?")
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
WS = " \t\r\n\f\v"


def _date(text):
    if text is None:
        return None
    m = DATE.fullmatch(text.strip(WS))
    if not m:
        return None
    d, mo, y, h, mi, s = (int(g) if g else 0 for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def _number(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def brute_force(rooms, files, lines, rejects=None, counts=None):
    latest = {}
    for f in files:
        k = (f["exported_at"], f["file_id"])
        if f["path"] not in latest or k > latest[f["path"]][0]:
            latest[f["path"]] = (k, f["file_id"])
    by_file = {}
    for ln in lines:
        by_file.setdefault(ln["file_id"], {})[ln["line_no"]] = ln["line"]
    out = set()
    for r in rooms:
        if r["csv_path"] not in latest:
            continue
        fid = latest[r["csv_path"]][1]
        body = by_file.get(fid, {})
        if 1 not in body:
            continue
        header = body[1]
        header = header[1:] if header.startswith("\ufeff") else header
        header = header[:-1] if header.endswith("\r") else header
        names = header.split(",")
        if any(h not in names for h in REQUIRED_HEADERS):
            continue
        pos = {c: names.index(h) for h, c in REQUIRED_HEADERS.items()}
        if counts is not None:
            counts.setdefault(r["room_id"], (fid, 0, 0))
        for no, text in body.items():
            if no == 1:
                continue
            text = text[:-1] if text.endswith("\r") else text
            if text == "":
                continue
            fields = next(csv.reader([text]))

            def f(c):
                return fields[pos[c]] if pos[c] < len(fields) else None

            ts, temp, rh = _date(f("ts")), _number(f("temp")), _number(f("rh"))
            ok = ts is not None and temp is not None and rh is not None
            if counts is not None:
                read, kept = counts.get(r["room_id"], (fid, 0, 0))[1:]
                counts[r["room_id"]] = (fid, read + 1, kept + ok)
            if not ok:
                if rejects is not None:
                    rejects.add((r["room_id"], fid, no, body[no], ts is None, temp is None, rh is None))
                continue
            out.add((r["room_id"], fid, no, ts, temp, rh, _number(f("dpt")), _number(f("vpd")), _number(f("abs_hum"))))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_plain_python(spark, data_dir, scale):
    d = os.path.join(data_dir, scale)

    def rows(name):
        return [r.asDict() for r in spark.read.parquet(f"{d}/{name}.parquet").collect()]

    want = brute_force(rows("rooms"), rows("room_files"), rows("csv_lines"))
    got = {tuple(r) for r in exports.ingested(spark, d).collect()}
    assert got == want


def test_rejects_match_plain_python(spark, data_dir):
    d = os.path.join(data_dir, "odd")

    def rows(name):
        return [r.asDict() for r in spark.read.parquet(f"{d}/{name}.parquet").collect()]

    rejects, counts = set(), {}
    brute_force(rows("rooms"), rows("room_files"), rows("csv_lines"), rejects, counts)
    got = {tuple(r) for r in exports.reject_lines(spark, d).collect()}
    assert got == rejects
    got_counts = {r.room_id: (r.file_id, r.read, r.kept) for r in exports.ingest_reject_counts(spark, d).collect()}
    assert got_counts == counts
