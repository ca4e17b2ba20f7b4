"""Ingest from stored CSV lines: current versions, header checks, parsing, rejects."""

from __future__ import annotations

import datetime as dt

import pytest

from climate_spark.sources import csv_exports

H = "Date,Temperature_Celsius(℃),Relative_Humidity(%),DPT(℃),VPD(kPa),Abs Humidity(g/m³)"


@pytest.fixture(scope="module")
def tables(spark):
    # Rooms, file versions and lines are made up for the test.
    rooms = spark.createDataFrame(
        [(1, "Sala", "casa/sala.csv"), (2, "Sala ", "casa/cocina.csv"), (3, "Sala", "casa/nada.csv"),
         (4, "Patio", "casa/patio.csv")],
        "room_id long, room_name string, csv_path string",
    )
    files = spark.createDataFrame(
        [(10, "casa/sala.csv", dt.datetime(2026, 1, 1)), (11, "casa/sala.csv", dt.datetime(2026, 1, 2)),
         (20, "casa/cocina.csv", dt.datetime(2026, 1, 1)), (40, "casa/patio.csv", dt.datetime(2026, 1, 1)),
         (99, "otra/ruta.csv", dt.datetime(2026, 1, 1))],
        "file_id long, path string, exported_at timestamp_ntz",
    )
    lines = [
        (10, 1, H), (10, 2, "01/01/2026 00:00,20.0,50,1,1,1"),
        (11, 1, "\ufeff" + H + "\r"),
        (11, 2, "01/01/2026 00:00,20.0,50,1,1,1\r"),
        (11, 3, ""),
        (11, 4, '02/01/2026 1:05," 21.5 ","60",x,1.2,9,surplus'),
        (11, 5, "02/01/2026 1:05,21.5,60"),
        (11, 6, "31/02/2026 08:00,20,50,1,1,1"),
        (11, 7, "03/01/2026 08:00,NaN,,1,1,1"),
        (11, 8, "03/01/2026 08:01:30,1e1,4.5e1,1,1,1"),
        (20, 1, "Relative_Humidity(%),Date,Temperature_Celsius(℃),Battery,DPT(℃),VPD(kPa),Abs Humidity(g/m³)"),
        (20, 2, "70,15/01/2025 06:00,-2.0,99,-6.7,0.16,2.95"),
        (40, 1, "Date,Temperature_Celsius(°C),Relative_Humidity(%),Abs Humidity(g/m³)"),
        (40, 2, "01/01/2026 00:00,20.0,50,1"),
    ]
    csv_lines = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    return rooms, files, csv_lines


def test_sources_and_headers(tables):
    rooms, files, lines = tables
    src = {r.room_id: r for r in csv_exports.room_sources(rooms, files).collect()}
    assert (src[1].present, src[1].versions, src[1].file_id) == (True, 2, 11)
    assert (src[3].present, src[3].versions, src[3].file_id) == (False, 0, None)
    chk = {r.file_id: r for r in csv_exports.header_check(files, lines).collect()}
    assert chk[11].ok and chk[20].extra == ["Battery"]
    assert chk[40].missing == ["Temperature_Celsius(℃)", "DPT(℃)", "VPD(kPa)"] and chk[40].extra == ["Temperature_Celsius(°C)"]
    assert chk[99].missing == list(csv_exports.REQUIRED_HEADERS) and chk[99].ok is False


def test_ingest_and_rejects(tables):
    rooms, files, lines = tables
    cur = csv_exports.current_files(rooms, files, lines)
    parsed = csv_exports.parsed_lines(cur, lines)
    kept = {(r.file_id, r.line_no): r for r in csv_exports.kept_rows(parsed).collect()}
    assert sorted(kept) == [(11, 2), (11, 4), (11, 5), (11, 8), (20, 2)]
    assert kept[(11, 4)].temp == 21.5 and kept[(11, 4)].rh == 60.0 and kept[(11, 4)].dpt is None
    assert kept[(11, 4)].ts == dt.datetime(2026, 1, 2, 1, 5)
    assert kept[(11, 5)].dpt is None and kept[(11, 8)].ts == dt.datetime(2026, 1, 3, 8, 1, 30)
    assert (kept[(11, 8)].temp, kept[(11, 8)].rh) == (10.0, 45.0)
    assert (kept[(20, 2)].temp, kept[(20, 2)].rh, kept[(20, 2)].room_id) == (-2.0, 70.0, 2)
    rej = {r.line_no: (r.bad_ts, r.bad_temp, r.bad_rh) for r in csv_exports.rejected_rows(parsed).collect()}
    assert rej == {6: (True, False, False), 7: (False, True, True)}
    counts = {r.room_id: (r.read, r.kept, r.dropped) for r in csv_exports.reject_counts(parsed, cur).collect()}
    assert counts == {1: (6, 4, 2), 2: (1, 1, 0)}


def test_report_fails_without_rooms(spark, tables, tmp_path):
    rooms, files, lines = tables
    with pytest.raises(ValueError):
        csv_exports.report_sources(rooms.where("room_id = 4"), files, lines, str(tmp_path / 'notices'))
