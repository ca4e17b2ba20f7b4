"""Room documents: nine sections per room, JSON with explicit nulls, and the upsert."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from climate_spark.plans import documents
from climate_spark.streaming import exports as stream_exports

H = "Date,Temperature_Celsius(℃),Relative_Humidity(%),DPT(℃),VPD(kPa),Abs Humidity(g/m³)"


def _tables(spark, extra_version=False):
    # Made-up registry, export versions and lines.
    rooms = spark.createDataFrame(
        [(1, "Sala", "a.csv"), (2, "Cocina", "b.csv")], "room_id long, room_name string, csv_path string"
    )
    files = [(10, "a.csv", dt.datetime(2026, 1, 1)), (20, "b.csv", dt.datetime(2026, 1, 1))]
    lines = [
        (10, 1, H), (10, 2, "01/01/2026 00:00,20,50,1,1,"), (10, 3, "01/01/2026 01:00,21,55,1,1,1"),
        (20, 1, H), (20, 2, "01/01/2026 00:00,5,80,1,1,1"),
        (21, 1, H), (21, 2, "01/01/2026 00:00,6,81,1,1,1"), (21, 3, "02/01/2026 00:00,7,82,1,1,1"),
    ]
    if extra_version:
        files.append((21, "b.csv", dt.datetime(2026, 1, 2)))
    return (
        rooms,
        spark.createDataFrame(files, "file_id long, path string, exported_at timestamp_ntz"),
        spark.createDataFrame(lines, "file_id long, line_no int, line string"),
    )


def test_documents_have_every_section_and_explicit_nulls(spark):
    rooms, files, lines = _tables(spark)
    table = tempfile.mkdtemp(prefix="docs-")
    docs = documents.refresh_documents(spark, rooms, files, lines, table)
    assert set(documents.SECTIONS) <= set(docs.columns) and docs.count() == 2
    out = os.path.join(tempfile.mkdtemp(prefix="json-"), "docs")
    documents.write_documents(docs, out)
    first = [ln for f in sorted(os.listdir(out)) if f.endswith(".json") for ln in open(os.path.join(out, f), encoding="utf-8")]
    doc = json.loads([d for d in first if '"room_id":1' in d][0])
    assert doc["hourly"]["abs"] == [None, 1.0]
    assert len(doc["pattern"]["temp"]) == 24 and doc["pattern"]["temp"][3] is None
    assert doc["daily_detail"] == ["2026-01-01"]
    curve = spark.read.parquet(f"{table}/day_curves/version=0").where("room_id = 1").collect()
    assert [(str(r["day"]), r["hm"], r["temp"], r["month"]) for r in curve] == [("2026-01-01", ["00:00"], [20.0], "2026-01")]


def test_refresh_rebuilds_only_changed_rooms(spark):
    table = tempfile.mkdtemp(prefix="docs-")
    v0 = {r.room_id: r for r in documents.refresh_documents(spark, *_tables(spark), table).collect()}
    v1 = {r.room_id: r for r in documents.refresh_documents(spark, *_tables(spark, True), table).collect()}
    assert v1[1] == v0[1]
    assert v0[2].summary.n == 1 and v1[2].summary.n == 2
    rebuilt = spark.read.parquet(f"{table}/rebuilt/version=1").select("room_id").distinct().collect()
    assert [r.room_id for r in rebuilt] == [2]
    assert [r.room_id for r in spark.read.parquet(f"{table}/documents/version=1").collect()] == [2]
    # A run without news writes no document and still returns them all.
    v2 = {r.room_id: r for r in documents.refresh_documents(spark, *_tables(spark, True), table).collect()}
    assert v2 == v1 and not os.path.exists(f"{table}/documents/version=2")


def test_incremental_ingest_survives_a_stop_before_the_ledger(spark, monkeypatch):
    rooms, files, lines = _tables(spark, True)
    table = tempfile.mkdtemp(prefix="incr-")
    stream_exports.incremental_ingest(spark, rooms, files, lines, table, cutoff=dt.datetime(2026, 1, 1, 12))
    real = stream_exports.apply_versions

    def stopped(*args, **kwargs):
        # rows are written, then the run stops before its ledger entry
        from pyspark.sql import DataFrameWriter

        original = DataFrameWriter.parquet

        def failing(self, path, *a, **k):
            if path.endswith("/ledger"):
                raise RuntimeError("stopped")
            return original(self, path, *a, **k)

        monkeypatch.setattr(DataFrameWriter, "parquet", failing)
        try:
            real(*args, **kwargs)
        finally:
            monkeypatch.setattr(DataFrameWriter, "parquet", original)

    monkeypatch.setattr(stream_exports, "apply_versions", stopped)
    with pytest.raises(RuntimeError):
        stream_exports.incremental_ingest(spark, rooms, files, lines, table)
    monkeypatch.setattr(stream_exports, "apply_versions", real)
    out = stream_exports.incremental_ingest(spark, rooms, files, lines, table)
    assert sorted((r.file_id, r.line_no) for r in out.collect()) == [(10, 2), (10, 3), (21, 2), (21, 3)]
