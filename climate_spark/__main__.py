"""Run one job over a folder of tables and write its result.

    python -m climate_spark JOB TABLES_DIR OUT_DIR [--format parquet|json] [--master local[*]]
    python -m climate_spark --list
"""

from __future__ import annotations

import argparse
import sys

from climate_spark.plans import documents, exports, feed, requests


def jobs() -> dict:
    """Every batch job by name, each a function of (spark, tables_dir)."""
    out = {}
    for module in (feed, requests, exports):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                out[name] = fn
    for name in ("room_documents", "readings", "valid_rows", "feed_table", "request_table", "requested_detail",
                 "ingested", "csv_readings"):
        out.pop(name, None)
    out["room_documents"] = documents.feed_room_documents
    out["build_room_dashboards"] = documents.build_room_dashboards
    out["refresh_room_documents"] = documents.refresh_room_documents
    return out


def main(argv=None) -> int:
    known = jobs()
    p = argparse.ArgumentParser(prog="climate_spark", description="Run a room-climate job with Spark.")
    p.add_argument("job", nargs="?", choices=sorted(known))
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("out_dir", nargs="?")
    p.add_argument("--format", default="parquet", choices=("parquet", "json"))
    p.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        p.error("JOB, TABLES_DIR and OUT_DIR are required")
    from pyspark.sql import SparkSession

    from climate_spark.session import build_session, configure

    spark = build_session(args.master) if args.master else configure(SparkSession.builder.getOrCreate())
    df = known[args.job](spark, args.tables_dir)
    w = df.write.mode("overwrite")
    (w.option("ignoreNullFields", False).json(args.out_dir) if args.format == "json" else w.parquet(args.out_dir))
    return 0


if __name__ == "__main__":
    sys.exit(main())
