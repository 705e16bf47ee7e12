"""Command line for the jobs that write their results.

    python -m skein word-count --tables /data/tables --out /out/word_count
    python -m skein traffic-totals --tables /data/tables --out /out/totals --quarantine /out/bad
    python -m skein companions --tables /data/tables --out /out/companions

``--tables`` is the folder holding the input tables as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse

from skein.plans import text, tracks, traffic
from skein.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skein")
    parser.add_argument("job", choices=[
        "word-count", "word-count-tuples", "traffic-records", "traffic-totals", "gps-points",
        "proximity-points", "companions", "export",
    ])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--quarantine")
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.job == "word-count":
        text.run_word_count(spark, args.tables, args.out)
    elif args.job == "word-count-tuples":
        text.run_word_count_tuples(spark, args.tables, args.out)
    elif args.job == "traffic-records":
        traffic.run_traffic_records(spark, args.tables, args.out, args.quarantine or f"{args.out}_quarantine", args.strict)
    elif args.job == "traffic-totals":
        traffic.run_traffic_totals(spark, args.tables, args.out, args.quarantine, args.strict)
    elif args.job == "gps-points":
        tracks.run_gps_points(spark, args.tables, args.out, args.quarantine or f"{args.out}_quarantine", args.strict)
    elif args.job == "proximity-points":
        tracks.run_proximity_points(spark, args.tables, args.out, args.quarantine, args.strict)
    elif args.job == "companions":
        tracks.run_companion_devices(spark, args.tables, args.out)
    elif args.job == "export":
        text.dataset_export(spark, args.tables, args.out)


if __name__ == "__main__":
    main()
