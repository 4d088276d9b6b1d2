"""Run one job from the command line.

    python -m attrition <job> <tables_dir> [--out FOLDER] [--show N]
    spark-submit --py-files attrition.zip attrition/__main__.py <job> <tables_dir> --out FOLDER

The job's result is written as Parquet to ``--out`` (a new folder), or its
first ``--show`` rows are printed. ``python -m attrition --list`` names the
jobs. The session is the active one, or a new one from ``build_session``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library by name; each takes a session and a tables folder."""
    from attrition.plans import accounts, drift, evaluation, exports, features, quality, retraining, scoring, traffic, training
    from attrition.streaming import audience, dedupe, histograms, monitor, scheduled, scoring as stream_scoring, volume

    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (accounts, features, evaluation, traffic, drift, training, scoring, exports, quality, retraining):
        for name in getattr(module, "JOBS", ()):
            out[name] = getattr(module, name)
    out.update({
        "stream_request_volume": volume.stream_request_volume,
        "stream_window_histograms": histograms.stream_window_histograms,
        "dedupe_request_stream": dedupe.dedupe_request_stream,
        "score_request_stream": stream_scoring.score_request_stream,
        "drift_monitor_stream": monitor.drift_monitor_stream,
        "scheduled_drift_monitor": scheduled.scheduled_drift_monitor,
        "distinct_customers_over_days": audience.distinct_customers_over_days,
    })
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m attrition", description="Run one churn or drift job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("a job and a tables folder are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    from attrition.session import build_session

    spark = SparkSession.getActiveSession() or build_session()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
