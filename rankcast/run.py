"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files rankcast.zip rankcast/run.py JOB DATA_DIR OUTPUT
    python -m rankcast.run analyze_seasons /data/league /data/out/analyze

``JOB`` is the name of a job function in :mod:`rankcast.plans` or
:mod:`rankcast.streaming` that takes ``(spark, data_dir)``. The result is
written to ``OUTPUT`` (which must not exist yet); ``--show N`` prints the
first rows instead.
"""

from __future__ import annotations

import argparse
import sys

from rankcast.plans import event_jobs, feed_jobs, history_jobs, model_jobs, request_jobs
from rankcast.session import build_session
from rankcast.streaming import chat, live
from rankcast.streaming import jobs as stream_jobs
from rankcast.streaming import monitors as stream_monitors

# Searched in this order; a name found in a streaming module runs its
# streaming form.
JOB_MODULES = (stream_monitors, stream_jobs, live, chat, model_jobs, history_jobs, feed_jobs, event_jobs,
               request_jobs)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rankcast.run", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(f"rankcast-{args.job}")
    result = job(spark, args.data_dir)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
