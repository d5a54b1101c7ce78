"""Command line: run one job over a folder of tables and write or show its result.

    python -m likewise JOB TABLES_DIR [--out PATH] [--show N] [--master local[*]]
    python -m likewise --list

JOB is any job function name in ``likewise.plans`` or ``likewise.streaming.jobs``
(for example ``jaccard_similar_items`` or ``user_based_cf``). With ``--out`` the
result is written as parquet; otherwise the first rows are printed. ``run_*``
jobs write their own outputs to ``--out`` (sorted text lines or tables) and
print their report.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from likewise.plans import csv_files, factorization, ingest, prediction, quality, reports, similarity, updates, viewing
from likewise.session import build_session, checkpoint_root
from likewise.streaming import jobs as streaming

MODULES = (similarity, prediction, factorization, ingest, reports, quality, csv_files, updates, viewing, streaming)


def available_jobs() -> dict:
    """Public functions of the plan modules that take (spark, tables_dir)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "start_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and (not name.startswith("run_") or params[2:3] == ["out_path"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="likewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints when the cluster sets none")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = build_session(args.master, args.shuffle_partitions)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    checkpoint_root(spark)
    if args.job.startswith("run_"):
        if not args.out:
            parser.error("run_* jobs write their output: give --out")
        jobs[args.job](spark, args.tables_dir, args.out).show(args.show, truncate=False)
        return 0
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
