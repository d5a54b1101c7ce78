"""Helpers shared by the tests: table views in DuckDB and tolerant frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from pathlib import Path

import duckdb
import pandas as pd

PROJECT_TABLES = ("video_ratings", "holdout_ratings", "view_log", "rating_lines", "titles", "curated_pairs",
                  "playback_stretches")


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck_with_tables(tables_dir: str | Path, names=PROJECT_TABLES) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo is not None else ts
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2 and not hasattr(v[0], "_fields"):
        return tuple(sorted((k, _norm(x)) for k, x in v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(v):
    """Sort key that tolerates None and rounds floats."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, (int,)):
        return (1, v)
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=False) for r in df.collect()], cols)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    recs = [dict(zip(cols, r)) for r in res.fetchall()]
    return cols, rows_of(recs, cols)


def compare_rows(got_cols, got, want_cols, want, tol: float = 1e-6) -> str | None:
    """None when the two multisets of rows agree (floats within ``tol``), else a message."""
    if list(got_cols) != list(want_cols):
        return f"columns differ: {got_cols} vs {want_cols}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(got, key=lambda r: tuple(_key(x) for x in r))
    w = sorted(want, key=lambda r: tuple(_key(x) for x in r))
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, tol)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[0][0]} vs {bad[0][1]}"
    return None


def shuffle_files(spark) -> set[str]:
    """The shuffle data files on the disks of a session on one machine."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def new_shuffle_files(spark, before: set[str], seconds: float = 20) -> set[str]:
    """The shuffle files that stay although they were not there ``before``; Spark deletes files in the background."""
    end = time.time() + seconds
    while (new := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.2)
    return new
