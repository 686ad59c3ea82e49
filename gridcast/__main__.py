"""Command line: run one job over a folder of landing tables and write its result.

    python -m gridcast build_master_features /data/landing --out /data/out/master --master local[8]
    python -m gridcast --list
"""

from __future__ import annotations

import argparse
import inspect

from gridcast.jobs import audits, features, forecasting, landing, loads, monitoring, news, quality, replay, reports, streams, summaries, trading
from gridcast.session import build_session

MODULES = [landing, features, monitoring, quality, forecasting, trading, news, streams, summaries, audits, loads, replay, reports]


def jobs() -> dict:
    """Every public job function ``name(spark, folder, ...)`` of the job modules."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "sf_dir"]:
                out[name] = fn
    return out


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="gridcast", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("folder", nargs="?", help="folder holding <table>.parquet landing tables")
    p.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    p.add_argument("--list", action="store_true", help="list the jobs")
    a = p.parse_args(argv)
    table = jobs()
    if a.list or not a.job:
        for name, fn in sorted(table.items()):
            print(f"{name:32s} {((fn.__doc__ or "").strip().splitlines() or [""])[0]}")
        return
    spark = build_session(a.master)
    df = table[a.job](spark, a.folder)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
    else:
        df.show(20, truncate=80)


if __name__ == "__main__":
    main()
