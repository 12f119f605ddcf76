"""Run one job from the command line and store its result.

    python -m forkcast JOB DATA_DIR [--out PATH] [--master local[8]] [--show N]

DATA_DIR holds the stored tables as ``{name}.parquet``. The result is written
as Parquet to ``--out`` (a new folder), or only shown when ``--out`` is not
given.
"""

from __future__ import annotations

import argparse
import inspect

from forkcast.plans import archive, catalog, evaluation, factorize, models, profile, ratings, trials, visitors
from forkcast.streaming import edits, pages, requests


def jobs() -> dict:
    """Every job function of the plan and streaming modules, by name."""
    found = {}
    for mod in (archive, catalog, evaluation, factorize, models, profile, ratings, trials, visitors,
                edits, pages, requests):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_have_defaults:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="forkcast")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    from forkcast.session import build_session
    from forkcast.sources.tables import write_parquet

    spark = build_session(args.master)
    df = jobs()[args.job](spark, args.data_dir)
    if args.out:
        write_parquet(df, args.out)
        df = spark.read.parquet(args.out)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
