"""Run one named job from the command line and write its result.

    python -m salescast list
    python -m salescast run store_yearly_sales /data/retail /out/store_yearly_sales \\
        --master local[8] --checkpoint-dir /shared/checkpoints
"""

from __future__ import annotations

import argparse
import inspect

from salescast.plans import (
    features,
    forecasting,
    ingest,
    models,
    outlook,
    profiling,
    quality,
    reports,
    runs,
    series,
    streams,
)
from salescast.session import build_session

_MODULES = [reports, profiling, quality, ingest, features, series, forecasting, outlook, models,
            streams, runs]


def jobs() -> dict:
    """Every public job function of the plan modules: (spark, data_dir)."""
    out = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not callable(fn) or not hasattr(fn, "__module__"):
                continue
            if fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salescast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_path")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"salescast-{args.job}", master=args.master, conf=conf)
    try:
        registry[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out_path)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
