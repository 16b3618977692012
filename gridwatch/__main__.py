"""Run one job and write its result.

    python -m gridwatch <job> <tables_dir> <output_dir> [--format parquet] [--master local[8]]
    python -m gridwatch --list

Jobs are the public functions of ``gridwatch.plans`` that take
``(spark, tables_dir)``. Set ``spark.checkpoint.dir`` to shared storage when
running on a cluster; jobs that write keep their tables there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gridwatch.plans import (device_queries, history_queries, metric_queries, plant_queries, scada_queries,
                             sink_queries, stream_queries)
from gridwatch.session import build_session

_MODULES = (stream_queries, sink_queries, metric_queries, scada_queries, device_queries, history_queries,
            plant_queries)


def jobs() -> dict[str, object]:
    """Job name -> function, the first module defining a name winning."""
    found: dict[str, object] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__ or name in found:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gridwatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.tables_dir or not args.output_dir:
        parser.error("give a known job, a tables folder and an output folder (see --list)")
    spark = build_session(f"gridwatch-{args.job}", master=args.master)
    registry[args.job](spark, args.tables_dir).write.format(args.format).mode("overwrite").save(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
