"""Run one job over a folder of tables and write its result as Parquet.

    python -m lexiroute JOB TABLES_DIR OUTPUT [--master URL] [--partitions N]

JOB is the name of a job function in ``lexiroute.plans`` (for example ``top_words``,
``triangle_counts`` or ``flight_delay_report``); ``python -m lexiroute --list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

JOB_MODULES = ("corpus_jobs", "mining_jobs", "flight_jobs", "network_jobs", "feed_jobs", "model_jobs")


def _modules():
    import importlib

    return [importlib.import_module(f"lexiroute.plans.{m}") for m in JOB_MODULES]


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    names = [p.name for p in params]
    rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
    return names[:2] == ["spark", "tables_dir"] and rest_optional and sig.return_annotation in ("DataFrame", DataFrame)


def find_job(name: str):
    for module in _modules():
        fn = getattr(module, name, None)
        if fn is not None and _is_job(fn) and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}; see --list")


def list_jobs() -> list[str]:
    names = set()
    for module in _modules():
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lexiroute", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master URL; omit when submitted to a cluster")
    parser.add_argument("--partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(list_jobs()))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    job = find_job(args.job)
    from lexiroute.session import build_session

    spark = build_session(args.master, app_name=f"lexiroute-{args.job}", shuffle_partitions=args.partitions)
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
