"""Run one job of :mod:`tillroll.plans` from the command line.

    python -m tillroll marts.product_sales_mart /data/shop --output /data/out/product_sales
    python -m tillroll learn.customer_segments /data/shop --show 20

``JOB`` is ``<plans module>.<function>``; the function is called with the
session and ``SOURCE`` (a folder of Parquet tables). The result is written as
Parquet to ``--output`` (which must not exist unless ``--replace`` is given)
or its first rows are printed. The checkpoint folder comes from the session's
``spark.checkpoint.dir``; ``--checkpoint-dir`` sets it when the deployment
does not.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from tillroll.session import build_session


def resolve(job: str):
    """The plan function named ``module.function`` inside :mod:`tillroll.plans`."""
    module_name, _, func_name = job.partition(".")
    if not module_name or not func_name or func_name.startswith("_"):
        raise SystemExit(f"job must look like 'marts.product_sales_mart', got {job!r}")
    try:
        module = importlib.import_module(f"tillroll.plans.{module_name}")
    except ModuleNotFoundError as exc:
        raise SystemExit(f"no plans module {module_name!r}") from exc
    func = getattr(module, func_name, None)
    if not callable(func):
        raise SystemExit(f"no job {func_name!r} in tillroll.plans.{module_name}")
    return func


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, such as marts.product_sales_mart")
    parser.add_argument("source", help="folder holding the shop tables as Parquet")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--replace", action="store_true", help="replace --output if it exists")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder, when the session names none")
    args = parser.parse_args(argv)

    func = resolve(args.job)
    spark = build_session(f"tillroll {args.job}", master=args.master)
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
    result = func(spark, args.source)
    if args.output:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
