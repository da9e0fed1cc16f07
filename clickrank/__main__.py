"""Run one job from the command line.

    spark-submit --master yarn --py-files clickrank.zip clickrank/__main__.py \
        offline_rerank /data/ranking --output /data/out/recall_result
    python -m clickrank validate_action_log /data/ranking --show 20

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever spark-submit or the
environment configures. A job's result is written to ``--output`` when the
job takes one (or to a fresh folder under the checkpoint directory), and
``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from clickrank.plans import impression_reports, keyed_jobs, list_history, list_reports, log_reports, model_reports, rerank, saved_models, stages
from clickrank.streaming import jobs as streaming_jobs

MODULES = [impression_reports, list_history, saved_models, rerank, stages, model_reports, log_reports, list_reports, keyed_jobs, streaming_jobs]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="clickrank", description="Run one clickrank job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="where a writing job puts its table")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="another parameter of the job, such as k=5")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickrank-{args.job}").getOrCreate()
    fn = jobs[args.job]
    kwargs = {}
    if args.output and "output" in inspect.signature(fn).parameters:
        kwargs["output"] = args.output
    for name, _, value in (setting.partition("=") for setting in args.set):
        if name not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} has no parameter {name!r}")
        try:
            kwargs[name] = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            kwargs[name] = value
    result = fn(spark, args.data_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
