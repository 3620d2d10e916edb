"""Run one job from the command line and write its result as Parquet.

    python -m aviary JOB INPUT_FOLDER OUTPUT_PATH [--master local[8]] [--show N]
    python -m aviary predict_files IMAGE_OR_FOLDER OUTPUT_PATH --model-path MODEL [--method pixels]
    python -m aviary ingest_photo_dump INPUT_FOLDER OUTPUT_PATH --folder CATALOGUE_FOLDER
    python -m aviary --list
"""

from __future__ import annotations

import argparse
import inspect

from aviary.plans import catalog_jobs, feature_jobs, image_jobs, picture_jobs, response_jobs, stored_jobs, vocabulary_jobs

MODULES = (catalog_jobs, vocabulary_jobs, response_jobs, feature_jobs, image_jobs, picture_jobs, stored_jobs)


def jobs() -> dict:
    """Job name to function of (spark, folder) for every public job in the plans modules."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="aviary", description="Run an aviary job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="where to write the result (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--model-path", help="where a training job saves its model, or predict_files finds it")
    parser.add_argument("--method", help="features that a model uses: histogram or pixels")
    parser.add_argument("--folder", help="where a job that writes files keeps them")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in registry or not args.input or not args.output:
        parser.error("need a known job, an input folder and an output path (see --list)")
    options = {k: v for k, v in (("model_path", args.model_path), ("method", args.method), ("folder", args.folder)) if v is not None}
    try:
        inspect.signature(registry[args.job]).bind(None, args.input, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")
    from aviary.session import build_session

    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"aviary-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.input, **options)
    if args.show:
        df.show(args.show, truncate=80)
    df.write.parquet(args.output)


if __name__ == "__main__":
    main()
