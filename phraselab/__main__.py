"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files phraselab.zip -m phraselab classify_text \\
        --data hdfs:///data/reviews --out hdfs:///reports/classify_text

or, with the package importable, ``python -m phraselab JOB --data DIR --out DIR``.
The session is the one ``spark-submit`` configures (``getOrCreate``); jobs
that write models, tables or stream state use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from phraselab.plans import model_jobs, report_jobs, sketch_jobs, stream_jobs, study_jobs, text_jobs

MODULES = [text_jobs, model_jobs, report_jobs, sketch_jobs, stream_jobs, study_jobs]


def jobs() -> dict:
    """Every public job function ``(spark, data_dir) -> DataFrame``, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="phraselab", description="Run one phraselab job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--data", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder to write the result to (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"phraselab-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data)
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
