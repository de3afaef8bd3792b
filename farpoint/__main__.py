"""Run one farpoint job from the command line and store its result.

    python -m farpoint baseline.top_anomalies /data/connections /data/out/top --format json
    spark-submit --py-files farpoint.zip farpoint/__main__.py models.kmeans_simple_run /data/connections /data/out/profile --k 30

The job is ``<module>.<function>`` from ``farpoint.jobs``; extra ``--name value``
options are passed to it as keyword arguments (numbers are converted).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="farpoint", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under farpoint.jobs, e.g. models.detect_anomalies")
    parser.add_argument("folder", help="folder holding the Parquet tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args, extra = parser.parse_known_args(argv)
    kwargs = {}
    for key, value in zip(extra[::2], extra[1::2]):
        kwargs[key.lstrip("-").replace("-", "_")] = _value(value)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"farpoint.jobs.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"farpoint {args.job}").getOrCreate()
    job(spark, args.folder, **kwargs).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
