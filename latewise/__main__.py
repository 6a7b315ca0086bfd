"""Run one job over a folder of tables and write its result as Parquet.

    python -m latewise latewise.plans.reports:risk_score /data/tables /out/risk_score

The job is named as ``module:function``; the function takes a session and
the folder of input tables and returns a DataFrame. The output folder must
not exist yet (nothing is overwritten).

Jobs that keep tables take ``--store``, a folder that their later runs open
again: a daily ``ingest_weather_log`` then adds to one log.
"""

from __future__ import annotations

import argparse
import importlib

from latewise.session import build_session
from latewise.sources.tables import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="latewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, e.g. latewise.plans.reports:risk_score")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--store", default=None, help="folder of the tables that the job keeps between runs")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    spark = build_session(f"latewise {function_name}", master=args.master)
    kept = {"store": TableStore(spark, args.store)} if args.store else {}
    job(spark, args.data_dir, **kept).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
