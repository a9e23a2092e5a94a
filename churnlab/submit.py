"""Command-line entry for ``spark-submit``: the cohort export, the training job and the
monthly refresh.

    spark-submit churnlab/submit.py export --tables DIR --out DIR [--month 201702] [--feature-cutoff 20170201]
    spark-submit churnlab/submit.py train --tables DIR --model DIR [--c 1.0] [--tol 1e-4]
    spark-submit churnlab/submit.py refresh --tables DIR --out DIR [--train-month 201701] [--score-month 201703]
        [--log-cutoff 20160301] [--c 1.0] [--tol 1e-4]
"""

from __future__ import annotations

import argparse
import calendar

from pyspark.sql import SparkSession

from churnlab.operators.labels import LOG_CUTOFF
from churnlab.plans import cohort, models, monitoring
from churnlab.session import build_session


def month_days(month: str) -> tuple[int, int]:
    """First and last day (yyyyMMdd) of a month given as yyyyMM."""
    year, number = divmod(int(month), 100)
    return int(month) * 100 + 1, int(month) * 100 + calendar.monthrange(year, number)[1]


def parser() -> argparse.ArgumentParser:
    found = argparse.ArgumentParser(prog="churnlab")
    jobs = found.add_subparsers(dest="job", required=True)
    export = jobs.add_parser("export", help="write the cohort training table")
    export.add_argument("--out", required=True, help="folder to write below")
    export.add_argument("--month", type=month_days, default="201702", help="month of expiry, yyyyMM")
    export.add_argument("--feature-cutoff", type=int, help="use only rows before this day (yyyyMMdd) for features")
    train = jobs.add_parser("train", help="train and save the cohort model")
    train.add_argument("--model", required=True, help="new folder for the model")
    refresh = jobs.add_parser("refresh", help="take in the delivered release, retrain and score the newest cohort")
    refresh.add_argument("--out", required=True, help="folder to write the run below")
    refresh.add_argument("--train-month", type=int, default=201701, help="month of expiry to learn from, yyyyMM")
    refresh.add_argument("--score-month", type=int, default=201703, help="month of expiry to score, yyyyMM")
    refresh.add_argument("--log-cutoff", type=int, default=LOG_CUTOFF, help="last day for a user's first listening (yyyyMMdd)")
    for job in (train, refresh):
        job.add_argument("--c", type=float, default=models.DEFAULT_C, help="inverse regularisation strength")
        job.add_argument("--tol", type=float, default=models.DEFAULT_TOL, help="convergence tolerance")
    for job in (export, train, refresh):
        job.add_argument("--tables", required=True, help="folder of Parquet tables")
    return found


def main(arguments: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Runs one job and returns the folder that it wrote."""
    args = parser().parse_args(arguments)
    spark = spark or build_session()
    if args.job == "export":
        start, end = args.month
        return cohort.export_cohort_features(spark, args.tables, args.out, target_start=start, target_end=end,
                                             feature_cutoff=args.feature_cutoff)
    if args.job == "refresh":
        return monitoring.refresh_release(spark, args.tables, args.out, args.train_month, args.score_month, args.log_cutoff,
                                          args.c, args.tol)
    return models.train_cohort_model(spark, args.tables, args.c, args.tol, model_dir=args.model)["path"]


if __name__ == "__main__":
    print(main())
