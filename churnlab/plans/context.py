"""Lazy access to the warehouse tables of one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnlab.sources.tables import read_table


class Tables:
    """Declared-schema scans of the tables below ``base_dir``.

    Scans are lazy DataFrames; nothing is read until a query runs, and each
    query reads only the columns and row groups it needs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payment_txns")

    @cached_property
    def logs(self) -> DataFrame:
        return self.table("user_logs")

    @cached_property
    def labels(self) -> DataFrame:
        return self.table("churn_labels")

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("feed_lines")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("score_requests")
