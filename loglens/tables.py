"""Access to a folder of landed tables (``<root>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loglens.sources.lines import read_line_table


class TableFolder:
    """The landed tables of one environment, each stored as ``<name>.parquet``.

    Line tables (``access_log``, ``clean_log``, ``geo_lines``,
    ``visitor_day_lines``, ``referer_count_lines``, ``action_log``) hold
    ``(path, line_no, line)``; ``ip_ranges`` and ``device_labels`` are typed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def lines(self, name: str) -> DataFrame:
        return read_line_table(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
