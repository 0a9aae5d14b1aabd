"""Line sources: tables of ``(path, line_no, line)`` and raw text files.

All log formats are handled as *line tables*: one row per line with the file
it sits in and its 1-based position there.  Two sources produce them:

* :func:`read_line_table` reads line tables already landed as Parquet (the
  usual form in the warehouse);
* :func:`read_text_lines` reads plain text files straight from storage and
  numbers their lines, without funnelling any file through a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens import storage
from loglens.operators.joins import DEFAULT_BROADCAST_ROWS

LINE_COLUMNS = ["path", "line_no", "line"]
LINE_SCHEMA = "path string, line_no bigint, line string"


def expand_inputs(paths: str | Iterable[str]) -> list[str]:
    """Flatten inputs that may each be a comma-separated list or a glob.

    A path given twice stays twice, so its lines are read twice.
    """
    if isinstance(paths, str):
        paths = [paths]
    out: list[str] = []
    for p in paths:
        out.extend(part.strip() for part in p.split(",") if part.strip())
    if not out:
        raise ValueError("no input paths given")
    return out


def read_line_table(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read one or more Parquet line tables (UNION ALL of all inputs)."""
    return spark.read.parquet(*expand_inputs(paths)).select(*LINE_COLUMNS)


def _conf_bytes(spark: SparkSession, key: str, default: int) -> int:
    """A byte-size setting such as ``134217728``, ``128m`` or ``4MB``."""
    text = str(spark.conf.get(key, str(default))).strip().lower().rstrip("b")
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def _max_file_splits(spark: SparkSession, inputs: list[str], files: int) -> int:
    """Upper bound on the file splits Spark makes: each split is at least
    ``min(maxPartitionBytes, openCostInBytes)`` long, except one per file."""
    smallest = min(
        _conf_bytes(spark, "spark.sql.files.maxPartitionBytes", 128 << 20),
        _conf_bytes(spark, "spark.sql.files.openCostInBytes", 4 << 20),
    )
    return files + storage.total_bytes(spark, inputs) // max(smallest, 1) + 1


def read_text_lines(spark: SparkSession, paths: str | Iterable[str], recursive: bool = True, numbered: bool = True) -> DataFrame:
    """Read text files into ``(path, line_no, line)``.

    Numbering reads the files a second time, so jobs that don't look at
    ``line_no`` pass ``numbered=False`` and get NULL there.
    Line numbers are computed without reading a file in one task: each split
    of a file is numbered locally with ``monotonically_increasing_id`` (which
    is consecutive inside a split), and the line counts of the earlier splits
    of the same file are added from a small per-split table.  That table has
    one row per file split, at most files + bytes / split size, which is known
    from the file listing; it is broadcast when that bound is small.
    Directories are read recursively so ``.../yyyy/MM/dd/`` layouts are found.
    """
    inputs = expand_inputs(paths)
    # Only a newline ends a line: a carriage return belongs to the last field.
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    text = reader.text(inputs)
    if not numbered:
        return text.select(F.col("_metadata.file_path").alias("path"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    raw = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("path", "block_start").agg(F.min("row_id").alias("first_id"), F.count("*").alias("n"))
    per_file = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("lines_before", F.coalesce(F.sum("n").over(per_file), F.lit(0)))
    blocks = blocks.select("path", "block_start", "first_id", "lines_before")
    if _max_file_splits(spark, inputs, len(text.inputFiles())) <= DEFAULT_BROADCAST_ROWS:
        blocks = F.broadcast(blocks)
    numbered = raw.join(blocks, ["path", "block_start"])
    return numbered.select(
        "path",
        (F.col("row_id") - F.col("first_id") + F.col("lines_before") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_lines(spark: SparkSession, paths: str | Iterable[str], fmt: str = "parquet", numbered: bool = True) -> DataFrame:
    """Read a line source in either form: ``parquet`` line tables or ``text`` files (see :func:`read_text_lines`)."""
    if fmt == "parquet":
        return read_line_table(spark, paths)
    if fmt == "text":
        return read_text_lines(spark, paths, numbered=numbered)
    raise ValueError(f"unknown line format: {fmt}")


def lines_in_folders(lines: DataFrame, folders: Iterable[str] | None) -> DataFrame:
    """The lines of files under the given folders; a folder named twice counts twice, None means all."""
    if folders is None:
        return lines
    named = F.array(*(F.lit(folder.rstrip("/") + "/") for folder in folders)).cast("array<string>")
    again = F.explode(F.filter(named, lambda folder: F.startswith(F.col("path"), folder)))
    return lines.withColumn("_folder", again).drop("_folder")


def union_inputs(spark: SparkSession, paths: str | Iterable[str], fmt: str = "parquet") -> DataFrame:
    """UNION ALL of every input (comma-separated lists and globs allowed), as lines."""
    return read_lines(spark, expand_inputs(paths), fmt)
