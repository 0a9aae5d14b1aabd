"""File-system operations through Hadoop's FileSystem API.

Jobs publish outputs by writing to a fresh folder and then renaming, and
keep small marker files; going through Hadoop's API makes that work on any
store the cluster can reach (HDFS, object stores, local disk).  Nothing here
deletes a path it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority added)."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; the parent of ``dst`` is created first."""
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder the calling job created in this run."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small, immutable marker file; readers see it whole or not at all.

    The text goes to a unique temporary name beside the target and is then
    renamed into place.  Markers are never overwritten: when ``path`` already
    exists the call fails, so commits are recorded as new marker files.
    """
    fs, p = _path(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    fs.mkdirs(p.getParent())
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def refuse_output_over_inputs(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Fail when an output path equals or contains any input path, or a match of an input pattern."""
    out = qualified(spark, output).rstrip("/")
    for raw in inputs:
        fs, pattern = _path(spark, raw)
        matches = [qualified(spark, str(st.getPath())) for st in fs.globStatus(pattern) or []]
        for inp in matches or [qualified(spark, raw)]:
            if inp.rstrip("/") == out or inp.startswith(out + "/"):
                raise ValueError(f"output path {output} contains input {inp}")


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total length of the files under ``paths`` (globs allowed), from file metadata."""
    total = 0
    for path in paths:
        fs, p = _path(spark, path)
        statuses = fs.globStatus(p)
        if statuses is None:
            continue
        for st in statuses:
            total += int(fs.getContentSummary(st.getPath()).getLength())
    return total
