"""Readers for raw and cleaned access logs.

Both take a line table ``(path, line_no, line)`` (see
:mod:`loglens.sources.lines`) and return typed columns.  Parsing is done
with native expressions: one ``split`` per line, fields picked with ``get``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import field, field_at, field_count, path_day, path_day_or_fail, split_fields, strict_int, trailing_tabs_removed
from loglens.schemas import CLEAN_FIELDS, RAW_FIELDS

RAW_MIN_FIELDS = 10
CLEAN_MIN_FIELDS = 12

# Clean-file fields written as the text ``null`` when missing.
NULLABLE_CLEAN_FIELDS = ["province", "city", "browser_version", "browser_type"]


def parse_raw_access(lines: DataFrame) -> DataFrame:
    """Split raw access lines into ``field_count`` and the ten raw text fields.

    Nothing is dropped: short lines keep NULL for their missing fields, and
    fields past the tenth are ignored.  Text is kept exactly as written.
    """
    fields = split_fields("line")
    count = field_count("line")
    cols = [field_at(fields, i, count).alias(name) for i, name in enumerate(RAW_FIELDS)]
    extra = [c for c in lines.columns if c not in ("path", "line_no", "line")]
    return lines.select("path", "line_no", *extra, count.alias("field_count"), *cols)


def parse_usable_access(lines: DataFrame) -> DataFrame:
    """The ten raw text fields of the lines that have at least ten.

    Trailing empty fields don't count, so a line is usable when its tenth
    field or anything but tabs behind it is not empty.  Every line is split
    once, and text past the tenth field is left in one piece.
    """
    extra = [c for c in lines.columns if c != "line"]
    # As a generated column the fields are computed before all that reads them;
    # a plain one would be split again for each mention in a later filter.
    split = lines.select(*extra, F.explode(F.array(F.split("line", "\t", RAW_MIN_FIELDS + 1))).alias("_fields"))
    rest = trailing_tabs_removed(F.get("_fields", F.lit(RAW_MIN_FIELDS)))
    usable = split.filter((F.get("_fields", F.lit(RAW_MIN_FIELDS - 1)) != "") | (rest != ""))
    return usable.select(*extra, *(F.get("_fields", F.lit(i)).alias(name) for i, name in enumerate(RAW_FIELDS)))


def with_path_date(df: DataFrame, column: str = "log_date", strict: bool = False) -> DataFrame:
    """Add the day of each row's file, taken from ``access/yyyy/MM/dd`` in its path.

    With ``strict`` the job fails, naming the file, when a path has no day.
    """
    day = path_day_or_fail("path") if strict else path_day("path")
    return df.withColumn(column, day)


def drop_short_records(df: DataFrame, min_fields: int, count_col: str = "field_count") -> DataFrame:
    """Keep lines with at least ``min_fields`` fields; extra fields are ignored."""
    return df.filter(F.col(count_col) >= min_fields)


def parse_clean_access(lines: DataFrame, strict_day: bool = True) -> DataFrame:
    """Typed records from 12-field clean lines, the day taken from the folder.

    Lines under 12 fields are skipped.  Numbers that are not strict integers
    become NULL; the four nullable text fields map the text ``null`` to NULL
    while every other field keeps its text (a referer ``null`` stays text).
    """
    fields = split_fields("line")
    parsed = lines.select(
        "path",
        "line_no",
        (path_day_or_fail("path") if strict_day else path_day("path")).alias("log_date"),
        field_count("line").alias("field_count"),
        *[field(fields, i).alias(name) for i, name in enumerate(CLEAN_FIELDS)],
    )
    parsed = drop_short_records(parsed, CLEAN_MIN_FIELDS)
    typed = []
    for name in CLEAN_FIELDS:
        c = F.col(name)
        if name in ("login_type", "status"):
            c = strict_int(c, "int")
        elif name == "timestamp_ms":
            c = strict_int(c, "bigint")
        elif name in NULLABLE_CLEAN_FIELDS:
            c = F.nullif(c, F.lit("null"))
        typed.append(c.alias(name))
    return parsed.select("path", "line_no", "log_date", *typed)


def read_raw_access(spark: SparkSession, paths: str | Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Raw access logs at ``paths`` split into the ten text fields plus ``field_count``."""
    from loglens.sources.lines import union_inputs

    return parse_raw_access(union_inputs(spark, paths, fmt))


def read_clean_access(spark: SparkSession, paths: str | Iterable[str], fmt: str = "text") -> DataFrame:
    """Clean 12-field log files at ``paths`` as typed records, day from the folder."""
    from loglens.sources.lines import union_inputs

    return parse_clean_access(union_inputs(spark, paths, fmt))
