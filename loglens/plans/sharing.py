"""A copy of the access log for outside analysts: visits can be followed, people can't be identified.

Devices, accounts and addresses are replaced by their HMAC-SHA256 under a
secret key.  There are few enough addresses to hash them all, so a plain hash
would hide nothing; without the key an HMAC can't be computed for any guess.
The key reaches the executors as the value of a subquery: unlike a literal, it
shows in no plan, and so in no event log either.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import storage
from loglens.functions.text import address_part
from loglens.operators.cleaning import classify_browser, coerce_numeric_fields, extract_request_target, kept_access_lines
from loglens.sources.lines import expand_inputs, read_lines

# Block length of SHA-256 and the two bytes with which HMAC pads its key.
BLOCK, INNER, OUTER = 64, 0x36, 0x5C

# A key shorter than this could be guessed.
MIN_KEY_BYTES = 16


def _secret(spark: SparkSession, value: bytes) -> Column:
    """``value`` as a column that no plan text spells out.

    The row is made inside the JVM; ``createDataFrame`` would pass it through a temporary file.
    """
    sc, jvm = spark.sparkContext, spark.sparkContext._jvm
    cells = sc._gateway.new_array(jvm.java.lang.Object, 1)
    cells[0] = bytearray(value)
    rows = jvm.java.util.ArrayList()
    rows.add(jvm.org.apache.spark.sql.RowFactory.create(cells))
    schema = jvm.org.apache.spark.sql.types.StructType.fromDDL("secret binary")
    return DataFrame(spark._jsparkSession.createDataFrame(rows, schema), spark).scalar()


def stand_ins(spark: SparkSession, key: bytes) -> Callable[[str, Column], Column]:
    """A function ``(kind, text)`` that gives the stand-in of a text: HMAC-SHA256 of ``kind:text``, in hex.

    The kind keeps apart an account and a device that happen to have the same text.
    """
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    if len(key) > BLOCK:
        raise ValueError(f"the key must have at most {BLOCK} bytes")
    inner, outer = (_secret(spark, bytes(b ^ pad for b in key.ljust(BLOCK, b"\0"))) for pad in (INNER, OUTER))

    def stand_in(kind: str, text: Column) -> Column:
        message = F.concat(F.lit(f"{kind}:"), text).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

    return stand_in


def shared_records(kept: DataFrame, key: bytes) -> DataFrame:
    """Usable raw lines as clean records without place, query strings or anything that names a person."""
    stand_in = stand_ins(kept.sparkSession, key)
    clean = classify_browser(coerce_numeric_fields(extract_request_target(kept)))
    return clean.select(
        "path", "line_no", "log_date", "app_id",
        stand_in("device", F.col("mid")).alias("device"),
        F.when(F.col("user_id") != "0", stand_in("account", F.col("user_id"))).alias("account"),
        stand_in("address", address_part("ip")).alias("address"),
        "login_type",
        F.substring_index("http_request", "?", 1).alias("page"),
        "status",
        F.substring_index("http_referer", "?", 1).alias("referer"),
        "browser_type", "browser_version", "timestamp_ms",
    )


def share_access_log_job(
    spark: SparkSession, raw_inputs: str | Iterable[str], output: str, key: bytes | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the shared copy as Parquet, one folder per log day, and return it.

    Copies made with the same ``key`` (16 to 64 bytes) can be joined.  Without one, a
    random key is used and forgotten, so nobody can join this copy to another.
    A rerun replaces the days it holds.
    """
    raw_paths = expand_inputs(raw_inputs)
    storage.refuse_output_over_inputs(spark, output, raw_paths)
    shared = shared_records(kept_access_lines(read_lines(spark, raw_paths, fmt), strict_day=True), key or secrets.token_bytes(32))
    shared.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(output)
    return spark.read.schema(shared.schema).parquet(output).select(shared.columns)
