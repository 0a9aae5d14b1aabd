"""Helpers that several text operators share: word columns, Arrow mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space that separates words: the space, and tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_file(path: str) -> bytes:
    """Contents of a small local model file."""
    with open(path, "rb") as file:
        return file.read()


def words(text: Column) -> Column:
    """The words of a text as an array: runs of anything but white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def spaced_words(text: Column) -> Column:
    """The same words as :func:`words`, each with the white space after it, the first also with that before it."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def field_of(docs: DataFrame, key: str, column: str) -> str | None:
    """Name of the field of ``key`` that ``column`` means, or None if it is a column of its own."""
    return column.removeprefix(f"{key}.") if column not in docs.columns and column.startswith(f"{key}.") else None


def map_texts(
    docs: DataFrame,
    columns: list[str],
    make: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]],
    **fields: str | T.DataType,
) -> DataFrame:
    """Run ``make()`` once per task and its result on every Arrow batch of ``columns``.

    Only ``columns`` travel to Python.  The first one (the key) is returned as
    it came, followed by ``fields``, whose values the function gives as a dict
    of arrays in the order of the batch.  If the key is a struct, ``key.field``
    names a column inside it, which then travels only once.
    """
    inner = [field_of(docs, columns[0], c) for c in columns]
    kinds = [T.StructField(k, v if isinstance(v, T.DataType) else T._parse_datatype_string(v)) for k, v in fields.items()]
    schema = T.StructType([T.StructField("key", docs.schema[columns[0]].dataType), *kinds])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = make()
        for batch in batches:
            if batch.num_rows:
                beside = iter(batch.columns)
                whole = [next(beside) if field is None else pc.struct_field(batch.column(0), field) for field in inner]
                got = each(pa.RecordBatch.from_arrays(whole, [f"c{k}" for k in range(len(whole))]))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(got[k]) for k in fields)], ["key", *fields])

    chosen = docs.select(*(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(columns) if inner[k] is None))
    return chosen.mapInArrow(run, schema).withColumnRenamed("key", columns[0])

