"""Column expressions for the tab-separated text formats.

Every log format here is a line of tab-separated fields with no header and
no quoting.  The writers of these files split lines the way Java's
``String.split`` does, which drops *trailing* empty fields (``"a\\tb\\t\\t"``
has two fields) but keeps inner ones, and treats the empty line as one
empty field.  The helpers below reproduce that with native Spark
expressions so that every parse stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.columns import as_col

# The day of a file is the yyyy/MM/dd that follows ``access/`` in its path.
PATH_DAY_PATTERN = r"access/([0-9]{4}/[0-9]{2}/[0-9]{2})"


def trailing_tabs_removed(line: Column | str) -> Column:
    return F.rtrim(as_col(line), F.lit("\t"))


def split_fields(line: Column | str) -> Column:
    """The tab-separated fields of a line, as split by Spark (trailing empties kept).

    Field ``i`` equals the writers' field ``i`` whenever
    ``field_count(line) > i``; readers filter on the count, or guard with
    :func:`field_at`, before reading a field.  Splitting the raw line avoids
    trimming every line, which costs as much as the split itself.
    """
    return F.split(as_col(line), "\t", -1)


def field_count(line: Column | str) -> Column:
    """Number of fields the way the log writers count them.

    Trailing empty fields are dropped, the empty line is one (empty) field
    and a line made only of tabs has none.  Only lines ending in a tab need
    the trailing tabs trimmed; all others count the raw split.
    """
    line = as_col(line)
    trimmed = trailing_tabs_removed(line)
    return (
        F.when(line == "", F.lit(1))
        .when(line.endswith("\t"), F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, "\t", -1))))
        .otherwise(F.size(split_fields(line)))
        .cast("int")
    )


def field_at(fields: Column | str, index: int, count: Column | str) -> Column:
    """Field ``index`` of a split line, NULL when the line has ``count <= index`` fields."""
    return F.when(as_col(count) > index, F.get(as_col(fields), index))


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(as_col(fields), index)


def strict_int(text: Column | str, type_name: str = "int") -> Column:
    """Parse text that is exactly an optionally signed ASCII integer.

    Anything else (spaces, ``1.5``, ``2e2``, other digits, overflow) gives
    NULL.  The check strips one leading sign and requires the rest to be
    non-empty and made only of ASCII digits, with character functions rather
    than a regular expression, since it runs on several fields of every line.
    """
    text = as_col(text)
    signed = text.startswith("+") | text.startswith("-")
    body = F.when(signed, F.substr(text, F.lit(2))).otherwise(text)
    is_integer = (F.length(body) > 0) & (F.translate(body, "0123456789", "") == "")
    return F.when(is_integer, text.try_cast(type_name))


def path_day(path: Column | str) -> Column:
    """The date in ``.../access/yyyy/MM/dd/...`` of a path, NULL without one."""
    return F.try_to_date(F.regexp_extract(as_col(path), PATH_DAY_PATTERN, 1), "yyyy/MM/dd")


def path_day_or_fail(path: Column | str) -> Column:
    """Like :func:`path_day` but fails the job, naming the file, when absent."""
    path = as_col(path)
    day = path_day(path)
    return F.when(day.isNull(), F.raise_error(F.concat(F.lit("no access/yyyy/MM/dd in path: "), path))).otherwise(day)


def folder_date(path: Column | str) -> Column:
    """The first ``yyyy-MM-dd`` folder or file-name prefix in a path."""
    return F.try_to_date(F.regexp_extract(as_col(path), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")


def address_part(ip: Column | str) -> Column:
    """The client address without a port suffix: the text before the first space."""
    return F.substring_index(as_col(ip), " ", 1)


def request_target(request: Column | str) -> Column:
    """The middle token of ``METHOD target PROTOCOL``.

    Trailing spaces are removed, then the text is split on single spaces;
    exactly three tokens give the middle one (which may be empty when two
    spaces follow each other), anything else gives one space.
    """
    tokens = F.split(F.rtrim(as_col(request)), " ", -1)
    return F.when(F.size(tokens) == 3, F.get(tokens, 1)).otherwise(F.lit(" "))
