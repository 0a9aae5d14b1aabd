r"""Chat training texts that parse back to exactly the conversation they came from.

A turn is written as

    ### role
    text
    </turn>

and turns follow each other.  A text may itself hold ``###`` or ``</turn>``;
if so, a backslash is put before these strings (and before one that already
has backslashes), which the parser takes away again.  A conversation is first
written as it is and parsed; only if the parser finds other turns than went in
are its texts escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import let

OPEN, CLOSE = "### ", "\n</turn>\n"
CONTROL = "(\\\\*)(###|</turn>)"
ESCAPED = "\\\\(\\\\*)(###|</turn>)"

TURNS = "array<struct<role: string, text: string>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def render(turns: Column, rewrite=lambda text: text) -> Column:
    """The conversation as one text; roles are written percent-encoded, so they keep to their line."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n"), rewrite(t["text"]), F.lit(CLOSE))), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: the inverse of :func:`render`."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            F.try_url_decode(F.substring(role, len(OPEN) + 1, 1 << 30)).alias("role"),
            unescape(F.substring(part, F.length(role) + 2, F.lit(1 << 30))).alias("text"))

    parts = F.filter(F.split(formatted, CLOSE), lambda part: part != "")
    return F.transform(parts, turn).cast(TURNS)


def loss_spans(formatted: Column, role: str) -> Column:
    """Where the texts of ``role`` lie in a formatted conversation: ``(start, length)`` in code points from 0."""
    head = len(OPEN) + 1
    def step(at: Column, part: Column) -> Column:
        named = F.length(F.substring_index(part, "\n", 1)) + 1
        span = F.struct((at["next"] + named).cast("long").alias("start"), (F.length(part) - named).cast("long").alias("length"))
        mine = F.startswith(part, F.concat(F.lit(OPEN), F.url_encode(F.lit(role)), F.lit("\n")))
        return F.struct(
            (at["next"] + F.length(part) + len(CLOSE)).cast("long").alias("next"),
            F.when(mine, F.concat(at["spans"], F.array(span))).otherwise(at["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("next"), F.array().cast("array<struct<start: long, length: long>>").alias("spans"))
    parts = F.filter(F.split(formatted, CLOSE), lambda part: part != "")
    return F.aggregate(parts, start, step)["spans"]


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learn_role: str = "assistant",
) -> DataFrame:
    """One training text per conversation: ``(key, formatted, escaped, loss_spans)``.

    Turns are ordered by ``turn``, then role and text, nulls first; a null role
    or text is an empty one, and rows with a null key form one conversation.
    Repeated rows are turns of their own.  ``loss_spans`` marks the texts of
    ``learn_role`` in ``formatted``; ``escaped`` tells whether texts had to be
    escaped to survive the way back.
    """
    row = F.struct(F.col(f"`{turn}`").alias("turn"), F.coalesce(f"`{role}`", F.lit("")).alias("role"), F.coalesce(f"`{text}`", F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col(f"`{key}`").alias("key")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    given = gathered.select("key", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).cast(TURNS).alias("turns"))
    plain = given.withColumn("plain", render(F.col("turns")))
    tried = plain.withColumn("escaped", ~(parse(F.col("plain")) == F.col("turns")))
    written = tried.withColumn("formatted", F.when(F.col("escaped"), render(F.col("turns"), escape)).otherwise(F.col("plain")))
    return written.select(F.col("key").alias(key), "formatted", "escaped", loss_spans(F.col("formatted"), learn_role).alias("loss_spans"))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
