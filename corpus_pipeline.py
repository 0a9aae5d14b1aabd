"""From landed documents to a training mix, in five stages.

``STAGES`` lists the stages in order.  Each takes a session, the documents its
predecessor kept and the folder of the landed tables, and returns the documents
it keeps; the last one returns the mixed training texts.  :func:`run` applies
them all.  Every stage's result is written to the shared work folder and read
back, so a lost executor never sends a run back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontaminate, languages, linededup, mixture, simhash
from loglens.llm.queries import (
    COMMON_LINE_DOCS,
    LEAK_WINDOW_WORDS,
    MIX_SHARE,
    NEAR_MAX_BITS,
    NEAR_SHINGLE_WORDS,
)
from loglens.session import saved_table
from loglens.tables import TableFolder


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of no known language; name the language where it is missing."""
    # The whole row is the key, so rows without an id, or with a repeated one, keep their own decision.
    rows = docs.select(F.struct("*").alias("doc"))
    found = languages.identify_languages(rows, languages.fit_languages(docs), "doc", "doc.text").filter(~F.col("rejected"))
    return found.select(*(F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share."""
    # Other columns travel under names that the operator doesn't use itself.
    names = {c: c if c in ("doc_id", "text") else f"column_{k}" for k, c in enumerate(docs.columns)}
    rest = linededup.drop_common_lines(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())), COMMON_LINE_DOCS)
    return rest.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(name).alias(c) for c, name in names.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.keep_first(docs, NEAR_SHINGLE_WORDS, NEAR_MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_leaking(docs, TableFolder(spark, sf_dir).table("benchmark"), LEAK_WINDOW_WORDS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights: the training texts, shard by shard, each in random order."""
    shards = mixture.shard_count(docs, MIX_SHARE)
    return mixture.shuffle_shards(mixture.mixed_texts(mixture.mix_sources(docs, MIX_SHARE, shards)), shards)


STAGES = [
    ("name languages", name_languages),
    ("drop boilerplate lines", drop_boilerplate),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources to targets", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents and return the training texts."""
    docs = TableFolder(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = saved_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
