"""The training-data operators applied to whole landed tables, one report each.

Every function takes a session and the folder of the tables, runs one operator
with its production settings over the whole table, and adds the digest columns
by which results of different runs are compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import chat, decontaminate, languages, linededup, mixture, pages, pii, prefixes, quality, resample, simhash, tokens, toxicity
from loglens.tables import TableFolder

# Context length that a training sequence may not exceed, and the vocabulary it is counted in.
TOKEN_LIMIT = 4096
TOKENIZER = "piece_bpe_32k.model"

NEAR_SHINGLE_WORDS = 4
NEAR_MAX_BITS = 4
COMMON_LINE_DOCS = 10
LEAK_WINDOW_WORDS = 10
MIX_SHARE = 1.5
TOXIC_SCORE = 0.5
DRAWN_PERCENT = 10
DRAWN_MIN_WORDS = 20
DRAW_SEED = 2024


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, and its length in code points."""
    texts = pages.extract_main_text(TableFolder(spark, tables_dir).table("pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    tables = TableFolder(spark, tables_dir)
    judged = quality.judge_documents(tables.table("documents"), tables.table("labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(F.col(c).cast("long").alias(c) for c in counts), "base_failed", "kept", "rule")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times all words takes."""
    docs = TableFolder(spark, tables_dir).table("documents").select("doc_id", "source", "text")
    mixed = mixture.mix_sources(docs, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", mixture.taken_words().alias("taken"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document belong to benchmark items, and to which."""
    tables = TableFolder(spark, tables_dir)
    found = decontaminate.find_leaks(tables.table("documents"), tables.table("benchmark"), LEAK_WINDOW_WORDS)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of all learning."""
    tables = TableFolder(spark, tables_dir)
    docs, held_out = tables.table("documents"), languages.held_out("doc_id")
    model = toxicity.fit_toxicity(docs.filter(~held_out), tables.table("labels").filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out of all learning."""
    docs, held_out = TableFolder(spark, tables_dir).table("documents"), languages.held_out("doc_id")
    found = languages.identify_languages(docs, languages.fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = simhash.near_duplicates(TableFolder(spark, tables_dir).table("documents"), NEAR_SHINGLE_WORDS, NEAR_MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that many documents share."""
    docs = TableFolder(spark, tables_dir).table("documents").select("doc_id", "text")
    rest = linededup.drop_common_lines(docs, COMMON_LINE_DOCS)
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = tokens.count_tokens(TableFolder(spark, tables_dir).table("documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def conversation_round_trip(turns: DataFrame) -> DataFrame:
    """Format every conversation and read its turns and its loss mask back from the formatted text."""
    done = chat.format_conversations(turns)
    back = done.withColumn("turns", chat.parse(F.col("formatted"))).withColumn("loss", chat.loss_text(F.col("formatted"), F.col("loss_spans")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    tables = TableFolder(spark, tables_dir)
    drawn = resample.resample(
        tables.table("documents"), tables.table("benchmark"), DRAWN_PERCENT, max_run=1, min_words=DRAWN_MIN_WORDS, seed=DRAW_SEED)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that conversations share or have alone, and what computing it only once saves."""
    return prefixes.prefix_trie(turns, conversations)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: plain finds per kind, and all spans with those written in other ways."""
    docs = TableFolder(spark, tables_dir).table("documents")
    found = pii.find_personal_data(docs, pii.fit_spans(docs))
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *counts, F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
