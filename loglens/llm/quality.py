"""Text statistics and learned decision lists that tell poor documents from good ones.

Statistics are plain column expressions.  A decision list is learned from
labelled documents by sequential covering: a rule starts empty and grows by the
threshold that best separates poor from good among the documents it covers,
is pruned on documents kept aside, and then its documents are put away before
the next rule is grown.  The result is an ordered ``CASE WHEN`` expression
that anyone can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import BLANKS, let, words
from loglens.session import saved_table

SYMBOLS = "[#*$%&|<>]"

# Words in a row that count as repeated when they occur again.
REPEAT_WINDOW = 8

# Thresholds tried per ratio, conditions per rule, rules per list.
CUTS = 24
MAX_CONDITIONS = 3
MAX_RULES = 12

# Labelled rows are dealt into this many parts.  One is kept aside to test rules
# on; when a rule fails there, another part is, and learning ends when all were.
PARTS = 3

# A rule must be right this often on the documents kept aside, and cover this
# many there; good documents are worth more than the last poor one.
MIN_PRECISION = 0.95
MIN_COVERED = 3

# What rules may ask about: ratios of the statistics, alike for short and long texts.
RATIOS = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "distinct_words": "n_distinct_words / n_words",
    "short_words": "n_short_words / n_words",
    "capitals": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_words",
}


def repeated_words(found: Column) -> Column:
    """Words inside windows of REPEAT_WINDOW words that occur twice or more in the text, the first included."""
    last = F.size(found) - REPEAT_WINDOW + 1
    hashes = F.transform(F.sequence(F.lit(1), last), lambda k: F.xxhash64(F.slice(found, k, REPEAT_WINDOW)))

    def covered(window: Column) -> Column:
        placed = F.sort_array(F.transform(window, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        twins = let(placed, lambda p: F.flatten(F.zip_with(
            p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["k"], b["k"])).otherwise(F.array().cast("array<int>")))))
        starts = F.sort_array(F.array_distinct(F.filter(twins, lambda k: k.isNotNull())))
        gaps = let(starts, lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda n, gap: n + gap)

    repeats = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(last < 2, 0).otherwise(repeats)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with counts over each whole text; a null text counts as empty.

    Words are runs of anything but white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(whole, "\\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    of_words = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        F.size(F.array_distinct(w)).alias("n_distinct_words"),
        F.size(F.filter(w, lambda x: F.length(x) <= 3)).alias("n_short_words"),
        repeated_words(w).alias("n_repeat_words"),
    )
    counted = docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if c != text),
        let(words(whole), of_words).alias("_of_words"),
        F.regexp_count(whole, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(whole, F.lit("\\p{Lu}")).alias("n_capitals"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    )
    return counted.select("*", "_of_words.*").drop("_of_words")


@dataclass(frozen=True)
class Condition:
    """``ratio > cut`` or ``ratio <= cut``."""

    ratio: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(RATIOS[self.ratio])
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(and_, (c.column() for c in rule), F.lit(True))


def learn_rules(labelled: DataFrame, poor: str = "poor") -> list[Rule]:
    """Learn an ordered list of rules for ``poor`` rows from statistics.

    ``labelled`` has the statistics and a boolean column ``poor``.  Every step
    is an aggregation that returns one row per ratio and threshold, so the
    number of labelled rows is free.
    """
    # Thresholds of the poor rows alone also lie where a rare kind of poor row differs from all others.
    steps = [k / (CUTS + 1) for k in range(1, CUTS + 1)]
    found = labelled.select(
        *(F.percentile_approx(F.expr(r), steps).alias(n) for n, r in RATIOS.items()),
        *(F.percentile_approx(F.when(F.col(poor), F.expr(r)), steps).alias(f"poor_{n}") for n, r in RATIOS.items())).first()
    tried = {name: sorted({*(found[name] or []), *(found[f"poor_{name}"] or [])}) for name in RATIOS}
    # Per ratio, how many thresholds lie below the value: one small number instead of a comparison each.
    place = lambda name: F.size(F.filter(F.array(*map(F.lit, tried[name])), lambda cut: F.expr(RATIOS[name]) > cut)) if tried[name] else F.lit(0)
    placed = saved_table(labelled.select(
        "*", F.array(*(F.struct(F.lit(n).alias("ratio"), place(n).alias("place")) for n in RATIOS)).alias("places"),
        F.pmod(F.xxhash64(*labelled.columns), F.lit(PARTS)).alias("part")), "labelled-statistics")
    rules: list[Rule] = []
    left, failed = placed, 0
    while len(rules) < MAX_RULES and failed < PARTS:
        aside = F.col("part") == failed
        rule = prune(grow(left.filter(~aside), tried, poor), left.filter(aside), poor)
        if rule:
            rules.append(rule)
            left = left.filter(~covers(rule))
        failed = 0 if rule else failed + 1
    return rules


def grow(rows: DataFrame, tried: dict[str, list[float]], poor: str) -> Rule:
    """Add the threshold with the highest information gain until only poor rows are covered."""
    rule: Rule = ()
    for _ in range(MAX_CONDITIONS):
        counts = (
            rows.filter(covers(rule)).select(F.col(poor).cast("int").alias("poor"), F.explode("places").alias("at")).groupBy("at.ratio", "at.place")
            .agg(F.sum("poor").alias("bad"), F.sum(1 - F.col("poor")).alias("good")).collect()
        )
        found = []
        for name, cuts in tried.items():
            mine = [r for r in counts if r["ratio"] == name]
            bad, good = sum(r["bad"] for r in mine), sum(r["good"] for r in mine)
            for k, cut in enumerate(cuts):
                over = [r for r in mine if r["place"] > k]
                b, g = sum(r["bad"] for r in over), sum(r["good"] for r in over)
                for above, p, n in ((True, b, g), (False, bad - b, good - g)):
                    if p:
                        found.append((p * (log2(p / (p + n)) - log2(bad / (bad + good))), name, above, cut, n))
        best = max(found, default=(0, "", False, 0.0, 0))
        if best[0] <= 0:
            break
        rule += (Condition(best[1], best[2], best[3]),)
        if best[4] == 0:
            break
    return rule


def prune(rule: Rule, aside: DataFrame, poor: str) -> Rule:
    """The shortest beginning of a rule that is right most often on rows it has not seen, or none if it is too rarely right."""
    if not rule:
        return ()
    sums = [F.coalesce(F.sum((covers(rule[: k + 1]) & (F.col(poor) == bad)).cast("int")), F.lit(0)) for k in range(len(rule)) for bad in (True, False)]
    row = aside.select(*sums).first()
    scores = [((row[2 * k] + 1) / (row[2 * k] + row[2 * k + 1] + 2), -k) for k in range(len(rule))]
    k = -max(scores)[1]
    bad, good = row[2 * k], row[2 * k + 1]
    return rule[: k + 1] if bad >= MIN_COVERED and bad >= MIN_PRECISION * (bad + good) else ()


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: the first rule that holds, in words, or null."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(covers(rule), " and ".join(map(str, rule))).otherwise(out)
    return out


def judge_documents(
    docs: DataFrame, labels: DataFrame, min_words: int = 20, max_repeated: float = 0.3,
    key: str = "doc_id", text: str = "text", quality: str = "quality",
) -> DataFrame:
    """Which documents to keep: ``(key, statistics, base_failed, rule, kept)``.

    ``base_failed`` marks documents of fewer than ``min_words`` words or with
    more than ``max_repeated`` of their words in repeated windows.  The others
    are judged by a decision list learned from ``labels`` (``key``, ``quality``
    0 for poor, 1 for good; nulls are left out); ``rule`` names the rule that
    rejects a document.  Without labels no rule is learned and all of them are
    kept.  Every row comes back; null texts count as empty.
    """
    stats = saved_table(text_statistics(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))), "text-statistics")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    known = labels.filter(F.col(quality).isNotNull()).select(F.col(key).alias("key"), (F.col(quality) == 0).alias("poor"))
    rules = learn_rules(stats.filter(~failed).join(known, "key"))
    judged = stats.withColumn("rule", F.when(~failed, verdict(rules)))
    return judged.withColumn("kept", ~failed & F.col("rule").isNull()).withColumnRenamed("key", key)
