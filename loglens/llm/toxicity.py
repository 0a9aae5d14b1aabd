"""Toxicity by weak supervision: many rough voters, one label model, one linear classifier.

Voters are words, and beginnings of words, that occur far more often in toxic
texts than in others, a short fixed list of insults, and patterns such as an
insult that follows "you".  None is reliable alone.  A generative model with
two hidden classes estimates how often each voter speaks up in either class,
and how strongly voters repeat each other; the posterior it gives every
training text is the target of a logistic regression, which then scores all
texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import map_texts

# Labelled texts, at most about this many, that voters and classifier are fitted on.
SAMPLE = 8000

# A word becomes a voter if it is in this many toxic training texts, this many
# times likelier there than elsewhere, and if chance can't explain it: twice the
# log-likelihood ratio of toxic and other texts must reach VOTER_PROOF.  None of
# this depends on how many texts are toxic, so insults of a rare language count.
# The beginning of words, written "begin*", does so if that holds for texts
# with two or more such words: insults are inflected and compounded.
VOTER_TEXTS = 5
VOTER_LIFT = 8.0
VOTER_PROOF = 25.0
BEGINNINGS = range(3, 9)

WORD = re.compile(r"[^\W_]+")

# Common English insults, for training sets too small to show them.
INSULTS = (
    "idiot", "idiots", "moron", "morons", "stupid", "dumb", "imbecile", "fool", "clown", "loser", "losers",
    "pathetic", "worthless", "useless", "disgusting", "trash", "scum", "filth", "vermin", "ugly",
)

# Words that address someone; an insult within the next words counts as aimed at them.
ADDRESS = ("you", "your", "youre", "u", "ur")
AIMED_WITHIN = 4

EM_ROUNDS = 50
FIT_ROUNDS = 400
PENALTY = 1e-3


# Insults per word from which a text as a whole counts as abusive.
DENSE = 0.005

# Words whose signs a task remembers at most.
MAX_MEMORY = 500_000


def text_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def text_signs(text: str | None) -> list[str]:
    """What could become voters of a text: its words, and the beginnings that several of its words share."""
    words = text_words(text)
    begun = Counter(w[:k] for w in words for k in BEGINNINGS if len(w) >= k)
    return [*set(words), *(f"{begin}*" for begin, n in begun.items() if n > 1)]


class Voters:
    """The learned and fixed word lists, and the votes of a text."""

    def __init__(self, learned: list[str]):
        self.learned = learned
        self.place = {sign: k for k, sign in enumerate(learned)}
        self.fixed, self.address = set(INSULTS), set(ADDRESS)
        self.memory: dict[str, tuple[int, ...] | None] = {}

    def signs(self, word: str) -> tuple[int, ...] | None:
        """The learned voters a word speaks for; empty for a fixed insult only, None for any other word."""
        found = tuple(self.place[s] for s in (word, *(f"{word[:k]}*" for k in BEGINNINGS if len(word) >= k)) if s in self.place)
        return found if found or word in self.fixed else None

    def features(self, text: str | None) -> np.ndarray:
        """Votes of the learned signs, of a fixed insult, an aimed one, several and many insults; then insults per word."""
        words, memory = text_words(text), self.memory
        if len(memory) > MAX_MEMORY:
            memory.clear()
        for word in set(words).difference(memory):
            memory[word] = self.signs(word)
        at = [k for k, word in enumerate(words) if memory[word] is not None]
        out = np.zeros(len(self.learned) + 5)
        if at:
            counts = np.bincount([k for i in at for k in memory[words[i]]], minlength=len(self.learned))
            out[:-5] = counts > [sign.endswith("*") for sign in self.learned]
            out[-5] = any(words[k] in self.fixed for k in at)
            out[-4] = any(w in self.address for k in at for w in words[max(0, k - AIMED_WITHIN) : k])
            out[-3] = len(at) > 1 and len(at) >= DENSE * len(words)
            out[-2] = len(at) > 2 and len(at) >= DENSE * len(words)
            out[-1] = min(1.0, 20 * len(at) / len(words))
        return out


def label_posteriors(votes: np.ndarray, toxic_share: float) -> np.ndarray:
    """Probability that each text is toxic, from its votes alone.

    Expectation maximisation estimates each voter's rate in both classes.
    Voters that agree beyond what the classes explain share their weight.
    """
    posterior = np.where(votes.any(axis=1), 0.9, 0.01)
    weight = np.ones(votes.shape[1])
    for _ in range(EM_ROUNDS):
        rates = [(p @ votes + 0.5 * toxic_share) / (p.sum() + 1) for p in (1 - posterior, posterior)]
        rates = [np.clip(r, 1e-4, 1 - 1e-4) for r in rates]
        rest = (votes - np.outer(posterior, rates[1]) - np.outer(1 - posterior, rates[0]))
        scale = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        shared = np.abs((rest.T @ rest) / len(rest) / np.outer(scale, scale))
        weight = 1 / np.maximum(1, np.where(shared > 0.2, shared, 0).sum(axis=1))
        odds = votes @ (weight * np.log(rates[1] / rates[0])) + (1 - votes) @ (weight * np.log((1 - rates[1]) / (1 - rates[0])))
        posterior = 1 / (1 + np.exp(-np.clip(odds + np.log(toxic_share / (1 - toxic_share)), -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(FIT_ROUNDS):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) / len(x) + PENALTY * weights
        bend = (x.T * (p * (1 - p))) @ x / len(x) + PENALTY * np.eye(x.shape[1])
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    weights: np.ndarray

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[:-1] @ self.voters.features(text) + self.weights[-1], -30, 30))))


def learn_voters(chosen: DataFrame, n_toxic: int, n_other: int) -> list[str]:
    """The signs that mark toxic texts most clearly, by the texts of both classes that have them."""
    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        return lambda batch: {"signs": [text_signs(t.as_py()) for t in batch.column(1)]}

    signs = map_texts(chosen, ["toxic", "text"], make, signs="array<string>").select("toxic", F.explode("signs").alias("sign"))
    counts = signs.groupBy("sign").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    lift = ((F.col("bad") + 0.5) / (n_toxic + 1)) / ((F.col("good") + 0.5) / (n_other + 1))
    share = n_toxic / (n_toxic + n_other)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / ((F.col("bad") + F.col("good")) * expected))).otherwise(0.0)
    proof = 2 * (part(F.col("bad"), share) + part(F.col("good"), 1 - share)) if n_other else F.lit(VOTER_PROOF)
    found = counts.filter((F.col("bad") >= VOTER_TEXTS) & (lift >= VOTER_LIFT) & (proof >= VOTER_PROOF))
    # Of beginnings found in the same number of texts, the longest says it all.
    best = found.groupBy(F.substring("sign", 1, 3), "bad").agg(F.max(F.struct(F.length("sign"), "sign")).alias("best"))
    return sorted(row["sign"] for row in best.select("best.sign").collect())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", sample: int = SAMPLE
) -> ToxicityModel:
    """Fit on about ``sample`` labelled texts, chosen by a hash of ``key``; null labels are left out.

    Without toxic labels only the fixed list of insults counts.
    """
    known = labels.filter(F.col(toxic).isNotNull()).select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(known, "key")
    n = known.count()
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    chosen = chosen.filter(draw < sample / max(n, 1))
    counts = {row["toxic"]: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_other = counts.get(1, 0), counts.get(0, 0)
    voters = Voters(learn_voters(chosen, n_toxic, n_other) if n_toxic else [])

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        return lambda batch: {"features": [voters.features(t.as_py()).tolist() for t in batch.column(1)]}

    rows = map_texts(chosen, ["toxic", "text"], make, features="array<double>").collect() if n_toxic else []
    if not rows:
        return ToxicityModel(voters, np.array([0.0] * len(voters.learned) + [3.0, 1.0, 1.0, 1.0, 0.0, -2.0]))
    features = np.array(sorted(row["features"] for row in rows))  # in one order, whatever task was first
    votes = (features > 0).astype(float)
    return ToxicityModel(voters, fit_linear(features, label_posteriors(votes[:, :-1], n_toxic / len(rows))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)`` for every whole text: 0 to 1, higher when likelier toxic.

    Null and empty texts get the score of a text without any vote.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        return lambda batch: {"score": [sent.value.score(t.as_py()) for t in batch.column(1)]}

    return map_texts(docs, [key, text], make, score="double")
