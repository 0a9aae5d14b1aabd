"""Language of a text by its nearest centroid of letter sequences.

A text becomes a vector of hashed letter triples, weighted by how rare they
are and scaled to length one.  Every language has several centroids, found by
clustering its training texts, since one language is written in several ways.
The closest centroid by cosine names the language; a text further from all of
them than training texts of its length ever are is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import map_texts
from loglens.session import saved_table

# Texts per language that a model is fitted on; more do not sharpen centroids.
SAMPLE = 500

DIMENSIONS = 4096
CENTROIDS = 4
ROUNDS = 15

# A text is rejected if its cosine lies below that of this share of the
# training texts of its length.
REJECT_SHARE = 0.001

# Training texts are also cut to this many characters and its doubles, so that
# there are examples of every length.
SHORTEST = 8

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# ASCII characters other than letters separate words; all beyond ASCII stay.
SPACED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def triples(text: str) -> np.ndarray:
    """How often each hashed triple of bytes occurs in the letters of a text, lower-cased."""
    found = text.lower().encode("utf-8", "replace").translate(SPACED).split()
    raw = np.frombuffer(b" %b " % b" ".join(found), np.uint8).astype(np.uint32)
    mixed = (raw[:-2] * np.uint32(0x9E3779B1)) ^ (raw[1:-1] * np.uint32(0x85EBCA77)) ^ (raw[2:] * np.uint32(0xC2B2AE3D))
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=DIMENSIONS)


def length_band(counts: np.ndarray) -> int:
    """Length of a text in half octaves of its different triples: repeating a text does not make it say more."""
    return int(2 * np.log2(max(1, np.count_nonzero(counts))))


BANDS = length_band(np.ones(DIMENSIONS)) + 1


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of all languages, one row each, and for every length band the cosine below which a text is rejected."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts, dtype=np.float32) * self.rarity
        return weighted / np.maximum(np.linalg.norm(weighted, axis=-1, keepdims=True), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine from 0 to 1, and whether the text is rejected."""
        if not text or not LETTER.search(text) or not self.languages:
            return UNKNOWN, 0.0, True
        counts = triples(text)
        near = self.centroids @ self.vector(counts)
        best = int(near.argmax())
        far = near[best] < self.least[length_band(counts)]
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(far)


def clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means: unit vectors in the middle of up to ``k`` groups."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def pieces(text: str) -> Iterator[str]:
    """The beginnings of a text, each twice as long as the one before, and the text itself."""
    size = SHORTEST
    while size < len(text):
        yield text[:size]
        size *= 2
    yield text


def least_cosines(bands: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """For every length band, the cosine that only ``REJECT_SHARE`` of its texts lie below.

    A band with too few texts to tell takes in the next shorter ones, which
    lie further from the centroids; where these run out nothing is rejected.
    """
    least = np.zeros(BANDS)
    for band in range(BANDS):
        for low in range(band, -1, -1):
            near = cosines[(bands >= low) & (bands <= band)]
            if len(near) * REJECT_SHARE >= 1:
                least[band] = np.quantile(near, REJECT_SHARE, method="lower")
                break
    return least


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit centroids on about ``sample`` texts per language, chosen by a hash of ``key``.

    Rows with a null text, language or letter are left out.  Only one vector
    of fixed length per sampled text, and the cosines of its pieces, reach the
    Spark driver.
    """
    usable = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = usable.groupBy(lang).count().collect()  # one row per language
    if not counts:
        return LanguageModel(np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), [], np.zeros(BANDS))
    shares = F.create_map(*(F.lit(value) for row in counts for value in (row[lang], sample / row["count"])))
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    chosen = saved_table(usable.filter((draw < shares[F.col(lang)]) & F.col(text).rlike("\\p{L}")).select(lang, text), "language-sample")

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        return lambda batch: {"counts": [np.minimum(triples(t.as_py()), 65_535).astype(np.uint16).tobytes() for t in batch.column(1)]}

    rows = sorted(map_texts(chosen, [lang, text], make, counts="binary").collect())
    counts = np.frombuffer(b"".join(row["counts"] for row in rows), np.uint16).reshape(-1, DIMENSIONS)
    rarity = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype(np.float32)
    model = LanguageModel(rarity, np.zeros((0, DIMENSIONS)), [], np.zeros(BANDS))
    if not rows:  # no training text has a letter
        return model
    vectors, names = model.vector(counts), np.array([row[lang] for row in rows])
    groups = {name: clusters(vectors[names == name], CENTROIDS) for name in sorted(set(names.tolist()))}
    centroids = np.vstack(list(groups.values()))
    named = [name for name, c in groups.items() for _ in c]
    sent = docs.sparkSession.sparkContext.broadcast(LanguageModel(rarity, centroids, named, np.zeros(BANDS)))

    def judge() -> Callable[[pa.RecordBatch], dict[str, object]]:
        def each(piece: str) -> tuple[int, float]:
            found = triples(piece)
            return length_band(found), float((sent.value.centroids @ sent.value.vector(found)).max())

        return lambda batch: {"near": [[dict(zip(("band", "cosine"), each(p))) for p in pieces(t.as_py()) if LETTER.search(p)] for t in batch.column(1)]}

    near = map_texts(chosen, [lang, text], judge, near="array<struct<band: long, cosine: double>>").select(F.explode("near").alias("near"))
    found = np.array(near.select("near.*").collect()).reshape(-1, 2)
    return LanguageModel(rarity, centroids, named, least_cosines(found[:, 0], found[:, 1]))


def held_out(key: str) -> Column:
    """Rows kept out of all learning: a fifth, by the CRC-32 of the key as text."""
    return F.crc32(F.col(f"`{key}`").cast("string")) % 5 == 0


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, lang_pred, score, rejected)`` for every whole text.

    ``score`` is the cosine to the nearest centroid.  A null text or one
    without a letter gets ``und``, 0 and is rejected; ``rejected`` also marks
    texts further from every centroid than training texts of their length,
    which still name the nearest language.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        def each(batch: pa.RecordBatch) -> dict[str, object]:
            found = [sent.value.predict(t.as_py()) for t in batch.column(1)]
            return {name: [row[k] for row in found] for k, name in enumerate(("lang_pred", "score", "rejected"))}

        return each

    return map_texts(docs, [key, text], make, lang_pred="string", score="double", rejected="boolean")
