"""Personal data in texts: fixed patterns, and a semi-Markov random field for other ways to write them.

E-mail addresses, IP addresses, payment cards and phone numbers in their plain
form are found by pattern.  People also write them otherwise: ``anna (at)
mail (dot) org``, ``10[.]0[.]0[.]7`` or a phone number without its country.  A
conditional random field over whole spans finds these.  Its spans are made of
up to ``MAX_GROUPS`` groups of digits, or of names around an at-sign, and each
is scored as a whole by its lengths, separators, checksum and surroundings.
Dynamic programming then chooses boundaries and kinds together: the set of
spans, none overlapping another, with the highest sum of scores.  Text outside
any span scores 0, so only the surroundings of digits and at-signs are looked
at, and a text costs time in proportion to its length.

The field learns from the pattern's own finds, rewritten in other ways, and
from numbers that look alike but are something else.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import map_texts

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

# Finds and near misses that the field is fitted on, taken in the order of a hash.
SAMPLE = 1500

# Longest span in groups of digits, and the fewest and most digits of one.
MAX_GROUPS, MIN_DIGITS, MAX_DIGITS = 8, 7, 19

# Places of the hashed weight vector.
WEIGHTS = 1 << 15

ROUNDS, RATE, SHRINK = 150, 0.3, 1e-3

# Plain forms.  Possessive repeats and the look-behind keep them from trying a long run of digits again and again.
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
PLAIN = {
    IP: re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9]){13,}+"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Other forms: stretches of digit groups, and host names behind some kind of at-sign.
DIGITS = re.compile(r"[0-9]++")
STRETCH = re.compile(r"[0-9](?:[ .,:()/\[\]-]{0,3}[0-9]){6,}+")
AT = re.compile(r" ?[(\[] ?at ?[)\]] ?| at | ?@ ?")
DOT = r"(?: ?[(\[] ?(?:dot|\.) ?[)\]] ?| dot |\.)"
PARTS = re.compile(rf"([A-Za-z0-9-]++)((?:{DOT}[A-Za-z0-9-]++)++)")
PART = re.compile(rf"({DOT})([A-Za-z0-9-]++)")
NAMED = re.compile(rf"[A-Za-z0-9_%+-]{{1,64}} dot \Z")

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid(kind: int, found: str) -> bool:
    if kind == IP:
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    n = sum(map(len, DIGITS.findall(found)))
    if kind == PHONE:
        return 10 <= n <= 15
    return 14 <= n <= 19 and luhn("".join(DIGITS.findall(found)))


def plain_emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their at-signs so that long words cost no extra time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        host = HOST.match(text, at + 1)
        if host and start < at:
            yield start, host.end(), EMAIL
            done = host.end()
        else:
            done = at + 1
        at = text.find("@", done)


def plain_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans in plain form, by start and kind, and those that matched a pattern but failed its check."""
    good, bad = list(plain_emails(text)), []
    for kind, pattern in PLAIN.items():
        for m in pattern.finditer(text):
            (good if valid(kind, m[0]) else bad).append((*m.span(), kind))
    return sorted(good, key=lambda s: (s[0], s[2])), bad


def places(kind: int, names: list[str]) -> list[int]:
    return [zlib.crc32(f"{kind}|{k}|{name}".encode("utf-8", "replace")) % WEIGHTS for k, name in enumerate(names)]


def beside(char: str) -> str:
    """What kind of character stands next to a span."""
    return "9" if char.isdigit() else "a" if char.isalpha() else char if char in "+-_=/.:#" else " "


def number_spans(text: str) -> Iterator[tuple[int, int, int, list[int]]]:
    """Runs of digit groups that could be a number of some kind, with the features of each as a whole."""
    for stretch in STRETCH.finditer(text):
        groups = [m.span() for m in DIGITS.finditer(text, *stretch.span())]
        for i in range(len(groups)):
            total = 0
            for j in range(i, min(i + MAX_GROUPS, len(groups))):
                total += groups[j][1] - groups[j][0]
                if total > MAX_DIGITS:
                    break
                if total < MIN_DIGITS and j - i != 3:
                    continue
                start, end = groups[i][0], groups[j][1]
                while start and text[start - 1] in "+(" and groups[i][0] - start < 2:
                    start -= 1
                span = text[start:end]
                lengths = [b - a for a, b in groups[i : j + 1]]
                seps = re.sub(r"[0-9]++", "9", span)
                whole = f"{text[start - 1 : start] and beside(text[start - 1])}{beside(text[end : end + 1] or ' ')}"
                cut = f"{i > 0 and text[groups[i - 1][1] : start]}|{j + 1 < len(groups) and text[end : groups[j + 1][0]]}"
                names = [
                    "", f"n{total}", "-".join(map(str, lengths)), seps, "".join(sorted(set(seps) - {"9"})), whole, cut,
                    f"{i > 0}{j + 1 < len(groups)}", span[:2] if span[:1] in "+(" else span[:2] == "00" or span[:1] == "0", f"g{len(lengths)}",
                ]
                if len(lengths) == 4 and max(lengths) <= 3:
                    small = all(int(text[a:b]) <= 255 for a, b in groups[i : j + 1])
                    yield start, end, IP, places(IP, [*names, str(small)])
                if total >= 14:
                    yield start, end, CARD, places(CARD, [*names, str(luhn("".join(DIGITS.findall(span))))])
                if MIN_DIGITS <= total <= 15:
                    yield start, end, PHONE, places(PHONE, [*names, ""])


def mail_spans(text: str) -> Iterator[tuple[int, int, int, list[int]]]:
    """Names around an at-sign in any form, with each place the address could begin and end."""
    for at in AT.finditer(text):
        host = PARTS.match(text, at.end())
        begin = max(0, at.start() - 200)
        name = text[begin : at.start()]
        local = len(name.rstrip(LOCAL))
        if not host or local == len(name):
            continue
        starts = [begin + local]
        while longer := NAMED.search(text, max(0, starts[-1] - 80), starts[-1]):
            starts.append(longer.start())
            if len(starts) == 3:
                break
        dots = []
        for part in PART.finditer(text, host.start(2), host.end(2)):
            dots.append(part[1].strip())
            for start in starts:
                sort = at[0].strip(), "".join(sorted(set(dots)))
                last = part.end() == host.end(2)
                names = ["", sort[0], sort[1], "".join(sort), f"{len(dots)}{last}", f"{len(part[2])}{part[2].isalpha()}", f"{start == starts[-1]}", str(last)]
                yield start, part.end(), EMAIL, places(EMAIL, [*names, "", "", ""])
            if len(dots) == MAX_GROUPS:
                break


def possible_spans(text: str) -> list[tuple[int, int, int, list[int]]]:
    """Everything the field may choose from, by end."""
    return sorted([*number_spans(text), *mail_spans(text)], key=lambda s: (s[1], s[0], s[2]))


def best_spans(spans: list[tuple[int, int, int, float]]) -> list[Span]:
    """The spans (given by end) with the highest sum of scores of which no two overlap."""
    ends, best, back = [0], [0.0], [(0, None)]
    for start, end, kind, score in spans:
        if score <= 0:
            continue
        before = bisect_right(ends, start) - 1
        if best[before] + score > best[-1]:
            value = best[before] + score, (before, (start, end, kind))
            if ends[-1] == end:
                best[-1], back[-1] = value
            else:
                ends.append(end)
                best.append(value[0])
                back.append(value[1])
    chosen, at = [], len(ends) - 1
    while at:
        at, span = back[at]
        chosen.append(span)
    return chosen[::-1]


@dataclass(frozen=True)
class SpanModel:
    """Weights of the hashed features."""

    weights: np.ndarray

    def find(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Spans in plain form, and those that the field adds beside them."""
        plain, _ = plain_spans(text or "")
        if not text or not self.weights.any():
            return plain, []
        taken = sorted((start, end) for start, end, _ in plain)
        until = np.maximum.accumulate([end for _, end in taken]) if taken else []

        def is_free(start: int, end: int) -> bool:
            k = bisect_right(taken, (end - 1, 1 << 62))
            return k == 0 or until[k - 1] <= start

        scored = [(s, e, kind, float(self.weights[f].sum())) for s, e, kind, f in possible_spans(text) if is_free(s, e)]
        return plain, best_spans(scored)


# Other ways to write what a pattern finds: {0} is the first group of digits or the name, {1} the next, and so on.
REWRITTEN = {
    EMAIL: ["{0} (at) {1}", "{0} at {2}", "{0}[at]{1}", "{0} @ {1}", "{0} (at) {3}", "{0}[at]{4}", "{0}@{4}"],
    IP: ["{0}[.]{1}[.]{2}[.]{3}", "{0} . {1} . {2} . {3}", "{0}.{1}.{2}[.]{3}", "{0}(.){1}(.){2}(.){3}"],
    CARD: ["{0}.{1}.{2}.{3}", "{0}/{1}/{2}/{3}", "{0} - {1} - {2} - {3}", "{0}  {1}  {2}  {3}"],
    PHONE: ["({1}) {2}-{3}", "{1}-{2}-{3}", "{1}.{2}.{3}", "00{0} {1} {2} {3}", "{1} {2} {3}", "{0}-{1}-{2}-{3}", "00{0}-{1}-{2}-{3}"],
}

# Numbers and names that are nothing personal; each 0 stands for any digit.
HARMLESS = [
    "2000-10-20 00:00:00", "2000/10/20 00:00", "20.10.2000 00:00", "000000000", "0000000000", "000-0-00-000000-0", "00,000,000", "0.000.000",
    "00000000000000", "00 00 00 00 00", "000 000 000", "0.00000000", "000:000:000", "look at site.com", "0000000-0000000", "v0.00.000.0000", "1000-2000 2000-2000",
]


def rewrite(kind: int, found: str, choice: int) -> str:
    """A plain find in another form."""
    if kind == EMAIL:
        name, host = found.split("@", 1)
        groups = [name, host, *(host.replace(".", dot) for dot in (" dot ", " (dot) ", "[.]"))]
    else:
        groups = DIGITS.findall(found)
        if kind != IP and len(groups) != 4:
            digits = "".join(groups)
            cuts = [0, 4, 8, 12, len(digits)] if kind == CARD else [0, len(digits) - 9, len(digits) - 6, len(digits) - 3, len(digits)]
            groups = [digits[a:b] for a, b in zip(cuts, cuts[1:])]
    return REWRITTEN[kind][choice % len(REWRITTEN[kind])].format(*groups)


def lessons(before: str, found: str, after: str, kind: int) -> Iterator[tuple[str, Span | None]]:
    """Texts to learn from, made from one find (or one near miss, ``kind`` -1), each with the span it holds."""
    draw = zlib.crc32(f"{before}{found}".encode("utf-8", "replace"))
    if kind < 0:
        yield f"{before}{found}{after}", None
    else:
        for k in range(3):
            written = rewrite(kind, found, draw + k)
            yield f"{before}{written}{after}", (len(before), len(before) + len(written), kind)
    digits = iter(str(draw * 7919 + 10**12) * 3)
    harmless = re.sub("0", lambda _: next(digits), HARMLESS[draw % len(HARMLESS)])
    if not plain_spans(harmless)[0]:  # by chance some have a right check digit
        yield f"{before}{harmless}{after}", None


def train(texts: list[tuple[str, Span | None]]) -> np.ndarray:
    """Weights that make the right spans of all texts most likely, by gradient ascent.

    The likelihood of a text sums over every set of spans without overlap.  All
    texts are worked on at once, padded to the same number of spans.
    """
    spans = [possible_spans(text)[:64] for text, _ in texts]
    width, names = max(map(len, spans), default=0), 11
    if not width:
        return np.zeros(WEIGHTS)
    shape = (len(spans), width)
    start, end, kind = (np.full(shape, v) for v in (-1, 1 << 30, -1))
    place = np.zeros((*shape, names), np.int64)
    right, real = np.zeros(shape), np.zeros(shape, bool)
    for row, (found, (_, known)) in enumerate(zip(spans, texts)):
        for k, (a, b, sort, where) in enumerate(found):
            start[row, k], end[row, k], kind[row, k], place[row, k], real[row, k] = a, b, sort, where, True
            right[row, k] = (a, b, sort) == known
    follows = (end[:, None, :] <= start[:, :, None]) & real[:, None, :]  # [row, span, earlier span]
    weights, speed = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-6)
    for _ in range(ROUNDS):
        factor = np.where(real, np.exp(np.clip(weights[place].sum(axis=2), -30, 30)), 0)
        left, rest = np.zeros(shape), np.zeros(shape)
        for k in range(width):  # everything that can come before a span, and then after it
            left[:, k] = factor[:, k] * (1 + (follows[:, k, :k] * left[:, :k]).sum(axis=1))
        for k in reversed(range(width)):
            rest[:, k] = 1 + (follows[:, k + 1 :, k] * factor[:, k + 1 :] * rest[:, k + 1 :]).sum(axis=1)
        likely = left * rest / (1 + left.sum(axis=1, keepdims=True))
        slope = np.bincount(place[real].ravel(), np.repeat((right - likely)[real], names), WEIGHTS) / len(spans) - SHRINK * weights
        speed += slope**2
        weights += RATE * slope / np.sqrt(speed)
    return weights


def fit_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> SpanModel:
    """Fit the field on up to ``sample`` plain finds and near misses, with a few characters around each.

    They are taken evenly from the texts by a hash, ``sample`` being the bound
    on what reaches the Spark driver.  Texts without any give a field that adds
    nothing.
    """

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        def each(batch: pa.RecordBatch) -> dict[str, object]:
            out = []
            for value in batch.column(1):
                whole = value.as_py() or ""
                good, bad = plain_spans(whole)
                kept = [s for s in (*good, *((a, b, -1) for a, b, _ in bad)) if s[1] - s[0] <= 80]
                kept = sorted(kept, key=lambda s: zlib.crc32(whole[s[0] : s[1]].encode("utf-8", "replace")))[:4]
                out.append([{"before": whole[max(0, a - 12) : a], "found": whole[a:b], "after": whole[b : b + 12], "kind": k} for a, b, k in kept])
            return {"finds": pa.array(out, pa.list_(pa.struct([*((c, pa.string()) for c in ("before", "found", "after")), ("kind", pa.int64())])))}

        return each

    finds = map_texts(docs, [key, text], make, finds="array<struct<before: string, found: string, after: string, kind: long>>")
    found = finds.select(F.explode("finds").alias("f")).select("f.*").distinct()
    chosen = found.orderBy(F.xxhash64("found", "before"), *found.columns).limit(sample).collect()
    return SpanModel(train([lesson for row in chosen for lesson in lessons(*row)]))


def find_personal_data(docs: DataFrame, model: SpanModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where personal data stand in each text: ``(key, spans)``, by start and kind.

    A span is ``(kind, start, end, plain)`` in code points, the end excluded;
    ``plain`` tells that a pattern found it.  Plain spans of different kinds
    may overlap; what the field adds overlaps nothing.  A null or empty text
    has none.  Every row comes back, repeated ones too.
    """

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        def each(batch: pa.RecordBatch) -> dict[str, object]:
            out = []
            for value in batch.column(1):
                plain, added = model.find(value.as_py())
                spans = sorted([(*s, True) for s in plain] + [(*s, False) for s in added], key=lambda s: (s[0], s[2]))
                out.append([{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, b, k, p in spans])
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])
            return {"spans": pa.array(out, pa.list_(kind))}

        return each

    return map_texts(docs, [key, text], make, spans="array<struct<kind: string, start: long, end: long, plain: boolean>>")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are replaced together."""
    empty = F.struct(F.lit(0).cast("long").alias("next"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["next"] + 1).cast("int"), (span["start"] - done["next"]).cast("int"))
        added = F.when(span["start"] < done["next"], "").otherwise(F.concat(between, F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(done["next"], span["end"]).alias("next"), F.concat(done["text"], added).alias("text"))

    return F.aggregate(spans, empty, step, lambda done: F.concat(done["text"], F.substring(text, (done["next"] + 1).cast("int"), F.lit(1 << 30))))
