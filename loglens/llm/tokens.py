"""Exact token counts of a byte-pair vocabulary through a compiled transducer.

The merges of a byte-pair vocabulary are compiled, state by state as texts
need them, into a deterministic finite-state transducer over characters.  Each
transition carries the number of tokens it adds (or takes back, when a
character joins tokens that were counted apart), so reading a new word is one
table step per character and no token is ever built.

A state holds what the future can still depend on: every suffix of the text
read so far that may grow into a longer token, the token that ends before that
suffix, and the token count there.  The encoding of a prefix is decided by its
last token alone: a token may follow another exactly when encoding the two
together gives the same two back.

A long text is cut into chunks that are read side by side, each by a task that
doesn't know the state before it.  What a chunk does to any state is its state
map, a few characters and a state; a parallel prefix scan composes the maps of
a text and gives the state and the tokens before every chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import map_texts, read_file

# Characters per chunk; the size changes no count.
CHUNK_CHARS = 65_536

# Compiled states are dropped and built anew beyond this number, which bounds
# a task's memory for texts without any common words.
MAX_STATES = 400_000

SPACE = "▁"
WORD = re.compile("▁*[^▁]+|▁+")

# Longer words are counted anew each time.
LONGEST_KEPT = 64


def piece_scores(model: bytes) -> dict[str, float]:
    """The mergeable pieces of a sentencepiece BPE model, with their merge scores.

    Only models that leave text as it is (no normalisation rules) are taken,
    since the transducer reads the text's own characters.
    """
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto()
    spec.ParseFromString(model)
    normal = spec.normalizer_spec
    if spec.trainer_spec.model_type != spec.trainer_spec.BPE or normal.precompiled_charsmap or normal.remove_extra_whitespaces:
        raise ValueError("only byte-pair models without text normalisation can be compiled")
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = (i for i in range(processor.get_piece_size()) if not (
        processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i)))
    return {processor.id_to_piece(i): processor.get_score(i) for i in plain}


class _State(dict):
    """One compiled state: next character -> (next state, tokens added)."""

    __slots__ = ("live", "machine")

    def __missing__(self, char: str) -> tuple[_State, int]:
        step = self[char] = self.machine.compile_step(self, char)
        return step


class TokenTransducer:
    """Deterministic transducer that counts the tokens of a byte-pair vocabulary."""

    def __init__(self, scores: dict[str, float], max_states: int = MAX_STATES):
        self.scores = scores
        self.max_states = max_states
        self.growing = {piece[:k] for piece in scores for k in range(1, len(piece))}
        self.inside = {piece[k : k + 2] for piece in scores for k in range(len(piece) - 1)}
        self.by_word = not any(a != SPACE and b == SPACE for a, b in self.inside)
        self.reset()

    def reset(self) -> None:
        self.totals = _Totals(self)
        self.states: dict[tuple, _State] = {}
        self.follows: dict[tuple[str | None, str], bool] = {}
        self.start = self.state((("", None, 0),))

    def tidy(self) -> None:
        """Start anew if too much was compiled; to be called between texts."""
        if len(self.states) > self.max_states or len(self.totals) > self.max_states:
            self.reset()

    def state(self, live: tuple) -> _State:
        found = self.states.get(live)
        if found is None:
            found = self.states[live] = _State()
            found.live, found.machine = live, self
        return found

    def merge(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text by its definition: best score first, leftmost on ties."""
        parts = list(text)
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, last: str | None, token: str) -> bool:
        key = (last, token)
        if key not in self.follows:
            self.follows[key] = self.merge((last or "") + token) == [*([last] if last else []), token]
        return self.follows[key]

    def compile_step(self, state: _State, char: str) -> tuple[_State, int]:
        live = [(had, last if last and last[-1] + (had + char)[0] in self.inside else None, n) for had, last, n in state.live]
        for had, last, n in live:
            if had + char in self.scores and self.may_follow(last, had + char):
                token, added = had + char, n + 1
                break
        else:  # a character outside the vocabulary counts as its bytes
            token, added = char, (0 if char in self.scores else len(char.encode("utf-8", "replace")))
        grown = [(had + char, last, n - added) for had, last, n in live if had + char in self.growing]
        return self.state((*grown, ("", token, 0))), added

    def run(self, state: _State, text: str) -> tuple[_State, int]:
        """The state and the number of tokens after reading ``text`` from ``state``."""
        total = 0
        for char in text:
            state, added = state[char]
            total += added
        return state, total

    def read(self, text: str) -> tuple[_State, int]:
        """The same as :meth:`run` from the start state, with the words met before known by heart."""
        *known, last = WORD.findall(text) if self.by_word else [text]
        state, tokens = self.run(self.start, last)
        return state, sum(map(self.totals.__getitem__, known)) + tokens

    def chunk_map(self, text: str) -> ChunkMap:
        """What a chunk does to any state: see :class:`ChunkMap`."""
        at = next((k for k in range(1, len(text)) if text[k - 1] + text[k] not in self.inside), None)
        if at is None:
            return ChunkMap(text, None, 0)
        # No token spans this place, so the rest runs alike from every state.
        return ChunkMap(text[:at], *self.read(text[at:]))

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative, so any order of composing gives the same."""
        if left.end is None:
            return ChunkMap(left.head + right.head, right.end, right.tokens)
        end, tokens = self.apply(right, left.end, left.tokens)
        return ChunkMap(left.head, end, tokens)

    def apply(self, chunk: ChunkMap, state: _State, tokens: int) -> tuple[_State, int]:
        """State and tokens after a chunk, from those before it."""
        end, added = self.run(state, chunk.head)
        return end if chunk.end is None else chunk.end, tokens + added + chunk.tokens

    def scan(self, maps: list[ChunkMap]) -> list[int]:
        """Tokens before every chunk of a text, and in all of it, by a prefix scan over the chunks' maps.

        Going up a binary tree, neighbours are composed; going down again,
        every node hands the state before it to its left half, and the state
        after that half to its right one.
        """
        levels = [maps]
        while len(levels[-1]) > 1:
            below = levels[-1]
            levels.append([self.compose(*below[k : k + 2]) if k + 1 < len(below) else below[k] for k in range(0, len(below), 2)])
        before = [(self.start, 0)]
        for level in reversed(levels[:-1]):
            halves = ((start, self.apply(level[2 * k], *start)) for k, start in enumerate(before))
            before = [start for pair in halves for start in pair][: len(level)]
        return [*(tokens for _, tokens in before), self.apply(levels[-1][0], self.start, 0)[1]]

    def count(self, text: str) -> int:
        """Tokens of a whole text that is read in one go.

        If no token of the vocabulary runs on from a word into the space
        behind it, every word starts from the same state, and words that
        occur again are known already.
        """
        if not text:
            return 0
        self.tidy()
        text = SPACE + text.replace(" ", SPACE)
        return sum(map(self.totals.__getitem__, WORD.findall(text) if self.by_word else [text]))


class _Totals(dict):
    """Tokens of the words met so far."""

    def __init__(self, machine: TokenTransducer):
        self.machine = machine

    def __missing__(self, word: str) -> int:
        total = self.machine.run(self.machine.start, word)[1]
        if len(word) <= LONGEST_KEPT:
            self[word] = total
        return total


class ChunkMap(NamedTuple):
    """State map of one chunk: ``head`` still depends on the state before it.

    ``end`` is the state after the chunk, the same from every start, and
    ``tokens`` the count behind ``head``; ``end`` is None while no place in the
    chunk cuts it off from what came before.
    """

    head: str
    end: _State | None
    tokens: int


# The transducer a Python worker compiled last; its next tasks go on with it.
COMPILED: dict[int, TokenTransducer] = {}


def compiled(name: int, scores: Broadcast) -> TokenTransducer:
    if name not in COMPILED:
        COMPILED.clear()
        COMPILED[name] = TokenTransducer(scores.value)
    return COMPILED[name]


def count_chunks(texts: DataFrame, transducer: Callable[[], TokenTransducer], chunk_chars: int) -> DataFrame:
    """``(key, n_bytes, n_tokens)`` of long texts, whose chunks are spread over all tasks.

    Only the maps of a text's chunks come together again, a few dozen bytes
    each, unless a chunk is a single word without a place to cut it.
    """
    chunks = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{chunk_chars}}}+"), F.lit(0))
    rows = texts.withColumn("row", F.monotonically_increasing_id()).select("key", "row", F.posexplode(chunks).alias("place", "text"))
    spread = rows.select(F.struct("key", "row", "place").alias("chunk"), "text").repartition("chunk.row", "chunk.place")

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        machine = transducer()

        def each(batch: pa.RecordBatch) -> dict[str, object]:
            maps = []
            for place, value in zip(batch.column(0).field("place").to_pylist(), batch.column(1).to_pylist()):
                machine.tidy()
                maps.append(machine.chunk_map(("" if place else SPACE) + value.replace(" ", SPACE)))
            ends = [None if m.end is None else [dict(zip(("had", "last", "n"), part)) for part in m.end.live] for m in maps]
            live = pa.list_(pa.struct([("had", pa.string()), ("last", pa.string()), ("n", pa.int64())]))
            return {
                "n_bytes": [len(t.encode()) for t in batch.column(1).to_pylist()],
                "head": [m.head for m in maps], "end": pa.array(ends, live), "tokens": [m.tokens for m in maps],
            }

        return each

    maps = map_texts(spread, ["chunk", "text"], make, n_bytes="long", head="string", end="array<struct<had: string, last: string, n: long>>", tokens="long")

    def join(table: pa.Table) -> pa.Table:
        machine = transducer()
        found = table.sort_by("place")
        ends = [None if end is None else machine.state(tuple((s["had"], s["last"], s["n"]) for s in end)) for end in found.column("end").to_pylist()]
        total = machine.scan(list(map(ChunkMap, found.column("head").to_pylist(), ends, found.column("tokens").to_pylist())))[-1]
        return pa.table({"key": found.column("key").slice(0, 1), "n_bytes": [sum(found.column("n_bytes").to_pylist())], "n_tokens": [total]})

    schema = T.StructType([texts.schema["key"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return maps.select("chunk.*", "n_bytes", "head", "end", "tokens").groupBy("row").applyInArrow(join, schema)


def count_tokens(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Tokens and bytes of every whole text: ``(key, n_bytes, n_tokens)``.

    ``model_path`` names a sentencepiece byte-pair model; it is read on the
    Spark driver and sent to the tasks.  No begin, end or other special token
    is added, and their strings inside a text are ordinary text.  Texts of up
    to ``chunk_chars`` characters are one chunk; longer ones are cut and read
    by several tasks.  A null text counts as an empty one, 0 bytes and 0
    tokens.  Repeated rows are counted each for itself; other columns are not
    looked at.
    """
    model = read_file(model_path)
    name, scores = hash(model), docs.sparkSession.sparkContext.broadcast(piece_scores(model))

    def transducer() -> TokenTransducer:
        return compiled(name, scores)

    def make() -> Callable[[pa.RecordBatch], dict[str, object]]:
        machine = transducer()

        def each(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [value.as_py() or "" for value in batch.column(1)]
            return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": [machine.count(t) for t in texts]}

        return each

    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    short = map_texts(texts.filter(~is_long), ["key", "text"], make, n_bytes="long", n_tokens="long")
    return short.unionByName(count_chunks(texts.filter(is_long), transducer, chunk_chars)).withColumnRenamed("key", key)
