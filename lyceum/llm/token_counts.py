"""Token counts from a BPE vocabulary compiled to a finite-state transducer.

Texts are cut into chunks that are counted on their own.  No token spans a place where white space follows other
text, so the transducer is back at its start there, whatever came before.  What a chunk does to the count is
therefore known but for its ends: the map of a chunk is the text before its first such place, the count up to its
last, and the text after that.  Maps of neighbouring chunks compose to the map of both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.llm.vocabulary import SPLIT, Vocabulary, default_vocabulary, load_vocabulary
from lyceum.sources.tables import read_table

CHUNK_CHARS = 1 << 20
MOST_STATES = 250_000
MOST_PIECES = 400_000
PIECES = re.compile(r"\s*\S+|\s+")


class CountingTransducer:
    """Reads a word byte by byte; each transition says by how much the token count of what was read changes.

    A state knows every place where a token that is still open may have begun: the vocabulary prefix read since,
    the token before that place, and how many tokens fewer there were.  A sequence of tokens is the encoding of
    its bytes exactly if each two neighbours are, so the token that ends at a byte is the one that fits the token
    before it.  Transitions are compiled when first used.
    """

    START = 0

    def __init__(self, vocabulary: Vocabulary, most_states: int = MOST_STATES):
        self.merges = vocabulary.merges
        self.parts = {token: pair for pair, token in vocabulary.merges.items()}
        self.most_states = most_states
        self.child: dict[int, int] = {}
        self.token: list[int] = [-1]
        self.inner: list[bool] = [False]
        for word, token in vocabulary.tokens.items():
            node = 0
            for byte in word:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.token)
                    self.token.append(-1)
                    self.inner.append(False)
                    self.inner[node] = True
                node = self.child[key]
            self.token[node] = token
        self.fits: dict[tuple[int, int], bool] = {}
        self._restart()

    def _restart(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.number, self.steps = [start], {start: 0}, {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one end of ``token`` while it is built, each with the merge that takes it in."""
        chain = [(token, float("inf"))]
        while token in self.parts:
            chain.append((self.parts[token][side], token))
            token = self.parts[token][side]
        return chain

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again, with no merge across the border."""
        known = self.fits.get((left, right))
        if known is None:
            known = self.fits[left, right] = not any(
                (merged := self.merges.get((a, b))) is not None and merged < a_taken and merged <= b_taken
                for a, a_taken in self._edge(left, 1) for b, b_taken in self._edge(right, 0)
            )
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        open_, ended = [], None
        for node, before, count in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token[node]
            if token >= 0 and (before < 0 or self._fit(before, token)):
                ended = token, count + 1
            if self.inner[node]:
                open_.append((node, before, count))
        token, change = ended
        target = (*((node, before, count - change) for node, before, count in open_), (0, token, 0))
        if target not in self.number:
            self.number[target] = len(self.states)
            self.states.append(target)
        self.steps[state << 8 | byte] = step = self.number[target], change
        return step

    def count(self, word: bytes) -> int:
        """Tokens of one word of the split text."""
        if len(self.states) > self.most_states:
            self._restart()
        state, total = self.START, 0
        for byte in word:
            state, change = self.steps.get(state << 8 | byte) or self._compile(state, byte)
            total += change
        return total


class ChunkMap(NamedTuple):
    """``count`` tokens between an open ``head`` and an open ``tail``; without a tail, the chunk is all head."""

    head: str
    count: int
    tail: str | None


class TokenCounter:
    """Counts tokens as the tokenizers library gives them by default, without begin and end tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.transducer = CountingTransducer(vocabulary)
        self.words = regex.compile(SPLIT)
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def _count(self, piece: str) -> int:
        """Any text; a special token's string counts as that token."""
        parts = self.special.split(piece)
        return len(parts) - 1 + sum(self.transducer.count(w.encode()) for part in parts for w in self.words.findall(part))

    def count(self, pieces: list[str]) -> int:
        known, total = self.known, 0
        if len(known) > MOST_PIECES:
            known.clear()
        for piece in pieces:
            n = known.get(piece)
            if n is None:
                n = self._count(piece)
                if len(piece) < 64:
                    known[piece] = n
            total += n
        return total

    def map_of(self, chunk: str) -> ChunkMap:
        pieces = PIECES.findall(chunk)
        if len(pieces) < 2:
            return ChunkMap(chunk, 0, None)
        return ChunkMap(pieces[0], self.count(pieces[1:-1]), pieces[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count + b.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.count(PIECES.findall(a.tail + b.head)) + b.count, b.tail)

    def total(self, maps: list[ChunkMap]) -> int:
        """Tokens of a whole text; neighbours compose in pairs, so an open end is copied few times."""
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.count([x for m in maps for end in (m.head, m.tail or "") for x in PIECES.findall(end)]) + sum(m.count for m in maps)


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(load_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 512, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit`` of the whole text.

    ``vocabulary`` is the path of a byte-level BPE file that all executors can read, by default the one in
    ``TOKENIZER_DIR``.  A null text is empty and has no tokens.  Repeated rows are counted each; other columns are
    ignored.
    """
    path = vocabulary or default_vocabulary()

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            found = [counter.map_of(t.as_py()) for t in batch.column(4)]
            columns = [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, (pa.string(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], names=["row", "doc_id", "n_bytes", "at", "head", "count", "tail"])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            n = [counter.total([ChunkMap(m["head"], m["count"], m["tail"]) for m in row.as_py()]) for row in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long"
    text = F.coalesce("text", F.lit(""))
    starts = F.sequence(F.lit(0), F.greatest(F.char_length("text") - 1, F.lit(0)), F.lit(chunk_chars))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    chunks = rows.select(
        "row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.explode(starts).alias("at"), "text"
    ).withColumn("text", F.when(F.char_length("text") <= chunk_chars, F.col("text")).otherwise(
        F.substring("text", F.col("at") + 1, F.lit(chunk_chars))
    ))
    return (
        chunks.mapInArrow(maps, f"row long, {key}, at int, head string, count long, tail string")
        .groupBy("row", "doc_id", "n_bytes").agg(F.sort_array(F.collect_list(F.struct("at", "head", "count", "tail"))).alias("maps"))
        .select("doc_id", "n_bytes", "maps").mapInArrow(totals, f"{key}, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of all documents."""
    return count_tokens(read_table(spark, sf_dir, "documents"))
