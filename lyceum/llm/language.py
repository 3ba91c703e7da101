"""Language identification with n-gram filters that hold a bit per language.

A filter is a row of cells with one bit for each language.  An n-gram sets the bits of the languages in which
it is common at a few cells; the AND of those cells gives all languages that know an n-gram in one look-up.
A text goes to the language that knows most of its n-grams, after taking off the hits to expect by chance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.llm.frames import stored, unit_interval
from lyceum.sources.tables import read_table

UNKNOWN = "und"
CELL_BITS = 21
PROBES = 2
SLICE = 8  # languages per array of cells
# Texts are looked up in runs of about this many characters.
RUN_CHARS = 1 << 21


@cache
def _alphabet() -> np.ndarray:
    """Code point -> its lower-case letter, or 0 for anything but a letter."""
    letters = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for i in range(sys.maxunicode + 1):
        c = chr(i)
        if c.isalpha():
            letters[i] = ord(c.lower()[0])
    return letters


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all four-character windows with a letter in second place, and the text that each is from.

    Everything but letters counts as a gap, as do a text's ends, so each text with a letter has a window.
    """
    codes = np.frombuffer("".join(f"\0{t}\0\0" for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    chars = _alphabet()[codes].astype(np.uint64)
    at = np.flatnonzero(chars[1:-2])
    mixed = chars[at]
    for i in (1, 2, 3):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + chars[at + i]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 3 for t in texts])
    return mixed ^ (mixed >> np.uint64(32)), owner[at + 1]


def _cells(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(i * CELL_BITS)).astype(np.int64) & ((1 << CELL_BITS) - 1) for i in range(PROBES)]


@dataclass
class LanguageFilter:
    """``slices[i]`` holds the bits of languages ``8 i`` to ``8 i + 7`` for every cell."""

    languages: list[str]
    slices: np.ndarray

    @classmethod
    def of(cls, known: pd.DataFrame) -> LanguageFilter:
        """From rows of ``lang`` and ``gram``."""
        languages = sorted(known["lang"].unique())
        slices = np.zeros((-(-len(languages) // SLICE), 1 << CELL_BITS), dtype=np.uint8)
        for i, lang in enumerate(languages):
            for cells in _cells(known.loc[known["lang"] == lang, "gram"].to_numpy().view(np.uint64)):
                slices[i // SLICE, cells] |= np.uint8(1 << i % SLICE)
        return cls(languages, slices)

    def hits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Of each text, the n-grams each language knows (corrected for chance), and all n-grams."""
        hashes, owner = ngrams(texts)
        cells = _cells(hashes)
        total = np.bincount(owner, minlength=len(texts))
        bits = (np.arange(256)[:, None] >> np.arange(SLICE)) & 1
        found = []
        for cell_bits in self.slices:
            mask = np.bitwise_and.reduce([cell_bits[c] for c in cells])
            sets = np.bincount(owner * 256 + mask, minlength=len(texts) * 256).reshape(-1, 256)
            chance = (np.bincount(cell_bits, minlength=256) @ bits / len(cell_bits)) ** PROBES
            found.append((sets @ bits - total[:, None] * chance) / (1 - chance))
        return np.maximum(np.hstack(found)[:, : len(self.languages)], 0), total

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score; the score is the winner's share of all corrected hits."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        hits, total = self.hits(texts)
        best = hits.argmax(axis=1)
        score = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, total)], np.where(total > 0, np.minimum(score, 1), 0)


def learn_filter(labelled: DataFrame, docs_per_language: int = 2000, grams_per_language: int = 50_000) -> LanguageFilter:
    """Learns from ``text`` and non-null ``lang`` of about ``docs_per_language`` documents of each language.

    The sample is drawn by a hash of the text, so reruns learn the same.  An n-gram belongs to a language if it
    is there at least half as common as in the language that uses it most.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    # Stored, so that Spark knows how small it is and leaves the texts where they are.
    shares = stored(known.groupBy("lang").agg(F.least(F.lit(1.0), docs_per_language / F.count("*")).alias("share")), "languages")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pandas()
            for lang, rows in langs.groupby(langs).groups.items():
                grams, n = np.unique(ngrams([batch.column(1)[int(i)].as_py() for i in rows])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    sample = known.join(shares, "lang").where(unit_interval(F.xxhash64("text")) < F.col("share")).select("lang", "text")
    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("all"))
    rates = counts.join(totals, "lang").groupBy("gram").agg(
        F.max(F.col("n") / F.col("all")).alias("top"), F.collect_list(F.struct("lang", "n", (F.col("n") / F.col("all")).alias("rate"))).alias("uses")
    )
    own = rates.select("gram", "top", F.explode("uses").alias("use")).where("use.rate >= top / 2").select("use.lang", "gram", "use.n")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return LanguageFilter.of(own.withColumn("rank", rank).where(F.col("rank") <= grams_per_language).select("lang", "gram").toPandas())


def with_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """All rows and columns of ``docs`` plus ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        run = np.cumsum([len(t) for t in texts]) // RUN_CHARS
        starts = [*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(texts)]
        parts = [shared.value.predict(texts[a:b]) for a, b in zip(starts, starts[1:])]
        return pd.DataFrame({
            "lang_pred": [lang for langs, _ in parts for lang in langs],
            "score": np.concatenate([np.empty(0), *(scores for _, scores in parts)]),
        })

    return docs.withColumn("_language", predict("text")).select(*docs.columns, "_language.lang_pred", "_language.score")


def run_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of them; ``held_out`` marks the rest."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = with_language(docs.select("doc_id", "text", "held_out"), learn_filter(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")
