"""Document fingerprints by SimHash, and the search for all fingerprints near a given one.

Each pair of neighbouring words is a term, weighted by the root of how often it occurs.  The term's hash votes on
every bit, for or against, with that weight.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.llm.frames import stored
from lyceum.sources.tables import read_table

BITS = 128
DIGITS = BITS // 4
COUNTED_AT_ONCE = 1 << 15
BLOCKS = 8


def fingerprint(text: str) -> bytes:
    """The 128 bits of one text; all zero without words."""
    words = text.encode("utf-8", "surrogatepass").split()
    terms = Counter(map(b" ".join, zip(words, words[1:]))) if len(words) > 1 else Counter(words)
    weights, names = np.sqrt(np.fromiter(terms.values(), np.float64, len(terms))), list(terms)
    votes = np.zeros(BITS)
    for i in range(0, len(names), COUNTED_AT_ONCE):
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, names[i : i + COUNTED_AT_ONCE])), np.uint8)
        votes += weights[i : i + COUNTED_AT_ONCE] @ np.unpackbits(hashes.reshape(-1, BITS // 8), axis=1)
    return np.packbits(2 * votes > weights.sum()).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The share of bits on which two fingerprints agree."""
    return 1 - (int.from_bytes(a) ^ int.from_bytes(b)).bit_count() / BITS


def _edit(text: str, other: str) -> str:
    """``text`` with its last half replaced by the beginning of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _compared(text: str, own: bytes, other: str, others: bytes) -> tuple[str, str, float, float]:
    edited = _edit(text, other)
    new = fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return digest, new.hex(), likeness(own, new), likeness(own, others)


RESULT = "edited_sha256 string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, and how near the fingerprint of an edited copy and of the next text are.

    Documents follow each other by descending id (null last, equal ids by a hash of their text), and the first
    follows the last.  The edited copy has the last half of the text replaced by the beginning of the next text.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.  A null
    text is empty; other columns are ignored; a single document follows itself.

    Texts are sorted over the cluster once.  Only the first and last text of each partition meet in a second step.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, part in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text)
                if held:
                    out.append((*held[:4], *_compared(held[4], held[5], text, own), held[6], None))
                held = (doc_id, part, len(text), own.hex(), text, own, None if held else text)
            yield rows_of(out)
        if held:
            yield rows_of([(*held[:4], None, None, None, None, held[6], held[4])])

    def rows_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 10, types)], names=names)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_compared(a, fingerprint(a), b, fingerprint(b)) for a, b in zip(*(c.to_pylist() for c in batch.columns[3:]))]
            columns = [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, types[4:8])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=[names[0], *names[2:8]])

    schema = f"doc_id {kind}, part int, n_chars long, fingerprint string, {RESULT}, first string, last string"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.string(), pa.string()]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.select("doc_id").limit(0).toArrow().schema.field(0).type
    types.insert(0, id_type)
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text")]
    swept = stored(
        texts.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id()).mapInArrow(sweep, schema), "fingerprints",
    )
    firsts = swept.where("first is not null").select("part", F.col("first").alias("next_text"))
    # One number per partition; the texts stay out of this window.
    ring = firsts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("next_part"))
    lasts = (
        swept.where("last is not null").select("doc_id", "part", "n_chars", "fingerprint", "last").join(ring, "part")
        .join(firsts.withColumnRenamed("part", "next_part"), "next_part")
        .select("doc_id", "n_chars", "fingerprint", "last", "next_text")
        .mapInArrow(close, f"doc_id {kind}, n_chars long, fingerprint string, {RESULT}")
    )
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return swept.where("last is null").select(*columns).union(lasts.select(*columns))


def _half(print_: Column, start: int) -> Column:
    return F.conv(F.substring(print_, start, DIGITS // 2), 16, -10).cast("long")


def near_fingerprints(queries: DataFrame, prints: DataFrame, most: int = 6) -> DataFrame:
    """``query_id, doc_id, bits`` for all fingerprints at most ``most`` (0 to 7) bits from a query's.

    Both tables hold ``doc_id, fingerprint``.  The fingerprint has 8 blocks, of which at least ``8 - most`` are the
    same in a match.  Each choice of that many blocks is a table in which they lead and are looked up as one key.
    Equal fingerprints are looked up once.
    """
    digits = DIGITS // BLOCKS

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = [
            F.concat(F.lit(f"{i}:"), *(F.substring("fingerprint", b * digits + 1, digits) for b in blocks))
            for i, blocks in enumerate(combinations(range(BLOCKS), BLOCKS - most))
        ]
        return df.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key"))

    bits = sum(F.bit_count(_half(F.col("a"), s).bitwiseXOR(_half(F.col("b"), s))) for s in (1, DIGITS // 2 + 1))
    pairs = tables(queries, "a").join(tables(prints, "b"), "key").withColumn("bits", bits).where(F.col("bits") <= most)
    pairs = pairs.select("a", "b", "bits").distinct()
    return (
        queries.select(F.col("doc_id").alias("query_id"), F.col("fingerprint").alias("a")).join(pairs, "a")
        .join(prints.select("doc_id", F.col("fingerprint").alias("b")), "b").select("query_id", "doc_id", "bits")
    )


def run_fingerprint_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, each held against an edited copy and the next document."""
    return fingerprint_edits(read_table(spark, sf_dir, "documents"))
