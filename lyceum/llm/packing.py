"""Packing: all documents' tokens in one long line, cut into sequences of equal length.

The first pass encodes each document and notes how many tokens come before it in its partition.  Adding up the
partitions' totals gives every document its place in the line.  The second pass cuts documents where a sequence
ends, so only the last sequence of all is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lyceum.llm.frames import stored
from lyceum.llm.vocabulary import SPLIT, default_vocabulary, load_vocabulary
from lyceum.sources.tables import read_table

END = 0  # follows each document


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """Gives the ids that the tokenizers library gives for the same file, several times faster."""
    vocabulary = load_vocabulary(path)
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=vocabulary.tokens, special_tokens=vocabulary.special)


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    encoding = encoder(path)
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # runs of about a million white-space characters are too long for its pattern
        return np.array(library(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, tokens, before, part, ids``: ids as unsigned 16-bit numbers if the vocabulary allows, else 32-bit."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        small = np.uint16 if encoder(path).n_vocab <= 1 << 16 else np.uint32
        for batch in batches:
            ids = [np.append(token_ids(t.as_py() or "", path), END).astype(small) for t in batch.column(1)]
            tokens = np.array([len(x) for x in ids], dtype=np.int64)
            start = before + np.cumsum(tokens) - tokens
            before += int(tokens.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens), pa.array(start), batch.column(2), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "tokens", "before", "part", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        encode, f"doc_id {kind}, tokens long, before long, part int, ids binary"
    )


def pack_documents(docs: DataFrame, vocabulary: str | None = None, length: int = 1024) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its text's tokens and one end token (id 0); a null text is empty.  ``ids`` holds the piece's ids
    as little-endian unsigned 32-bit numbers.  Documents keep their input order, repeated rows are packed each, and
    other columns are ignored.  ``vocabulary`` is a byte-level BPE file that all executors can read.
    """
    rows = stored(encoded(docs, vocabulary or default_vocabulary()), "tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("tokens").alias("total"))  # one row per input partition
    # Stored, so that Spark knows how small it is before it plans to move the tokens.
    parts = stored(parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("line")), "token-totals")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            place, tokens = (batch.column(i).to_numpy() for i in (1, 2))
            first, last = place // length, (place + tokens - 1) // length
            pieces = last - first + 1
            doc = np.repeat(np.arange(len(place)), pieces)
            sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length - place[doc], 0)
            end = np.minimum((sequence + 1) * length - place[doc], tokens[doc])
            ids = [np.frombuffer(x.as_py(), dtype=f"<u{len(x.as_py()) // n}").astype("<u4") for x, n in zip(batch.column(3), tokens.tolist())]
            cuts = [ids[d][a:b].tobytes() for d, a, b in zip(doc.tolist(), start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), *map(pa.array, (start, end - start)), pa.array(cuts, pa.binary()),
                 *map(pa.array, (tokens[doc], sequence, place[doc] + start - sequence * length))], names=names,
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(parts, "part").select("doc_id", (F.col("line") + F.col("before")).alias("place"), "tokens", "ids").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return piece_digests(pack_documents(read_table(spark, sf_dir, "documents")))
