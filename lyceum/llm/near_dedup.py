"""Near copies by SimHash: documents whose fingerprints differ in a few bits, found by a binary trie self-join.

Two fingerprints within ``most`` differing bits agree on at least one of ``most + 1`` blocks.  Each block in
turn is rotated to the front, and all fingerprints with one value of it form a trie below that value.  The
self-join walks pairs of trie nodes together from there, adds up the bits in which the two paths differ, and
drops a pair as soon as they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.llm.components import components
from lyceum.llm.frames import stored
from lyceum.sources.tables import read_table

BITS = 64
SEED = 42
# Bits of this many shingles are counted at a time, so that a very long text needs little memory.
COUNTED_AT_ONCE = 1 << 16
# Node pairs with at most this many fingerprint pairs are compared directly.
SMALL = 16
FRONTIER = 1 << 18


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The fingerprint of one UTF-8 text: a bit is set if more than half of the shingles' hashes have it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    hashes = np.array(
        [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], dtype=">u8"
    )
    votes = sum(
        np.unpackbits(hashes[i : i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), COUNTED_AT_ONCE)
    )
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprinted(docs: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """``key, fingerprint`` (a signed 64-bit number) of every row."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            codes = pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), codes], names=[key, "fingerprint"])

    rows = docs.select(key, "text")
    return rows.mapInArrow(prints, f"`{key}` {rows.schema[key].dataType.simpleString()}, fingerprint long")


def trie_pairs(codes: np.ndarray, lo: np.ndarray, hi: np.ndarray, depth: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``i < j`` of sorted distinct ``codes`` at most ``most`` bits apart, below given trie nodes.

    A node is a range ``lo:hi`` of codes that share their first ``depth`` bits.
    """
    none = np.zeros(len(lo), dtype=np.int64)
    work = [(depth, lo, hi, lo, hi, none)]
    while work:
        depth, alo, ahi, blo, bhi, differ = work.pop()
        if len(alo) > FRONTIER:  # depth first, to hold few node pairs at a time
            half = len(alo) // 2
            work += [(depth, *(x[:half] for x in (alo, ahi, blo, bhi, differ))), (depth, *(x[half:] for x in (alo, ahi, blo, bhi, differ)))]
            continue
        small = ((ahi - alo) * (bhi - blo) <= SMALL) | (depth == BITS)
        if small.any():
            width = (bhi - blo)[small]
            count = (ahi - alo)[small] * width
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            i, j = np.repeat(alo[small], count) + at // np.repeat(width, count), np.repeat(blo[small], count) + at % np.repeat(width, count)
            near = (i < j) & (np.bitwise_count(codes[i] ^ codes[j]) <= most)
            yield i[near], j[near]
        if small.all():
            continue
        alo, ahi, blo, bhi, differ = (x[~small] for x in (alo, ahi, blo, bhi, differ))
        bit, below = np.uint64(1 << (BITS - 1 - depth)), np.uint64((1 << (BITS - depth)) - 1)
        amid, bmid = (np.searchsorted(codes, (codes[x] & ~below) | bit) for x in (alo, blo))
        same = alo == blo
        children = [
            (alo, amid, blo, bmid, differ, None), (amid, ahi, bmid, bhi, differ, None),
            (alo, amid, bmid, bhi, differ + 1, None), (amid, ahi, blo, bmid, differ + 1, ~same),
        ]
        kept = []
        for a0, a1, b0, b1, bits, only in children:
            keep = (a1 > a0) & (b1 > b0) & (bits <= most) & ((a0 != b0) | (a1 - a0 > 1))
            keep = keep if only is None else keep & only
            kept.append([x[keep] for x in (a0, a1, b0, b1, bits)])
        work.append((depth + 1, *(np.concatenate(x) for x in zip(*kept))))


def _stars(codes: np.ndarray, depth: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of the linked codes to the first code of their group, for sorted codes of one or more trie nodes."""
    top = codes >> np.uint64(BITS - depth)
    lo = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1])))
    hi = np.append(lo[1:], len(codes))
    label = np.arange(len(codes))
    for i, j in trie_pairs(codes, lo[hi - lo > 1], hi[hi - lo > 1], depth, most):
        while ((a := label[i]) != (b := label[j])).any():
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label != label[label]).any():  # only first codes may be linked anew, or their groups come apart
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return linked, label[linked]


def _rotated(code: Column, left: int) -> Column:
    return F.shiftleft(code, left).bitwiseOR(F.shiftrightunsigned(code, BITS - left)) if left else code


def linked_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints at most ``most`` bits apart.

    Copies count once, so a large group of equal texts costs no more than one text.  A task holds the
    fingerprints of one block value at a time, at 8 bytes each.
    """
    depth = BITS // (most + 1)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = {}  # of each block, the codes whose block value may go on in the next batch
        for batch in batches:
            turn, code = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for t in np.unique(turn):
                codes = np.concatenate([rest.pop(t, np.empty(0, np.uint64)), code[turn == t].view(np.uint64)])
                last = codes >> np.uint64(BITS - depth) == codes[-1] >> np.uint64(BITS - depth)
                rest[t] = codes[last]
                yield from found(t, codes[~last])
        for t, codes in rest.items():
            yield from found(t, codes)

    def found(turn: int, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        codes = np.sort(codes)
        if len(codes) > 1:
            back = [np.uint64(turn * depth), np.uint64((BITS - turn * depth) % BITS)]
            ends = [codes[x] for x in _stars(codes, depth, most)]
            ends = [(x >> back[0] | x << back[1] if turn else x).view(np.int64) for x in ends]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    turned = F.explode(F.array(*(
        F.struct(F.lit(t).alias("turn"), _rotated(F.col("fingerprint"), t * depth).alias("code")) for t in range(most + 1)
    )))
    block = F.shiftrightunsigned("code", BITS - depth)
    return (
        prints.select("fingerprint").distinct().select(turned.alias("t")).select("t.turn", "t.code")
        .repartition("turn", block).sortWithinPartitions("turn", block)
        .mapInArrow(links, "a long, b long")
    )


def near_copies(docs: DataFrame, key: str = "doc_id", shingle_words: int = 3, most: int = 2) -> DataFrame:
    """``key, fingerprint, component_id`` of every row; the last is the smallest key among all near copies.

    Lower-cases A-Z and takes shingles of ``shingle_words`` words, or the whole text if it has fewer.  Null and
    empty texts have fingerprint 0 and are each other's copies.  Links of at most ``most`` bits are followed to
    their end.  Null keys never name a group unless it has no other.  Other columns are ignored.
    """
    prints = stored(fingerprinted(docs, key, shingle_words), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    groups = components(linked_fingerprints(prints, most)).withColumnRenamed("node", "fingerprint")
    named = firsts.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def run_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(read_table(spark, sf_dir, "documents"))
