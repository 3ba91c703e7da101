"""Nearest vectors by inner product, found through randomly rotated one-bit codes.

A rotated unit vector is kept as the signs of its components and one number, its inner product with the code.  From
these an inner product with a query is estimated, with a bound on the error that holds with high probability.  Only
vectors whose bound reaches the best found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.llm.frames import stored
from lyceum.sources.tables import read_table

# Code bits per component of a vector; more bits make the estimate sharper.
BITS_PER_DIMENSION = 4
# How many standard errors the bound allows for.
SURE = 4.0
SEED = 11
# Vectors and queries that are compared at a time.
STEP = 2048
QUERIES = 1024
# Components that exact scores gather at a time.
GATHER = 1 << 22


@cache
def rotation(dimensions: int) -> np.ndarray:
    """Random orthonormal columns that spread a vector over a whole number of code bytes."""
    bits = -(-dimensions * BITS_PER_DIMENSION // 8) * 8
    basis, _ = np.linalg.qr(np.random.default_rng(SEED).standard_normal((bits, bits)))
    return basis[:, :dimensions].astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length, and correction (the inner product of the unit vector with its code) of each vector."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]).astype(np.float32) @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(turned: np.ndarray, codes: np.ndarray, lengths: np.ndarray, corrections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of rotated queries with coded vectors, and the error for a query of length 1."""
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    scale = (lengths / (corrections * np.sqrt(bits))).astype(np.float32)
    error = lengths * np.sqrt(np.maximum(1 - corrections**2, 0) / (corrections**2 * (bits - 1)))
    return (turned @ signs.T) * scale, SURE * error


def inner_products(queries: np.ndarray, vectors: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Inner products of the pairs ``q, v`` of row numbers, gathering a bounded number of components at a time."""
    score, step = np.empty(len(q)), max(1, GATHER // vectors.shape[1])
    for at in range(0, len(q), step):
        part = slice(at, at + step)
        score[part] = np.einsum("nd,nd->n", queries[q[part]], vectors[v[part]])
    return score


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Of each query, the ``k`` nearest vectors of one block and their inner products, leaving out its own id."""
    codes, lengths, corrections = encode(vectors)
    turned = queries.astype(np.float32) @ rotation(vectors.shape[1]).T
    norms = np.linalg.norm(queries, axis=1)
    found_id, found = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), -np.inf)
    for at in range(0, len(ids), STEP):
        part = slice(at, at + STEP)
        guess, error = estimate(turned, codes[part], lengths[part], corrections[part])
        reach = guess + norms[:, None].astype(np.float32) * error.astype(np.float32)
        if at == 0 and len(ids) > k + 1:  # exact scores of the most promising give a first mark to reach
            top = np.argpartition(-guess, k, axis=1)[:, : k + 1]
            mark = inner_products(queries, vectors[part], np.repeat(np.arange(len(queries)), k + 1), top.ravel()).reshape(-1, k + 1).min(axis=1)
        elif at == 0:
            mark = np.full(len(queries), -np.inf)
        q, v = np.nonzero(reach >= np.maximum(mark, found[:, -1])[:, None] - 1e-6)
        own = query_ids[q] == ids[part][v]
        q, v = q[~own], v[~own]
        score = inner_products(queries, vectors[part], q, v)
        q = np.concatenate([np.repeat(np.arange(len(queries)), k), q])
        score, near = np.concatenate([found.ravel(), score]), np.concatenate([found_id.ravel(), ids[part][v]])
        order = np.lexsort((near, -score, q))
        place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
        best = order[place < k]
        found, found_id = score[best].reshape(-1, k), near[best].reshape(-1, k)
    return [(int(i), n[s > -np.inf], s[s > -np.inf]) for i, n, s in zip(query_ids, found_id, found)]


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Vectors in rows of up to ``size`` of one length: ``name`` (the row's number), length, ids and components."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            for length in np.unique(lengths):
                same = batch.filter(pa.array(lengths == length))
                for at in range(0, same.num_rows, size):
                    part = same.slice(at, size)
                    flat = part.column(1).flatten().to_numpy().astype("<f8")
                    columns = [pa.array([length], pa.int32())] + [pa.array([x.tobytes()], pa.binary()) for x in (part.column(0).to_numpy().astype("<i8"), flat)]
                    yield pa.RecordBatch.from_arrays(columns, names=["length", "ids", "components"])

    return vectors.mapInArrow(gather, "length int, ids binary, components binary").withColumn(name, F.monotonically_increasing_id())


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, query_block: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product with each query.

    Both tables hold ``vec_id, embedding``.  Scores are double precision on the original components; ties go to the
    smaller id; a query's own id is no candidate.  Null and zero vectors, and those with a null or non-finite
    component, take no part.  Vectors of another length than the query's are no candidates.  A repeated query row gets its
    neighbours each time, and a repeated vector is a candidate each time.  Blocks of queries meet blocks of vectors, so no
    task holds more than one of each.
    """
    usable = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0) and vec_id is not null"
    pick = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")]
    asked = stored(_blocks(queries.where(usable).select(*pick), query_block, "query_block"), "query-blocks")
    held = stored(_blocks(vectors.where(usable).select(*pick), 1 << 14, "block"), "vector-blocks")
    turns = asked.groupBy("length").agg(F.collect_list("query_block").alias("turns"))  # 8 bytes for each block of queries

    def search(met: pa.Table) -> pa.Table:
        row = met.to_pylist()[0]
        query_ids, ids = (np.frombuffer(row[c], "<i8") for c in ("query_ids", "ids"))
        asked, held = (np.frombuffer(row[c], "<f8").reshape(len(i), -1) for c, i in (("queries", query_ids), ("components", ids)))
        found = [best for at in range(0, len(asked), QUERIES) for best in best_in_block(query_ids[at : at + QUERIES], asked[at : at + QUERIES], ids, held, k)]
        columns = [[row["query_block"]] * len(found), range(len(found)), *zip(*found)]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
        names = ["query_block", "place", "query_id", "near", "scores"]
        return pa.Table.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    met = held.join(F.broadcast(turns), "length").withColumn("query_block", F.explode("turns")).join(
        asked.select("query_block", F.col("ids").alias("query_ids"), F.col("components").alias("queries")), "query_block"
    )
    # A group is one pair of blocks, so that Arrow never puts several of these large rows into one batch.
    found = met.groupBy("block", "query_block").applyInArrow(search, "query_block long, place long, query_id long, near array<long>, scores array<double>")
    ranked = found.select("query_block", "place", "query_id", F.inline(F.arrays_zip(F.col("near").alias("vec_id"), F.col("scores").alias("score"))))
    best = F.row_number().over(Window.partitionBy("query_block", "place").orderBy(F.desc("score"), "vec_id"))
    return ranked.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth vector among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
