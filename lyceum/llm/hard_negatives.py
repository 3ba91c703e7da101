"""Hard negatives for contrastive training, found by lists that a cluster of anchors shares.

Anchors that point the same way form a cluster.  The angle between its centre and a vector, less the angle that holds
all members, bounds the inner product of any member with that vector.  Vectors are sorted by this bound once per
cluster.  Every member walks the list and stops as soon as no later vector can still matter to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyceum.llm.frames import stored

# Anchors that name the clusters: at most this many, whatever the size of the table.
LEADERS = 256
# Anchors of one cluster that share a list, and vectors in one piece of a list, on average.
MEMBERS = 256
PIECE = 4096
# Vectors that all members meet at a time.
STEP = 512


def list_order(members: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors' order by falling bound, and the bounds, for members of length 1."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = members / np.maximum(np.linalg.norm(members, axis=1), 1e-300)[:, None]
    centre = units.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-300), -1, 1))
    bound = lengths * np.cos(np.maximum(angle - widest, 0))
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(members: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best vectors of each member, best first; missing ones score ``-inf``.

    ``wanted[member, vector]`` says which vectors count; scores must lie between ``low`` and ``high``.
    """
    order, bound = list_order(members, vectors)
    lengths = np.linalg.norm(members, axis=1)
    near, found = np.full((len(members), k), np.iinfo(np.int64).max), np.full((len(members), k), -np.inf)
    for at in range(0, len(order), STEP):
        # Rounding may lower a bound by a little, so it is raised by more than that.
        reach = bound[at] * lengths + 1e-9 * abs(bound[at]) * lengths + 1e-6
        going = np.flatnonzero(reach >= np.maximum(low, found[:, -1]))
        if not len(going):
            break
        part = order[at : at + STEP]
        scores = members[going] @ vectors[part].T
        good = wanted[np.ix_(going, part)] & (scores >= np.maximum(low, found[:, -1])[going, None]) & (scores <= high[going, None])
        m, v = np.nonzero(good)
        who = np.concatenate([np.repeat(np.arange(len(going)), k), m])
        score, near_id = np.concatenate([found[going].ravel(), scores[m, v]]), np.concatenate([near[going].ravel(), ids[part][v]])
        best = np.lexsort((near_id, -score, who))
        best = best[np.arange(len(who)) - np.searchsorted(who[best], who[best]) < k]
        near[going], found[going] = near_id[best].reshape(-1, k), score[best].reshape(-1, k)
    return near, found


def _column(rows: pa.StructArray, name: str) -> np.ndarray:
    return rows.field(name).to_numpy(zero_copy_only=False)


def _search(clusters: DataFrame, pieces: DataFrame, count: int, k: int, share: tuple[int, int] | None = None) -> DataFrame:
    """``anchor_id, positive_id, positive_score, vec_id, score, rank``: the ``k`` best of all pieces for each member.

    Without ``share`` these are other rows of the member's label.  With it they are rows of other labels that score
    between these percentages of ``positive_score``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                asked, held = (batch.column(c)[row].values for c in ("members", "rows"))
                members, vectors = (x.field("vector").flatten().to_numpy().reshape(len(x), -1) for x in (asked, held))
                ids = _column(held, "vec_id")
                same = _column(asked, "label")[:, None] == _column(held, "label")
                if share:
                    wanted = ~same
                    low, high = (s * _column(asked, "positive_score") / 100 for s in share)
                else:
                    wanted = same & (_column(asked, "vec_id")[:, None] != ids)
                    low, high = np.full((2, len(members)), [[-np.inf], [np.inf]])
                near, found = walk(members, wanted, low, high, ids, vectors, k)
                m, place = np.nonzero(found > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [asked.field("vec_id").take(pa.array(m)), asked.field("positive_id").take(pa.array(m)), asked.field("positive_score").take(pa.array(m)),
                     pa.array(near[m, place]), pa.array(found[m, place].astype(np.int64))],
                    names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"],
                )

    everywhere = clusters.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    met = everywhere.join(pieces, ["size", "piece"]).select("members", "rows")
    found = met.mapInArrow(search, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k)


def _clusters(walkers: DataFrame, leaders: list[list[float]]) -> DataFrame:
    """``size, members``: walkers by the leader that is nearest in direction, in groups of bounded size."""
    spark = walkers.sparkSession
    table = F.broadcast(spark.createDataFrame([(i, v, len(v)) for i, v in enumerate(leaders)], "leader int, direction array<double>, size int"))
    dot = F.aggregate(F.zip_with("vector", "direction", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    nearest = F.coalesce(F.max_by("leader", F.struct(dot, "leader")), F.lit(-1)).alias("leader")
    led = walkers.join(table, "size", "left").groupBy("vec_id").agg(nearest)
    sizes = led.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS).alias("groups"))
    group = F.pmod(F.xxhash64("vec_id"), F.col("groups")).alias("group")
    placed = led.join(sizes, "leader").select("vec_id", "leader", group)
    member = F.struct("vec_id", "label", "vector", "positive_id", "positive_score")
    return walkers.join(placed, "vec_id").groupBy("size", "leader", "group").agg(F.collect_list(member).alias("members"))


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector, size`` of the usable rows, each component times ``scale`` and rounded down.

    Rows with a null id, label, vector or component, a non-finite component, or no component take no part.  Of rows
    with the same id, the one with the smallest label and vector does.
    """
    usable = "vec_id is not null and label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    one = rows.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
    return one.select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("size"))


def hard_negatives(
    rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``rows(vec_id, embedding, label)``.

    ``anchors`` is a condition that picks the anchors among the rows.  Scores are inner products of the vectors that
    :func:`whole_vectors` makes, exact below 2**53; higher ones come first, ties by smaller id.  An anchor's positives are
    its best ``positives`` other rows of its label.  For each, the best ``negatives`` rows of other labels are returned
    whose scores lie between the two percentages ``share`` of the positive's; a positive with a negative score has none.
    Vectors of another length than the anchor's are no candidates for it.  Other columns are ignored.  A task holds one
    group of anchors and one piece of the rows at a time.
    """
    whole = stored(whole_vectors(rows.select("vec_id", "embedding", "label"), scale), "whole-vectors")
    count = whole.count() // PIECE + 1
    piece = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("piece")
    pieces = stored(whole.groupBy("size", piece).agg(F.collect_list(F.struct("vec_id", "label", "vector")).alias("rows")), "list-pieces")

    asked = whole.where(anchors)
    clusters = min(LEADERS, asked.count() // MEMBERS + 1)
    leaders = [r.vector for r in asked.orderBy(F.xxhash64("vec_id")).limit(clusters).select("vector").collect()]
    none = F.lit(None).cast("long")
    first = _clusters(asked.withColumns({"positive_id": none, "positive_score": none}), leaders)
    found = stored(_search(first, pieces, count, positives), "positives")
    pairs = found.select(F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    second = _clusters(asked.join(pairs, "vec_id"), leaders)
    return _search(second, pieces, count, negatives, share).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
