"""Groups of documents whose sets of word shingles largely agree, found by adaptive multi-match prefixes.

All sets are put in one common order.  Two sets that agree well share shingles near their beginnings: if each prefix is
``k`` longer than it must be to share one shingle, the two share ``k`` more.  Shingles of many documents make a prefix
costly, as each would bring many candidates.  They are skipped, and the prefix is made longer by one for each of them,
so that similar documents still share ``MATCHES`` rarer ones.  Documents whose prefix would grow too long, such as
large groups of near copies, are each compared with the most typical one of their kind, and with one another only where
what they added to it or left out allows for it.

Only groups are asked for, not all pairs: each document is first compared with its most likely partner, and of the
other candidates only those between different groups are.  No link between groups is left out by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyceum.llm.components import components
from lyceum.llm.frames import stored
from lyceum.sources.tables import read_table

# Rare shingles that the prefixes of two similar documents share at least.
MATCHES = 6
# Shingles by which a prefix may grow to make up for frequent ones.
SPARE = 16
# A shingle in more sets than this is frequent.
FREQUENT = 32
# Tables of ids up to this many rows are sent to every task instead of dealing out texts or whole sets by id.
SENT_ROWS = 1 << 22


def shingle_set(text: bytes | None, words: int = 4) -> np.ndarray:
    """Ascending 64-bit hashes of the different shingles of one UTF-8 text; shorter texts are one shingle."""
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, np.int64)
    size = min(words, len(found))
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(found) - size + 1].tolist()
    return np.unique(np.array([xxhash.xxh64_intdigest(line[a:b]) for a, b in zip(starts, ends[size - 1 :].tolist())], np.uint64).view(np.int64))


def with_sets(docs: DataFrame, words: int, percent: int, prefix: bool) -> DataFrame:
    """Every row of ``docs(text, ...)`` with ``n_shingles``, ``set_id`` (equal for equal sets, null for empty ones) and ``codes``.

    ``codes`` are the shingles' hashes in ascending order: the ones that a prefix may need, or all of them.
    """
    others = [c for c in docs.columns if c != "text"]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), words) for t in batch.column("text").cast(pa.binary())]
            ids = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in found]
            size = np.array([len(s) for s in found], np.int64)
            kept = np.minimum(size, size * (100 - percent) // 100 + MATCHES + SPARE) if prefix else size
            ends = np.concatenate(([0], np.cumsum(kept)))
            codes = np.concatenate([np.empty(0, np.int64), *(s[:k] for s, k in zip(found, kept))])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(size), pa.array(ids, pa.int64()), pa.LargeListArray.from_arrays(ends, codes).cast(pa.list_(pa.int64()))],
                names=[*others, "n_shingles", "set_id", "codes"],
            )

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.mapInArrow(sets, f"{schema}{', ' if others else ''}n_shingles long, set_id long, codes array<long>")


def _sent(ids: DataFrame) -> DataFrame:
    """Stored rows of ids, to be broadcast if they are few enough for every task to hold."""
    return F.broadcast(ids) if ids.count() <= SENT_ROWS else ids


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether sets of these sizes can agree to ``percent`` at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _agree(both: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``both`` codes in common agree to ``percent``."""
    return 100 * both >= percent * (a + b - both)


def shared_prefix_codes(sets: DataFrame) -> DataFrame:
    """``code, place, set_id, n_shingles, sets`` of all prefix codes that occur in several different sets.

    The codes are by far the largest table here, so they are dealt out only once.
    """
    codes = sets.select("set_id", "n_shingles", F.posexplode("codes").alias("place", "code"))
    found = F.count("*").over(Window.partitionBy("code"))
    repeated = codes.withColumn("sets", found).where("sets > 1").drop("sets").distinct()
    return stored(repeated.withColumn("sets", found).where("sets > 1"), "shared-codes")


def prefix_lengths(shared: DataFrame, percent: int) -> DataFrame:
    """``set_id, length, frequent, matches, crowded`` of the sets with ``frequent`` codes near their beginning.

    ``matches`` rare codes at least are shared with any similar set, unless both are ``crowded``.
    """
    must = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    base = must + MATCHES
    nth = F.row_number().over(Window.partitionBy("set_id").orderBy("place")) - 1
    met = (
        shared.where(F.col("sets") > FREQUENT).withColumn("nth", nth).where(F.col("place") < base + F.col("nth"))
        .groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.count("*").alias("frequent"))
    )
    length = F.least(base + F.least("frequent", F.lit(SPARE)), "n_shingles")
    rare = length - must - F.col("frequent")
    return met.select("set_id", length.alias("length"), "frequent", rare.alias("rare")).select(
        "set_id", "length", "frequent", F.when(F.col("rare") > 0, F.col("rare")).otherwise(MATCHES).alias("matches"), (F.col("rare") <= 0).alias("crowded")
    )


def prefix_candidates(shared: DataFrame, lengths: DataFrame, percent: int) -> DataFrame:
    """``a, b, shared``: pairs of sets that share as many rare prefix codes as similar ones must.

    Up to the last of these codes, two sets can have only frequent ones in common besides.  Pairs that would not be
    similar even if they agreed in all codes after it are left out.
    """
    must = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    rare = stored(
        shared.where(F.col("sets") <= FREQUENT).join(lengths, "set_id", "left")
        .where(F.col("place") < F.coalesce("length", must + MATCHES))
        .select(
            "code", "set_id", "n_shingles", (F.col("n_shingles") - F.col("place") - 1).alias("after"), F.coalesce("frequent", F.lit(0)).alias("frequent"),
            F.coalesce("matches", F.least(F.lit(MATCHES), F.col("n_shingles") - must)).alias("matches"),
        ),
        "prefix-codes",
    )
    a, b = rare.alias("a"), rare.alias("b")
    met = a.join(b, (F.col("a.code") == F.col("b.code")) & (F.col("a.set_id") < F.col("b.set_id")) & _alike(F.col("a.n_shingles"), F.col("b.n_shingles"), percent))
    unseen = F.least("a.after", "b.after") + F.least("a.frequent", "b.frequent")
    return (
        met.groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
        .agg(
            F.count("*").alias("shared"), F.first(F.least("a.matches", "b.matches")).alias("matches"), F.min(unseen).alias("unseen"),
            F.first("a.n_shingles").alias("size_a"), F.first("b.n_shingles").alias("size_b"),
        )
        .where((F.col("shared") >= F.col("matches")) & _agree(F.col("shared") + F.col("unseen"), F.col("size_a"), F.col("size_b"), percent))
        .select("a", "b", "shared")
    )


def centres(crowded: DataFrame, percent: int) -> DataFrame:
    """``centre, set_id``: crowded sets around the most typical set that has one of their rarest codes.

    Two similar sets share one of their rarest codes, so they have a centre in common.
    """
    codes = crowded.select("set_id", "n_shingles", F.explode("codes").alias("code"))
    counts = codes.groupBy("code").agg(F.count("*").alias("sets"))
    one = Window.partitionBy("set_id")
    ranked = codes.join(counts, "code").withColumns({
        "nth": F.dense_rank().over(one.orderBy("sets", "code")), "typical": F.avg("sets").over(one),
    })
    must = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    rarest = stored(ranked.where((F.col("nth") <= must + 1) & (F.col("sets") > 1)).select("code", "set_id", "typical"), "rarest-codes")
    best = rarest.groupBy("code").agg(F.max_by("set_id", F.struct("typical", "set_id")).alias("centre"))
    return rarest.join(best, "code").select("centre", "set_id").distinct()


def compared_with_centre(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Adds to ``centre, set_id``: both sizes, the codes ``added`` to the centre's, the number ``missing``, and ``linked``."""
    chosen = stored(members.select(F.col("centre").alias("set_id")).distinct(), "centre-ids")
    middle = sets.join(_sent(chosen), "set_id", "left_semi").select(F.col("set_id").alias("centre"), F.col("codes").alias("middle"))
    added = F.array_except("codes", "middle")
    met = sets.select("set_id", "codes").join(_sent(members), "set_id").join(middle, "centre").select(
        "centre", "set_id", F.size("codes").alias("n_shingles"), F.size("middle").alias("centre_size"), added.alias("added"))
    both = F.col("n_shingles") - F.size("added")
    return met.withColumns({
        "missing": F.col("centre_size") - both, "linked": _agree(both, F.col("n_shingles"), F.col("centre_size"), percent),
    })


def maybe_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that may agree to ``percent`` as far as the last 16 bits of their codes tell.

    Codes of one set that end alike count once here, so as many as either set loses by that may be in common besides.
    """
    ends = sets.select("set_id", F.size("codes").alias("size"), F.array_distinct(F.transform("codes", lambda c: F.shiftright(F.shiftleft(c, 48), 48).cast("short"))).alias("ends"))
    met = pairs.select("a", "b").join(ends.alias("x"), F.col("a") == F.col("x.set_id")).join(ends.alias("y"), F.col("b") == F.col("y.set_id"))
    lost = F.least(*(F.col(f"{x}.size") - F.size(f"{x}.ends") for x in "xy"))
    both = F.size(F.array_intersect("x.ends", "y.ends")) + lost
    return met.where(_agree(both, F.col("x.size"), F.col("y.size"), percent)).select("a", "b")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets agree to ``percent``.

    Most pairs drop out by a quarter of the bytes of their sets.  Only the others' sets are dealt out whole.
    """
    near = stored(maybe_similar(pairs, sets, percent), "near-pairs")
    codes = sets.select("set_id", "codes")
    x = codes.join(_sent(near), F.col("a") == F.col("set_id")).select("a", "b", F.col("codes").alias("codes_a"))
    y = codes.join(_sent(near.select(F.col("b").alias("set_id"))), "set_id", "left_semi").select(F.col("set_id").alias("b"), F.col("codes").alias("codes_b"))
    both = F.size(F.array_intersect("codes_a", "codes_b"))
    return x.join(y, "b").where(_agree(both, F.size("codes_a"), F.size("codes_b"), percent)).select("a", "b")


def around_centres(around: DataFrame, group: DataFrame, percent: int) -> DataFrame:
    """``a, b``: all sets of one centre but different groups that may be similar.

    What two sets have in common is common to the centre too, and then misses neither's missing codes, or was added to
    both.  So unless they share added codes, the numbers of missing codes tell whether they can be similar, and most
    copies with many edits drop out without a look at other copies.
    """
    placed = around.join(group, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    placed = stored(placed, "around-centres")
    fits = _agree(F.col("centre_size") - F.greatest("missing_a", "missing_b") + F.col("both_added"), F.col("n_shingles_a"), F.col("n_shingles_b"), percent)

    def side(rows: DataFrame, end: str, keys: list[str]) -> DataFrame:
        return rows.select(*keys, *(F.col(c).alias(f"{c}_{end}") for c in rows.columns if c not in keys))

    kind, centre = ["n_shingles", "missing", "linked"], ["centre", "centre_size"]
    kinds = placed.select(*centre, *kind).distinct()
    fitting = side(kinds, "a", centre).join(side(kinds, "b", centre), centre).withColumn("both_added", F.lit(0)).where(~F.col("linked_a") & fits)
    rows = placed.select("centre", "set_id", "root", *kind)
    a, b = side(rows, "a", ["centre"]), side(rows, "b", ["centre"])
    plain = fitting.join(a, ["centre", *(f"{c}_a" for c in kind)]).join(b, ["centre", *(f"{c}_b" for c in kind)]).where("root_a <> root_b")

    # Most sets with one added code are in one group.  Only the others meet all sets that have the code.
    codes = placed.select(*centre, "set_id", "root", *kind, F.explode("added").alias("code"))
    main = codes.groupBy("centre", "code", "root").count().groupBy("centre", "code").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
    mixed = stored(codes.join(main.where("roots > 1"), ["centre", "code"]).drop("roots"), "added-codes")
    keys = [*centre, "code", "main"]
    shared = side(mixed.where("root <> main"), "a", keys).join(side(mixed, "b", keys), keys).where(
        "root_a <> root_b and (root_b = main or set_id_a < set_id_b)")
    ends = ["set_id", "n_shingles", "missing"]
    sums = shared.select(*centre, *(F.when(F.col("set_id_a") < F.col("set_id_b"), F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(f"{c}_{x}") for c in ends for x, y in ("ab", "ba")))
    sums = sums.groupBy(*sums.columns).agg(F.count("*").alias("both_added")).where(fits)
    return plain.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).union(
        sums.select("set_id_a", "set_id_b")).distinct()


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs(doc_id, text, ...)``.

    Lower-cases A-Z and takes the different shingles of ``words`` words, or the whole text if it has fewer.  Documents
    are linked if ``percent`` of all their shingles are common to both; ``component_id`` is the smallest id reachable.
    Null texts and those without words are linked with nothing.  Equal sets count once in the search, however many
    documents have them.  A document without an id never names a group unless the group has no id.  Other columns are
    ignored.  A task holds the shingles of two texts at a time.
    """
    rows = docs.select("doc_id", "text")
    known = stored(with_sets(rows, words, percent, prefix=True), "shingle-sets")
    shared = shared_prefix_codes(known.where("set_id is not null"))
    lengths = stored(prefix_lengths(shared, percent), "prefix-lengths")
    found = stored(prefix_candidates(shared, lengths, percent), "candidates")

    crowded = stored(lengths.where("crowded").select("set_id"), "crowded-ids")
    wanted = found.select(F.explode(F.array("a", "b")).alias("set_id")).union(crowded).distinct()
    # One document of each set is read again; ids that repeat or are missing are told apart by the set they give.
    holders = known.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("holder")).withColumnRenamed("set_id", "wanted")
    texts = rows.join(_sent(stored(holders, "holders")), F.col("doc_id").eqNullSafe(F.col("holder"))).select("wanted", "text")
    sets = stored(with_sets(texts, words, percent, prefix=False).where("set_id = wanted").drop("wanted"), "whole-sets")

    members = stored(centres(sets.join(_sent(crowded), "set_id", "left_semi"), percent), "members")
    around = stored(compared_with_centre(members, sets, percent), "set-centres")
    partners = found.groupBy("b").agg(F.max_by("a", "shared").alias("a")).select("a", "b")
    stars = around.where("linked and centre <> set_id").select(F.col("centre").alias("a"), F.col("set_id").alias("b"))
    first = stored(similar(partners, sets, percent).union(stars), "first-links")

    group = stored(components(first).distinct(), "first-groups").withColumnRenamed("node", "set_id")
    root_a, root_b = (group.select(F.col("set_id").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
    apart = found.join(root_a, "a", "left").join(root_b, "b", "left").where(
        F.coalesce("root_a", "a") != F.coalesce("root_b", "b")
    ).select("a", "b")
    rest = similar(apart.union(around_centres(around, group, percent)).distinct(), sets, percent)
    roots = components(first.union(rest)).distinct().withColumnRenamed("node", "set_id")

    named = known.groupBy("set_id").agg(F.min("doc_id").alias("first")).join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.where("set_id is not null").join(names, "root").select("set_id", "component_id")
    return known.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
