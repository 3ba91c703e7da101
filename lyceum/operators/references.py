"""Deletes that follow declared references between tables.

A row that goes may take other rows with it, which may take further rows.  Rows are followed a table at a time: each
step joins all references to the rows found last, so the number of jobs depends on how deep the references go and not
on how many rows there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyceum.session import checkpoint_root

RESTRICT, CASCADE, CLEAR, UNLIST = "restrict", "cascade", "clear", "unlist"


@dataclass(frozen=True)
class Reference:
    """``column`` of ``child`` holds ids of ``parent``.

    When a parent row goes, a child row either forbids it (``restrict``), goes too (``cascade``), loses the id
    (``clear``), or loses the entry of an array column (``unlist``).
    """

    child: str
    column: str
    parent: str
    on_delete: str = RESTRICT


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _long(column: str) -> Column:
    return F.col(column).cast("long")


def rows_that_go(
    t: Mapping[str, DataFrame], references: Sequence[Reference], ids: Mapping[str, str], requests: DataFrame, labels: Sequence[str] = ()
) -> DataFrame:
    """``requests(table_name, row_id, *labels)`` and all rows that go with them, each once per label.

    ``ids`` names the id column of each table.  Rows of tables without one are not listed; nothing can refer to them.
    References may form cycles.
    """
    key = [*labels, "table_name", "row_id"]
    steps = [_cut(requests.select(*key).distinct())]
    tables = set(ids)
    while taken := [r for r in references if r.on_delete == CASCADE and r.parent in tables and r.child in ids]:
        last = steps[-1]
        children = _union([
            t[r.child].select(_long(r.column).alias("row_id"), _long(ids[r.child]).alias("_child"))
            .join(last.where(F.col("table_name") == r.parent), "row_id")
            .select(*labels, F.lit(r.child).alias("table_name"), F.col("_child").alias("row_id"))
            for r in taken
        ])
        new = _cut(children.where("row_id is not null").distinct().join(_union(steps), key, "left_anti"))
        if new.isEmpty():
            break
        steps.append(new)
        tables = {r.child for r in taken}
    return _union(steps)


def _links(df: DataFrame, references: Sequence[Reference], *columns: Column) -> DataFrame:
    """``table_name, row_id, on_delete`` of every parent row that a row refers to, each once however often it does."""
    held = F.array(*(
        F.struct(F.lit(r.parent).alias("table_name"), _long(r.column).alias("row_id"), F.lit(r.on_delete).alias("on_delete")) for r in references
    ))
    return df.select(*columns, F.explode(F.array_distinct(held)).alias("_link")).where("_link.row_id is not null").select(
        *(c for c in df.select(*columns).columns), "_link.*")


def _goes_with(root: str, references: Sequence[Reference]) -> set[str]:
    """Tables whose rows can go with a row of ``root``, itself included."""
    found = {root}
    while more := {r.child for r in references if r.on_delete == CASCADE and r.parent in found} - found:
        found |= more
    return found


def preview_deletes(t: Mapping[str, DataFrame], references: Sequence[Reference], ids: Mapping[str, str], requests: DataFrame) -> DataFrame:
    """``table_name, row_id, blockers, deleted, cleared`` of each request, judged as if it were made alone.

    ``blockers`` counts the rows that stay and forbid the delete, ``deleted`` the rows that go, the requested one
    included, and ``cleared`` the rows that lose an id; the last two are 0 where anything blocks.  Entries taken out of
    arrays aren't counted.  Each table is read once for all of its references and counted per parent row before
    anything is joined, so a row that very many others refer to costs no more than any other.
    """
    root = ["root_table", "root_id"]
    asked = requests.select("table_name", _long("row_id").alias("row_id")).distinct()
    gone = rows_that_go(t, references, ids, asked.select("*", F.col("table_name").alias(root[0]), F.col("row_id").alias(root[1])), root)

    children = {r.child: [x for x in references if x.child == r.child and x.on_delete != UNLIST] for r in references}
    uses = [
        _links(t[child], refs).groupBy("table_name", "row_id").agg(
            F.count_if(F.col("on_delete") == RESTRICT).alias("blockers"),
            (F.lit(0) if child in ids else F.count_if(F.col("on_delete") == CASCADE)).cast("long").alias("deleted"),
            F.count_if(F.col("on_delete") == CLEAR).alias("cleared"),
        )
        for child, refs in children.items() if refs
    ]
    none = F.lit(0).cast("long")
    own = [
        t[table].where(F.col(key).isNotNull()).groupBy(F.lit(table).alias("table_name"), _long(key).alias("row_id"))
        .agg(F.count("*").alias("deleted")).select("*", none.alias("blockers"), none.alias("cleared"))
        for table, key in ids.items()
    ]
    counts = gone.join(_union(uses + own), ["table_name", "row_id"]).select(*root, "blockers", "deleted", "cleared")

    # Rows that go with the same request don't forbid it.
    inside = [r for r in references if r.on_delete == RESTRICT and r.child in ids and any({r.child, r.parent} <= _goes_with(x, references) for x in ids)]
    for child in {r.child for r in inside}:
        links = _links(t[child], [r for r in inside if r.child == child], F.lit(child).alias("child"), _long(ids[child]).alias("child_id"))
        both = links.join(gone, ["table_name", "row_id"]).join(
            gone.select(*root, F.col("table_name").alias("child"), F.col("row_id").alias("child_id")), [*root, "child", "child_id"])
        counts = counts.unionByName(both.select(*root, F.lit(-1).cast("long").alias("blockers"), none.alias("deleted"), none.alias("cleared")))

    sums = counts.groupBy(*root).agg(*(F.sum(c).alias(c) for c in ("blockers", "deleted", "cleared")))
    free = F.col("blockers") == 0
    return asked.join(sums.withColumnsRenamed({"root_table": "table_name", "root_id": "row_id"}), ["table_name", "row_id"], "left").select(
        "table_name", "row_id", F.coalesce("blockers", none).alias("blockers"),
        *(F.when(free, F.col(c)).otherwise(0).alias(c) for c in ("deleted", "cleared")),
    )


def _without_entries(df: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``df`` without the ids ``gone(_gone)`` in an array column; each different list is worked out once."""
    entries = df.select(column).distinct().select(column, F.posexplode(column).alias("_place", "_entry"))
    hit = gone.withColumn("_hit", F.lit(True))
    kept = F.array_sort(F.collect_list(F.when(F.col("_hit").isNull(), F.struct("_place", "_entry")))).getField("_entry")
    lists = entries.join(hit, F.col("_entry") == F.col("_gone"), "left").groupBy(column).agg(kept.alias("_left"))
    return df.join(lists, column, "left").withColumn(column, F.coalesce("_left", column)).select(*df.columns)


def delete_rows(
    t: Mapping[str, DataFrame], references: Sequence[Reference], ids: Mapping[str, str], requests: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Deletes all of ``requests(table_name, row_id)`` in one go.

    Returns ``child_table, table_name, row_id, n_rows``, the rows that stay and forbid it, counted per row that would
    go, and every table that changes.  The tables hold only if nothing forbids the delete.
    """
    gone = _cut(rows_that_go(t, references, ids, requests.select("table_name", _long("row_id").alias("row_id"))))

    def ids_of(table: str) -> DataFrame:
        return gone.where(F.col("table_name") == table).select(F.col("row_id").alias("_gone"))

    touched = {r.table_name for r in gone.select("table_name").distinct().collect()}
    left, changed = {}, set()
    for table in {*touched, *(r.child for r in references if r.parent in touched)}:
        df = t[table]
        if table in touched:
            df = df.join(ids_of(table), F.col(ids[table]) == F.col("_gone"), "left_anti")
        for r in references:
            if r.child != table or r.parent not in touched:
                continue
            held = F.col(r.column) == F.col("_gone") if r.on_delete != UNLIST else None
            if r.on_delete == CASCADE and table not in ids:
                df = df.join(ids_of(r.parent), held, "left_anti")
            elif r.on_delete == CLEAR:
                kept = F.when(F.col("_gone").isNull(), F.col(r.column)).alias(r.column)
                df = df.join(ids_of(r.parent), held, "left").select(*(kept if c == r.column else c for c in df.columns))
            elif r.on_delete == UNLIST:
                df = _without_entries(df, r.column, ids_of(r.parent))
        left[table] = df
        if table in touched or any(r.child == table and r.parent in touched and r.on_delete != RESTRICT for r in references):
            changed.add(table)
    forbids = [(c, [r for r in references if r.child == c and r.parent in touched and r.on_delete == RESTRICT]) for c in left]
    blockers = [
        _links(left[child], refs).join(gone, ["table_name", "row_id"]).groupBy(F.lit(child).alias("child_table"), "table_name", "row_id").agg(F.count("*").alias("n_rows"))
        for child, refs in forbids if refs
    ]
    none = gone.limit(0).select(F.lit("").alias("child_table"), "table_name", "row_id", F.lit(0).cast("long").alias("n_rows"))
    return _union([none, *blockers]), {name: left[name] for name in changed}
