"""From raw documents to packed token sequences for training.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept.  All but the last return
the columns they were given.  Nulls, empty texts, repeated rows and an empty table pass through as each stage states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.llm.frames import stored
from lyceum.llm.language import learn_filter, with_language
from lyceum.llm.line_dedup import dedup_lines
from lyceum.llm.mixing import mix_sources
from lyceum.llm.near_dedup import near_copies
from lyceum.llm.packing import pack_documents
from lyceum.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``row`` and the whole document as ``doc``, so that repeated ids and other columns' names do no harm."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "documents")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are in no language that the labelled documents teach, such as those without letters.

    If the documents teach no language, all texts with a letter stay.
    """
    taught = learn_filter(docs)
    if not taught.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = with_language(docs.select(F.struct("*").alias("doc"), "text"), taught)
    return found.where("score > 0").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that an earlier document has; documents that consist of such lines alone go."""
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("doc")
    left = dedup_lines(docs.select("doc_id", "text", rest)).where("lines = 0 or lines > lines_dropped")
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*((new[c] if c in new else F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    rows = _numbered(docs)
    firsts = near_copies(rows.select("row", "doc.text"), key="row").where("row = component_id").select("row")
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents until the sources have their shares.

    Documents are taken whole: one that the last block cuts counts if at least half of it is in.
    """
    rows = _numbered(docs)
    mix = mix_sources(rows.select(F.col("row").alias("doc_id"), "doc.source", "doc.text"))
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = mix.select(F.col("doc_id").alias("row"), copies.alias("copies")).where("copies > 0")
    return rows.join(taken, "row").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024, as pieces of documents with their ids."""
    return pack_documents(docs)


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
