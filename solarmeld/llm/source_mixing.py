"""Mixing sources to target weights by systematic sampling.

Each source gets a target size; its documents get the same expected number of
copies, target over size.  Documents are lined up by size within their source,
the expected copies are summed along the line from one random offset, and a
document is taken once for each whole number that its stretch crosses.  So the
words taken come near the target, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarmeld.llm.store import packed, shuffled, written

WORD_BREAK = r"[\x20\x09-\x0D]+"
# A source's line is cut into cells: steps of size (about 9 % each) times
# hashes of the id.  Ranks are counted within cells, so a source with a third
# of all rows is still ranked by many tasks.
STEPS_PER_DOUBLING = 8
SALTS = 64


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    words = F.split(F.coalesce(text, F.lit("")), WORD_BREAK)
    return F.size(F.array_remove(words, "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target per source, for rows of (source, source_size).

    Sources in code-point order, null last, take the weights in turn and split
    ``share`` times the total size.  No target goes over ``most`` times its
    source's size: what is cut off is split again by weight among the others.
    """
    cap, weight = most * F.col("source_size"), F.col("weight")
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(cap / weight, F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(turn, (F.row_number().over(in_order) - 1) % len(weights)))
    # Once the sources with the least room are full, the rest share one level
    # per unit of weight; it is the highest that any number of full ones gives.
    left = share * F.sum("source_size").over(everything) - F.sum(cap).over(by_room) + cap
    open_weight = F.sum(weight).over(everything) - F.sum(weight).over(by_room) + weight
    level = F.max("level").over(everything)
    return (ranked.withColumn("level", left / open_weight)
            .withColumn("target", F.least(cap, level * weight))
            .select("source", "source_size", "target"))


def mix_sources(rows: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """Copies to take of each row of (id, source, size).

    Returns id, source, size, source_size, target and copies.  A source
    without words has target 0 and gives nothing.
    """
    step = F.floor(F.log2(F.col("size") + 1) * STEPS_PER_DOUBLING)
    rows = written(rows.select("id", "source", "size", step.alias("step"),
                               F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")), "mixing")
    cells = rows.groupBy("source", "step", "salt").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    line = Window.partitionBy("source").orderBy("step", "salt").rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.withColumn("before", F.coalesce(F.sum("n").over(line), F.lit(0)))
             .join(targets, F.col("source").eqNullSafe(F.col("_source")))
             .select(F.col("source").alias("_source"), F.col("step").alias("_step"), F.col("salt").alias("_salt"),
                     "before", "source_size", "target"))
    rank = F.row_number().over(Window.partitionBy("source", "step", "salt").orderBy("size", "id"))
    placed = rows.withColumn("rank", rank).join(
        cells, F.col("source").eqNullSafe(F.col("_source"))
        & (F.col("step") == F.col("_step")) & (F.col("salt") == F.col("_salt")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    end = F.col("before") + F.col("rank")
    copies = F.floor(end * expected + offset) - F.floor((end - 1) * expected + offset)
    return placed.select("id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", **options) -> DataFrame:
    """``mix_sources`` over documents, sized in words."""
    return mix_sources(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size")), **options)


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             **options) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, numbered from 1 in ``copy``.

    A column of that name in the documents is replaced.  Rows that share id,
    source and size are taken equally often.
    """
    taken = mix_documents(docs, id_col, text_col, source_col, **options).groupBy("id", "source", "size").agg(
        F.max("copies").alias("copies")).filter("copies > 0").withColumnsRenamed(
        {"id": "taken_id", "source": "taken_source", "size": "taken_size"})
    rows = packed(docs.drop("copy"), id=F.col(id_col), source=F.col(source_col), size=word_count(F.col(text_col)))
    same = (F.col("id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("taken_source"))
            & (F.col("size") == F.col("taken_size")))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return rows.join(shuffled(taken), same).select("row.*", copy)
