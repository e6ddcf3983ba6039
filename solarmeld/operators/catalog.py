"""The measuring-point catalog: point ranges, ordered point lists, chunks,
type-code resolution.

Range expansion is a pure column expression over each catalog row, so it
needs no shuffle and no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_POINTS_PER_REQUEST = 50
UNSIGNED = r"\A[0-9]+\z"
# Positions within a range are 32-bit numbers; a longer range is passed on as it is.
LONGEST_RANGE = (1 << 31) - 1
# Ids of a range that one row is expanded into at a time.
BLOCK = 100_000
# A list of more ids than this does not fit into a row.
LONGEST_LIST = 50_000_000


def spec_range(spec: Column) -> Column:
    """The range that a spec stands for, as (prefix, lo, steps); NULL for a spec that is an id itself.

    A range has a hyphen.  Its first character is a prefix and the rest, split
    at hyphens, must be exactly two unsigned integers (the second may repeat the
    prefix): ``p18-p29`` and ``p18-29`` give p18..p29, and a reversed range has
    negative steps.  Anything else (``pa-b``, ``p5100-5-7``, numbers of more than
    38 digits) is no range.
    """
    prefix = F.substring(spec, 1, 1)
    parts = F.split(F.substr(spec, F.lit(2)), "-")
    lo_text, hi_raw = F.get(parts, F.lit(0)), F.get(parts, F.lit(1))
    hi_text = F.when(F.startswith(hi_raw, prefix), F.substr(hi_raw, F.lit(2))).otherwise(hi_raw)
    lo = lo_text.try_cast("decimal(38,0)")
    steps = hi_text.try_cast("decimal(38,0)") - lo
    numeric = (F.size(parts) == 2) & lo_text.rlike(UNSIGNED) & hi_text.rlike(UNSIGNED) & (steps <= LONGEST_RANGE)
    return F.when(numeric, F.struct(prefix.alias("prefix"), lo.alias("lo"), F.greatest(steps, F.lit(-1)).cast("long").alias("steps")))


def range_id(span: Column, n: Column) -> Column:
    return F.concat(span["prefix"], (span["lo"] + n).cast("decimal(38,0)").cast("string"))


def numbers(first: Column, last: Column) -> Column:
    """All numbers from first to last; none if last is smaller."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def expand_spec(spec: Column) -> Column:
    """Point ids of one spec as a list."""
    span = spec_range(spec)
    ids = F.transform(numbers(F.lit(0).cast("long"), span["steps"]), lambda n: range_id(span, n))
    return F.when(span["steps"] < LONGEST_LIST, ids).otherwise(F.array(spec))


def expand_point_ranges(catalog: DataFrame) -> DataFrame:
    """One row per yielded point id: device_class, spec_pos, point_pos, point_id.

    Positions count from 0: ``spec_pos`` within the class's specs,
    ``point_pos`` within what that spec yields.  Long ranges become rows block
    by block, so they need no long list.
    """
    specs = catalog.select("device_class", F.posexplode("point_specs").alias("spec_pos", "spec"))
    spans = specs.withColumn("span", spec_range(F.col("spec")))
    steps, zero = F.coalesce(F.col("span.steps"), F.lit(0)), F.lit(0).cast("long")
    blocks = spans.select("*", F.explode(F.transform(numbers(zero, F.floor(steps / BLOCK)), lambda n: n * BLOCK)).alias("first"))
    points = blocks.select("*", F.explode(numbers(F.col("first"), F.least(F.col("first") + BLOCK - 1, steps))).alias("n"))
    return points.select("device_class", "spec_pos", F.col("n").cast("int").alias("point_pos"),
                         F.coalesce(range_id(F.col("span"), F.col("n")), F.col("spec")).alias("point_id"))


def catalog_points(catalog: DataFrame) -> DataFrame:
    """The ordered point list of every class (spec order, then range order)."""
    specs = F.coalesce(F.col("point_specs"), F.array().cast("array<string>"))
    points = F.flatten(F.transform(specs, expand_spec))
    return catalog.select("device_class", points.alias("points")).select(
        "device_class", "points", F.size("points").alias("n_points"))


def chunk_points(points: DataFrame, max_points: int = MAX_POINTS_PER_REQUEST) -> DataFrame:
    """Split each class's point list into request chunks, order kept.

    Pure array arithmetic per class row: chunk i holds positions
    i*max+1 .. (i+1)*max.
    """
    if max_points < 1:
        raise ValueError("max_points must be positive")
    measurable = points.filter(F.col("n_points") > 0)
    n_chunks = F.ceil(F.col("n_points") / max_points).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), n_chunks - 1),
                         lambda i: F.slice("points", i * max_points + 1, max_points))
    exploded = measurable.select("device_class", F.posexplode(chunks).alias("point_chunk", "chunk_points"))
    return exploded.select(
        "device_class", "point_chunk", "chunk_points",
        F.size("chunk_points").alias("n_points"),
        F.array_join("chunk_points", ",").alias("points_csv"))


def resolve_type_code(catalog: DataFrame) -> DataFrame:
    """One class per API type code: the one with the smallest priority."""
    return catalog.filter(F.col("device_type").isNotNull()).groupBy("device_type").agg(
        F.min_by("device_class", F.struct("priority", "device_class")).alias("device_class"))
