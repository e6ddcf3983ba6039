"""Exact copies of texts, found by merging sorted runs of digests in a tree.

Rows are dealt into runs by a hash of their id, and each run is sorted by
digest.  In each round every ``FAN_IN`` runs exchange slices: each of them gets
one part of the digests from all, and merges these sorted slices into a run.
An entry keeps the preferred id and the number of rows behind it.  The runs
that are merged differ in one digit of their number, another one each round, so
after the last round each digest is in one run only.

There are as many runs as it takes to keep each of them small, and rounds grow
with their logarithm.  A run has one entry for each text, and a text that fills
a third of the corpus is spread over all runs, so it never meets in one task.

Entries are equal only if the SHA-256 and the length in bytes of the whole
text agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solarmeld.llm.store import packed, shuffled, written

FAN_IN = 16
# Rows in a run at the start, on average.
RUN_ROWS = 50_000
KEY = ["digest", "size"]


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text in 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def merged(runs: Iterable[list[tuple]], best: Callable) -> Iterator[tuple]:
    """One sorted run of (digest, size, id, rows) from several, with one entry for each digest and size."""
    key = itemgetter(0, 1)
    for text, entries in groupby(merge(*runs, key=key), key):
        ids, counts = zip(*(entry[2:] for entry in entries))
        yield *text, best((i for i in ids if i is not None), default=None), sum(counts)


def next_run(run: int, digest: bytes, place: int) -> int:
    """The run with the digest's hexadecimal digit at ``place`` as its own digit there."""
    digit = digest[place // 2] >> (0 if place % 2 else 4) & 15
    return run + (digit - run // FAN_IN ** place % FAN_IN) * FAN_IN ** place


def _merge_round(place: int, best: Callable):
    """Merges the slices that a run got, and cuts the result for the exchange by the digit at ``place``."""

    def merge_slices(slices: pa.Table) -> pa.Table:
        run = slices.column("run")[0].as_py()
        runs = [list(zip(*(column.to_pylist() for column in entries.values.flatten()))) for entries in slices.column("entries")]
        names = [field.name for field in slices.schema.field("entries").type.value_type]
        # A run's digests agree in all digits before this one, so those that go to one run are neighbours.
        cut = [(to, [dict(zip(names, entry)) for entry in entries])
               for to, entries in groupby(merged(runs, best), lambda entry: next_run(run, entry[0], place))]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*cut), slices.schema.types)], slices.schema.names)
    return merge_slices


def copy_groups(rows: DataFrame, keep: str = "smallest") -> DataFrame:
    """For rows of (id, digest, size): the group that each belongs to.

    Adds ``keep_id`` (the smallest or largest id with that digest),
    ``group_size`` (rows with it) and ``n_rows`` (how often this very row
    occurs); rows repeated with the same id and digest become one.  A null id
    is never preferred to another one.
    """
    least, best = {"smallest": (F.min, min), "largest": (F.max, max)}[keep]
    rows = written(rows.groupBy("id", *KEY).agg(F.count("*").alias("n_rows")), "digest-rows")
    rounds, n = 1, rows.count()
    while RUN_ROWS * FAN_IN ** rounds < n:
        rounds += 1
    rows = rows.withColumn("run", F.pmod(F.xxhash64("id", "digest"), F.lit(FAN_IN ** rounds)))
    entries = rows.groupBy("run", *KEY).agg(least("id").alias("keep_id"), F.sum("n_rows").alias("group_size"))
    runs = entries.groupBy("run").agg(F.sort_array(F.collect_list(F.struct(*KEY, "keep_id", "group_size"))).alias("entries"))
    for place in range(rounds):
        runs = runs.groupBy("run").applyInArrow(_merge_round(place, best), runs.schema)
    # The slices of the last exchange are merged where they arrive.
    runs = runs.groupBy("run").applyInArrow(_merge_round(rounds, best), runs.schema)
    decided = runs.select(F.explode("entries").alias("entry")).select("entry.*")
    decided = entries.select("run", *KEY).join(decided, KEY)
    return rows.join(decided, ["run", *KEY]).select("id", *KEY, "keep_id", "group_size", "n_rows")


def text_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """Copy groups of whole texts: (id, digest, size, keep_id, group_size, n_rows)."""
    return copy_groups(docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).alias("size")), keep)


def is_kept() -> Column:
    return F.col("id").eqNullSafe(F.col("keep_id"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """The documents, one for each different text, with all their columns.

    Of rows that share both id and text, whichever columns else they have,
    one stays.
    """
    kept = text_copies(docs, id_col, text_col, keep).filter(is_kept()).select(
        F.col("id").alias("kept_id"), "digest", (F.col("n_rows") > 1).alias("repeated"))
    rows = packed(docs, id=F.col(id_col), digest=text_digest(F.col(text_col)))
    found = rows.join(shuffled(kept), "digest").filter(F.col("id").eqNullSafe(F.col("kept_id")))
    again = found.filter("repeated").dropDuplicates(["digest"])
    return found.filter("not repeated").unionByName(again).select("row.*")
