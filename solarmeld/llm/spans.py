"""Places of pattern matches in whole texts, with Spark expressions only.

A span is a struct (kind, start, end, found); positions count code points and
the end is exclusive.  Matches are leftmost and do not overlap.  Patterns that
repeat a group must do so possessively (``(?:...)++``): the regex engine runs
those in a loop, while others recurse and fail on very long matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches whose spans are gathered before they join the others.
BLOCK = 200
SPANS = "array<struct<kind:string,start:int,end:int,found:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern as spans; none for null.

    Positions are added up from match to match.  Adding to a list copies it, so
    spans are gathered in blocks, which become one list at the end.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.zip_with(gaps, found, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit"))),
                     lambda step: step["hit"].isNotNull())

    def block(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["hit"].alias("found"))
        return block(end, F.concat(done["spans"], F.array(span)))

    def in_blocks(steps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(steps) + 1, F.lit(BLOCK))
        blocks = F.aggregate(starts, F.array(block(F.lit(0), no_spans())), lambda done, first: F.concat(done, F.array(
            F.aggregate(F.slice(steps, first, BLOCK), block(F.element_at(done, -1)["at"], no_spans()), add))))
        return F.flatten(F.transform(blocks, lambda b: b["spans"]))

    # As the element of a list the matches are worked out once, not for each block.
    return F.coalesce(F.get(F.transform(F.array(steps), in_blocks), F.lit(0)), no_spans())


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda s: ~F.exists(
        others, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def listed(spans: Column) -> Column:
    """``kind:start:end``, joined by commas in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def by_start(spans: Column, kinds: list[str]) -> Column:
    """Sorted by start, then by the place of the kind in the list."""
    rank = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def by_kind(spans: Column, kinds: list[str]) -> Column:
    """Sorted by the place of the kind in the list, then by start."""
    rank = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(
        F.array_position(rank, s["kind"]).alias("rank"), s["start"].alias("start"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(parts: list[Column]) -> Column:
    return reduce(lambda a, b: F.concat(a, b), parts)
