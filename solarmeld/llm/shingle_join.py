"""Documents whose sets of word n-grams are similar, joined exactly at scale.

Documents with the same set first become one.  Similar sets share
some of their keys with near certainty, so every possible link lies among the
holders of one key.  These form a hub, named by the smallest id among them.

A hub is cut by set size into bands, so wide that similar sets lie in the same
band or the next, and two neighbouring bands meet in a tile.  A band too large
for one task is cut into blocks.  Those do not all meet: each first meets some
representatives of its own and the neighbouring bands.  That connects most of
a large group of near copies, and afterwards only documents that are not
connected yet meet the other blocks.

In a tile each set has a bitmap: one bit for each hash value, flipped by every
n-gram that falls on it.  Two sets differ in at least as many n-grams as their
bitmaps differ in bits, which bounds their overlap from above.  Pairs that
could reach the threshold are decided by intersecting the sorted arrays.
Pairs already connected need no test, and a tile returns at most one link for
each of its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarmeld.llm.components import components
from solarmeld.llm.store import packed, shuffled, written
from solarmeld.llm.wordhash import mix, shingles, text_words

# Chance that two sets just at the threshold share no key.
MISSED = 1e-9
BITMAP_BITS = 2048
# N-grams that one block of a band may hold; each document counts BASE_WEIGHT more.
BLOCK_WEIGHT = 1_000_000
BASE_WEIGHT = 1_000
# Documents of a band that every block of a large band next to it, or its own, meets first.
REPRESENTATIVES = 8


def key_plan(similarity: float) -> tuple[int, int]:
    """Keys per document and smallest hashes in each, so that ``MISSED`` holds."""
    width = 5 if similarity >= 0.88 else 4
    return math.ceil(math.log(MISSED) / math.log(1 - similarity ** width)), width


def shared_keys(grams: np.ndarray, keys: int, width: int) -> np.ndarray:
    """Keys built from the smallest n-grams under many hash functions."""
    factors = mix(np.arange(1, keys * width + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 4096):
        least = np.minimum(least, (grams[None, start:start + 4096] * factors[:, None]).min(axis=1))
    out = np.arange(keys, dtype=np.uint64)
    for part in least.reshape(keys, width).T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + part)
    return out


def describe_sets(docs: DataFrame, id_col: str, text_col: str, n: int, similarity: float) -> DataFrame:
    """(id, size, digest, keys) of each document's set of n-grams."""
    keys, width = key_plan(similarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, words in zip(batch.column(0).to_pylist(), text_words(batch.column(1))):
                grams = np.unique(shingles(words, n))
                digest = np.array([grams.sum(), mix(grams).sum()], np.uint64).tobytes()
                rows.append((doc, len(grams), digest,
                             shared_keys(grams, keys, width).view(np.int64) if len(grams) else []))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["id", "size", "digest", "keys"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        describe, "id long, size long, digest binary, keys array<long>")


def size_band(size: Column, similarity: float) -> Column:
    """Number of a set's band; a little wider than the similarity asks for, so that rounding loses no pair."""
    return F.floor(F.log(size) / (-math.log(similarity) * 1.0001)).cast("int")


def block_count() -> Column:
    return F.least(F.ceil(F.sum(F.col("size") + BASE_WEIGHT) / BLOCK_WEIGHT), F.count("*")).cast("int")


def size_bands(members: DataFrame) -> DataFrame:
    """Per hub and band: its documents and blocks, and the blocks of the bands ``below`` and ``above``."""
    bands = members.groupBy("hub", "band").agg(F.count("*").alias("docs"), block_count().alias("blocks"))
    line = Window.partitionBy("hub").orderBy("band")
    beside = lambda step: F.coalesce(F.max("blocks").over(line.rangeBetween(step, step)), F.lit(0))
    return bands.select("*", beside(-1).alias("below"), beside(1).alias("above"))


def first_tiles(members: DataFrame, bands: DataFrame) -> DataFrame:
    """(id, tile): neighbouring bands of one block each meet, as does every block of a larger band by itself."""
    tile = lambda low, high, block=F.lit(0): F.xxhash64("hub", low, high, block)
    band, single = F.col("band"), F.col("blocks") == 1
    pairs = F.array_compact(F.array(F.when(single & (F.col("below") == 1), tile(band - 1, band)),
                                    F.when(single & (F.col("above") == 1), tile(band, band + 1))))
    alone = F.array(tile(band, band, F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    return members.join(bands, ["hub", "band"]).filter("docs > 1 OR below = 1 OR above = 1").select(
        "id", F.explode(F.when(F.size(pairs) > 0, pairs).otherwise(alone)).alias("tile"))


def representative_tiles(near: DataFrame, bands: DataFrame) -> DataFrame:
    """(id, tile): some documents of each band, for every block of the large bands at most one band away."""
    chosen = near.groupBy("hub", "band", F.pmod(F.xxhash64("id"), F.lit(REPRESENTATIVES))).agg(F.min("id").alias("id"))
    sent = chosen.select("id", "hub", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    blocks = bands.filter("blocks > 1").select("hub", "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return sent.join(blocks, ["hub", "band"]).select("id", F.xxhash64("hub", "band", "band", "block").alias("tile"))


def remaining_tiles(near: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, tile) for pairs in and next to large bands that are not connected so far.

    Each band falls into its largest connected part and the rest.  Parts meet
    unless both are connected with each other, or their bands have met whole.
    """
    placed = near.join(roots.select(F.col("node").alias("id"), "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    largest = placed.groupBy("hub", "band", "root").agg(F.count("*").alias("n")).groupBy("hub", "band").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"))
    placed = written(placed.join(largest, ["hub", "band"]).withColumn("settled", (F.col("root") == F.col("main")).cast("int")), "ngram-parts")
    parts = placed.groupBy("hub", "band", "settled").agg(
        F.min("main").alias("main"), F.min("blocks").alias("blocks"), block_count().alias("count"))
    others = parts.select("hub", *[F.col(c).alias(f"other_{c}") for c in ("band", "settled", "main", "blocks", "count")])
    facing = (parts.withColumn("other_band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
              .join(others, ["hub", "other_band"])
              .filter("greatest(blocks, other_blocks) > 1 AND NOT (settled = 1 AND other_settled = 1 AND main = other_main)")
              .select("hub", "band", "settled", "count", "other_band", "other_settled",
                      F.explode(F.sequence(F.lit(0), F.col("other_count") - 1)).alias("other_block")))
    name = lambda band, settled, block: F.struct(F.col(band).alias("band"), F.col(settled).alias("settled"), block.alias("block"))
    own = name("band", "settled", F.pmod(F.xxhash64("id"), "count").cast("int"))
    other = name("other_band", "other_settled", F.col("other_block"))
    return placed.select("id", "hub", "band", "settled").join(facing, ["hub", "band", "settled"]).select(
        "id", F.xxhash64("hub", F.least(own, other), F.greatest(own, other)).alias("tile"))


def bitmap(grams: np.ndarray) -> np.ndarray:
    parity = np.bincount((grams >> np.uint64(20)) & np.uint64(BITMAP_BITS - 1), minlength=BITMAP_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def link_sets(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Each id that a chain of similar sets leads from, with the smallest id it leads to.

    Two sets are similar when 100 times their intersection is at least
    ``percent`` times their union.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    maps = np.stack([bitmap(s) for s in sets])
    group = np.arange(len(sets))
    for i, grams in enumerate(sets):
        # The union is at least the larger set, and the overlap at most the smaller.
        end = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        others = i + 1 + np.flatnonzero(group[i + 1:end] != group[i])
        if not len(others):
            continue
        differ = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)
        total = sizes[others] + sizes[i]
        overlap = (total - differ) // 2
        for j in others[100 * overlap >= percent * (total - overlap)]:
            if group[j] == group[i]:
                continue
            both = grams[np.minimum(np.searchsorted(grams, sets[j]), len(grams) - 1)] == sets[j]
            overlap = int(both.sum())
            if 100 * overlap >= percent * (len(grams) + len(sets[j]) - overlap):
                group[group == group[j]] = group[i]
    named, least = np.array(ids), np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, named)
    return [(int(a), int(b)) for a, b in zip(named, least[group]) if a != b]


def _link_tiles(n: int, percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sets = None, [], []

        def finish() -> Iterator[pa.RecordBatch]:
            links = link_sets(ids, sets, percent) if len(ids) > 1 else []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

        for batch in batches:
            for at, doc, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_words(batch.column(2))):
                if at != tile:
                    yield from finish()
                    tile, ids, sets = at, [], []
                ids.append(doc)
                sets.append(np.unique(shingles(words, n)))
        yield from finish()
    return link


def in_tiles(texts: DataFrame, tiles: DataFrame) -> DataFrame:
    """The texts that are in any tile: id, text, tiles."""
    return texts.join(shuffled(tiles.groupBy("id").agg(F.collect_set("tile").alias("tiles"))), "id")


def tile_links(met: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) between documents that share a tile."""
    return (met.select(F.explode("tiles").alias("tile"), "id", "text").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_link_tiles(n, percent), "a long, b long"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: id, size of its set, and ``component_id``.

    That is the smallest id that a chain of similar documents leads to.  A
    document without words is linked with nothing.  Rows that share an id
    count as linked.
    """
    similarity = percent / 100
    sets = written(describe_sets(docs, id_col, text_col, n, similarity), "ngram-sets")
    first = written(sets.filter("size > 0").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.min_by("size", "id").alias("size"), F.min_by("keys", "id").alias("keys")), "ngram-distinct")
    keys = first.select(F.col("first_id").alias("id"), "size", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    members = written(keys.join(hubs, "key").select("id", "size", "hub", size_band(F.col("size"), similarity).alias("band"))
                      .distinct(), "ngram-hubs")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bands = written(size_bands(members), "ngram-bands")
    near = written(members.join(bands.filter("greatest(blocks, below, above) > 1").select("hub", "band", "blocks"), ["hub", "band"]),
                   "ngram-large")
    # Every document near a large band is in some first tile, so later ones need no other texts.
    met = written(in_tiles(texts, first_tiles(members, bands).unionByName(representative_tiles(near, bands))), "ngram-texts")
    roots = components(tile_links(met, n, percent))
    if not near.isEmpty():
        more = tile_links(in_tiles(met.select("id", "text"), remaining_tiles(near, roots)), n, percent)
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    roots = roots.select(F.col("node").alias("first_id"), "root")
    found = first.select("digest", "first_id").join(roots, "first_id", "left").select(
        "digest", F.coalesce("root", "first_id").alias("component_id"))
    return sets.join(found, "digest", "left").select(
        "id", "size", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The documents, one of each group: the one with the smallest id."""
    found = similar_documents(docs, n, percent, id_col, text_col)
    dropped = found.filter("id != component_id").select("id").distinct()
    return packed(docs, id=F.col(id_col).cast("long")).join(shuffled(dropped), "id", "left_anti").select("row.*")
