"""Phrases whose words come together more often than apart, per language.

Counting follows the stripes pattern.  Each task keeps, for a prefix of words,
one counter of the words that come next, and such stripes are added up entry by
entry over all tasks.  A phrase's count is an entry in its prefix's stripe, and
the stripe of the empty prefix holds the single words and their total.  Longer
phrases are built on frequent shorter ones: a phrase can only be frequent if
its first and its last words are, which a table of bits of fixed size tells
(at worst it lets rare phrases through to be counted).

Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and
the pieces into words at spaces and tabs.  Null and empty texts have no words,
a null language counts as ``und``, and repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from solarmeld.llm.store import written

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
PLAIN = bytes.maketrans(UPPER + PIECE_ENDS + b"\t", LOWER + b"\n" * len(PIECE_ENDS) + b" ")
# Stands between pieces as a word of its own; no UTF-8 text has this byte.
BREAK = b"\xff"
# Text counted at a time: Python words take about ten times as much memory.
CHUNK_BYTES = 8 << 20
# Size of the bit tables that go to all tasks: 8 MB each.
TABLE_BITS = 1 << 26
# Stripes of prefixes that occur this often are dealt over several tasks by the next word.
HOT = 100_000
HOT_PARTS = 64
STRIPES = "lang string, prefix string, part int, next array<string>, n array<long>"


def phrase_hash(word_hashes: list[np.ndarray]) -> np.ndarray:
    """Place in a bit table of phrases, given as hashes of their first words, second words and so on."""
    total = np.zeros(len(word_hashes[0]), np.uint64)
    for hashes in word_hashes:
        total = (total ^ hashes) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return (total % np.uint64(TABLE_BITS)).astype(np.int64)


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


class BitTable:
    """Tells of phrases whether they may be among those given; it never misses one."""

    def __init__(self, phrases: DataFrame):
        """``phrases`` has a prefix and the next word."""
        def places(batches):
            for batch in batches:
                prefixes, last = (batch.column(name).to_pylist() for name in ("prefix", "next"))
                words = zip(*[[*prefix.encode().split(), word.encode()] for prefix, word in zip(prefixes, last)])
                found = phrase_hash([hashed(column) for column in words]) if prefixes else np.empty(0, np.int64)
                # Spark's bitmaps count from 1.
                yield pa.RecordBatch.from_arrays([pa.array(found + 1)], ["place"])

        table = phrases.select("prefix", "next").mapInArrow(places, "place long").groupBy(
            F.bitmap_bucket_number("place").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        self.bits = np.zeros(TABLE_BITS // 8, np.uint8)
        for bucket, bits in table.collect():
            first = (bucket - 1) * len(bits)
            self.bits[first:first + len(bits)] = np.frombuffer(bits, np.uint8)

    def may_have(self, places: np.ndarray) -> np.ndarray:
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def words_of(text: bytes, carried: int) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size, each starting with the last ``carried`` ones before it."""
    before, start = [], 0
    while start < len(text):
        end = text.find(b" ", start + CHUNK_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[start:end].split()
        yield words
        before, start = words[len(words) - carried:] if carried else [], end


def stripes(lang: str, words: list[bytes], length: int, frequent: BitTable | None, hot: BitTable | None) -> pa.RecordBatch:
    """Counters of next words for all prefixes of ``length - 1`` words.

    Only phrases count whose first and last ``length - 1`` words may be frequent.
    """
    coded = pa.array(words, pa.binary()).dictionary_encode()
    codes, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    inside, hashes = np.append(np.array([name != BREAK for name in names.to_pylist()], bool), False), hashed(names.to_pylist())
    last = len(codes) - length + 1
    at = np.flatnonzero(np.all([inside[codes[k:k + last]] for k in range(length)], axis=0)) if last > 0 else np.empty(0, np.int64)
    if frequent is not None:
        for first in (0, 1):
            at = at[frequent.may_have(phrase_hash([hashes[codes[at + first + k]] for k in range(length - 1)]))]
    prefix = np.zeros(len(at), np.int64)
    for k in range(length - 1):
        prefix = np.unique(prefix * len(names) + codes[at + k], return_inverse=True)[1]
    keys, example, counts = np.unique(prefix * len(names) + codes[at + length - 1], return_index=True, return_counts=True)
    at, prefix, word = at[example], keys // max(len(names), 1), keys % max(len(names), 1)
    part = np.zeros(len(keys), np.int32)
    if length == 1:
        part = (hashes[word] % np.uint64(HOT_PARTS)).astype(np.int32)
    elif hot is not None and len(at):
        spread = hot.may_have(phrase_hash([hashes[codes[at + k]] for k in range(length - 1)]))
        part[spread] = hashes[word[spread]] % np.uint64(HOT_PARTS)
    order = np.lexsort((part, prefix))
    at, prefix, part, word, counts = (column[order] for column in (at, prefix, part, word, counts))
    starts = np.flatnonzero(np.append(True, (np.diff(prefix) != 0) | (np.diff(part) != 0))) if len(at) else np.empty(0, np.int64)
    ends = pa.array(np.append(starts, len(at)), pa.int32())
    heads = [names.take(pa.array(codes[at[starts] + k])).to_pylist() for k in range(length - 1)]
    prefixes = [b" ".join(head).decode() for head in zip(*heads)] if heads else [""] * len(starts)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(starts), pa.string()), pa.array(prefixes, pa.string()), pa.array(part[starts]),
         pa.ListArray.from_arrays(ends, names.take(pa.array(word)).cast(pa.string())),
         pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64)))], ["lang", "prefix", "part", "next", "n"])


def total_stripe(lang: str, words: list[bytes]) -> pa.RecordBatch:
    """The number of all words, as the count of the empty word after the empty prefix."""
    total = len(words) - words.count(BREAK)
    return pa.RecordBatch.from_pydict(
        {"lang": [lang], "prefix": [""], "part": pa.array([0], pa.int32()), "next": [[""]], "n": pa.array([[total]])})


def count_phrases(texts: DataFrame, length: int, least: int, frequent: BitTable | None = None,
                  hot: BitTable | None = None) -> DataFrame:
    """Phrases of ``length`` words that occur ``least`` times: lang, prefix, next and their count ``a``."""
    def counted(batches):
        waiting, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                waiting.setdefault(lang, []).append(text.encode())
                size += len(text) + 1
                if size >= CHUNK_BYTES:
                    yield from flushed(waiting)
                    waiting, size = {}, 0
        yield from flushed(waiting)

    def flushed(waiting):
        for lang, some in waiting.items():
            text = b"\n".join(some).translate(PLAIN).replace(b"\n", b" " + BREAK + b" ")
            for words in words_of(text, length - 1):
                yield stripes(lang, words, length, frequent, hot)
                if length == 1:
                    yield total_stripe(lang, words)

    # Entries are added up where their stripe is, so only stripes travel.
    dealt = texts.mapInArrow(counted, STRIPES).repartition("lang", "prefix", "part")
    entries = dealt.select("lang", "prefix", "part", F.explode(F.arrays_zip("next", "n")).alias("entry"))
    summed = entries.groupBy("lang", "prefix", "part", F.col("entry.next").alias("next")).agg(F.sum("entry.n").alias("a"))
    return written(summed.filter(F.col("a") >= least).drop("part"), f"phrases-{length}")


def cut_scores(phrases: DataFrame, counts: DataFrame, length: int) -> DataFrame:
    """Phrases of ``length`` words with their weakest cut: counts of both parts and the score."""
    words = F.split("phrase", " ")
    cuts = F.array(*[F.struct(F.lit(k).alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("first"),
                              F.array_join(F.slice(words, k + 1, length - k), " ").alias("rest")) for k in range(1, length)])
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    # 15 digits hold any count of words, and then 38 digits hold the products.
    a, l, r = (f"CAST({name} AS DECIMAL(15, 0))" for name in "alr")
    score = F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * {a} * {a}) div ({l} * {r})")
    return (phrases.select("lang", "phrase", "a", F.inline(cuts)).join(left, ["lang", "first"]).join(right, ["lang", "rest"])
            .withColumn("score", score).groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def parts_of(phrases: DataFrame, length: int) -> DataFrame:
    """All shorter phrases of two words or more inside phrases of ``length`` words."""
    words = F.split("phrase", " ")
    inner = [F.array_join(F.slice(words, start, n), " ") for n in range(2, length) for start in range(1, length - n + 2)]
    return phrases.select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("a").alias("longer"))


def first_rows(rows: DataFrame, by: str, order: list[Column], top: int) -> DataFrame:
    """The first rows of each group with their rank; large groups are first thinned in parts."""
    part = Window.partitionBy(by, F.pmod(F.xxhash64("phrase"), F.lit(HOT_PARTS))).orderBy(*order)
    whole = Window.partitionBy(by).orderBy(*order)
    return (rows.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(whole).cast("long")).filter(F.col("rank") <= top))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, inside_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut
    in two where the score floor(1000000 * a * a / (l * r)) is lowest, with
    ``l`` and ``r`` the counts of both parts.  Phrases that mostly occur inside
    one longer phrase (``inside_percent`` of the time) are left out.
    Returns lang, rank, phrase, a, l, r, n (all words of the language), score.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    levels = [count_phrases(texts, 1, least)]
    for length in range(2, longest + 1):
        shorter = levels[-1].filter("next != ''")
        levels.append(count_phrases(texts, length, least, BitTable(shorter), BitTable(shorter.filter(F.col("a") >= HOT))))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    named = [level.select("lang", phrase.alias("phrase"), "a") for level in levels]
    counts = named[0]
    for level in named[1:]:
        counts = counts.unionByName(level)
    scored = cut_scores(named[1], counts, 2)
    for length in range(3, longest + 1):
        scored = scored.unionByName(cut_scores(named[length - 1], counts, length))
    if longest > 2:
        longer = parts_of(named[2], 3)
        for length in range(4, longest + 1):
            longer = longer.unionByName(parts_of(named[length - 1], length))
        most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        scored = scored.join(most, ["lang", "phrase"], "left").filter(
            F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    totals = named[0].filter("phrase = ''").select("lang", F.col("a").alias("n"))
    best = first_rows(scored, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
