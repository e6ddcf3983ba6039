"""Byte-pair tokens of whole texts, and the texts back from their tokens.

A tokenizer file gives a list of merges.  Encoding reads a text once from left
to right.  How far a later byte can still change earlier tokens depends on the
merge list alone, and ``lookahead`` works it out: a token that ends further
back than that is final and goes out.  So a word of any length is encoded in
windows of fixed size, and only the tokens themselves take more memory for a
longer text.  Decoding puts the tokens' bytes through a decoder that keeps at
most one unfinished character.

Letters and numbers are what Python's Unicode tables call so; a tokenizer built
with newer tables may split a text with newer letters in other places.  A null
text counts as empty and has no tokens.  Rows that repeat are encoded
each by itself, and other columns of the documents play no part.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def characters_of(kind: str, last: int) -> str:
    """All characters up to ``last`` of a Unicode category (such as L, letters) as ranges of a pattern."""
    inside = [n for n in range(last + 1) if unicodedata.category(chr(n))[0] == kind]
    ends = [n for n, after in zip(inside, [*inside[1:], 0]) if after != n + 1]
    starts = [n for n, before in zip(inside, [-1, *inside]) if before != n - 1]
    return "".join(f"\\U{start:08x}-\\U{end:08x}" for start, end in zip(starts, ends))


@cache
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Where byte-level tokenizers split a text of characters up to ``last`` before merging."""
    letters, digits = characters_of("L", last), characters_of("N", last)
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{SPACES}{letters}{digits}]+"
                      f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]")


def words(text: str) -> list[str]:
    """The words of a text, by the shortest lists of letters that do for it, which are searched fastest."""
    last = 0x7F if text.isascii() else sys.maxunicode if BEYOND_16_BITS.search(text) else 0xFFFF
    return word_pattern(last).findall(text)


# No word goes on from other characters into white space.
BETWEEN_WORDS = re.compile(f"(?<=[^{SPACES}])(?=[{SPACES}])")
TEXT_PIECE = 1 << 18
# Tokens of this many words are kept, as most words come again; longer words are not.
KEPT_WORDS = 500_000
KEPT_LENGTH = 48
# Rows that go through Python at a time, as their tokens take more room than the texts.
ROWS_AT_ONCE = 512


def byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a tokenizer file.

    Printable Latin-1 characters stand for themselves, and the other bytes in
    turn for those from U+0100 on.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


@dataclass
class Merges:
    """A merge list over token ids: pairs in the order in which they merge, and what each gives."""

    tokens: dict[int, bytes]
    pairs: list[tuple[int, int]]
    merged: list[int]
    added: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        single = {token: i for i, token in self.tokens.items() if len(token) == 1 and i not in self.added.values()}
        self.of_byte = [single.get(bytes([byte])) for byte in range(256)]
        self.place = {pair: place for place, pair in enumerate(self.pairs)}
        self.lookahead = self._lookahead()
        self.window = 2 * self.lookahead

    def _lookahead(self) -> int:
        """How many bytes before the end of what was read tokens may still change.

        A new byte changes the last token by a merge across the old end.  That
        moves the end of what is settled back by the merge's left part, and
        only a later merge whose right part begins with that token can move it
        further.  The longest such chain is found merge by merge.
        """
        left, reach, longest = {}, {}, 1
        for (a, b), whole in zip(self.pairs, self.merged):
            before, part = 0, b
            while part is not None:
                before = max(before, reach.get(part, 0))
                part = left.get(part)
            back = len(self.tokens[a]) + before
            reach[a] = max(reach.get(a, 0), back)
            longest = max(longest, back)
            left.setdefault(whole, a)
        return longest

    def merge(self, word: bytes) -> list[int]:
        """Tokens of a short word: the earliest merge in the list that fits comes first."""
        ids = [self.of_byte[byte] for byte in word]
        place, never = self.place.get, len(self.pairs)
        steps = [place(pair, never) for pair in zip(ids, ids[1:])]
        while steps and (step := min(steps)) != never:
            at = steps.index(step)
            ids[at] = self.merged[step]
            del ids[at + 1], steps[at]
            if at:
                steps[at - 1] = place((ids[at - 1], ids[at]), never)
            if at < len(steps):
                steps[at] = place((ids[at], ids[at + 1]), never)
        return ids

    def word_tokens(self, word: bytes) -> Iterator[int]:
        """Tokens of a word of any length, each as soon as no later byte can change it."""
        start = 0
        while len(word) - start > self.window:
            settled = start + self.window - self.lookahead
            for token in self.merge(word[start:start + self.window]):
                if start + len(self.tokens[token]) > settled:
                    break
                start += len(self.tokens[token])
                yield token
        yield from self.merge(word[start:])


def read_merges(path: str) -> Merges:
    """The merge list of a byte-level tokenizer file (JSON).

    Other kinds of tokenizers, and added tokens that also take the spaces
    around them, are refused.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, split, added = stored["model"], stored.get("pre_tokenizer") or {}, stored.get("added_tokens", [])
    plain = (model.get("type") == "BPE" and not stored.get("normalizer") and not stored.get("post_processor")
             and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
             and not any(model.get(k) for k in ("ignore_merges", "byte_fallback", "continuing_subword_prefix", "end_of_word_suffix"))
             and not any(token[k] for token in added for k in ("single_word", "lstrip", "rstrip", "normalized")))
    if not plain:
        raise ValueError(f"{path} is no plain byte-level merge list")
    byte_of, vocab = byte_characters(), model["vocab"]
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    return Merges(tokens | {token["id"]: token["content"].encode() for token in added},
                  [(vocab[a], vocab[b]) for a, b in pairs], [vocab[a + b] for a, b in pairs],
                  {token["content"]: token["id"] for token in added})


class KnownWords(dict):
    """Tokens of words met before, as 32-bit integers in bytes."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges

    def __missing__(self, word: str) -> bytes:
        found = np.fromiter(self.merges.word_tokens(word.encode()), np.int32).tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found


def pieces(text: str) -> Iterator[str]:
    """The text in pieces that end between words."""
    start = 0
    while len(text) - start > TEXT_PIECE:
        cut = BETWEEN_WORDS.search(text, start + TEXT_PIECE)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class Encoder:
    """Encodes one text after another; added tokens are found before words."""

    def __init__(self, merges: Merges):
        self.known = KnownWords(merges)
        self.added = {token: np.int32(i).tobytes() for token, i in merges.added.items()}
        names = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def encode(self, text: str | None) -> bytes:
        """The text's tokens as 32-bit integers."""
        parts = self.marks.split(text or "") if self.marks else [text or ""]
        out = []
        for n, part in enumerate(parts):
            if n % 2:
                out.append(self.added[part])
            else:
                out.extend(b"".join(map(self.known.__getitem__, words(piece))) for piece in pieces(part))
        return b"".join(out)


class Decoder:
    """Turns tokens back into text; unknown tokens give nothing."""

    def __init__(self, merges: Merges):
        known = [merges.tokens.get(i, b"") for i in range(max(merges.tokens) + 2)]
        self.lengths = np.array([len(token) for token in known])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(known), np.uint8)

    def token_bytes(self, ids: np.ndarray) -> bytes:
        ids = np.where((ids < 0) | (ids >= len(self.lengths)), len(self.lengths) - 1, ids)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        from_start = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.bytes[from_start + np.arange(len(from_start))].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text, read block by block; bytes that are no character give U+FFFD."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        blocks = [reader.decode(self.token_bytes(ids[at:at + TEXT_PIECE])) for at in range(0, len(ids), TEXT_PIECE)]
        return "".join(blocks) + reader.decode(b"", final=True)


def in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode_texts(docs: DataFrame, merges: Merges, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens: id and ``tokens``, an array of token ids."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encoded(batches):
        encoder = Encoder(merges)
        for batch in in_slices(batches):
            found = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            ends = pa.array(accumulate((len(ids) // 4 for ids in found), initial=0), pa.int32())
            tokens = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens], ["id", "tokens"])

    return docs.mapInArrow(encoded, f"id {docs.schema['id'].dataType.simpleString()}, tokens array<int>")


def decode_tokens(encoded: DataFrame, merges: Merges) -> DataFrame:
    """Rows of (id, tokens) with ``text``, what the tokens say; null tokens count as none."""
    encoded = encoded.select("id", "tokens")

    def decoded(batches):
        decoder = Decoder(merges)
        for batch in in_slices(batches):
            tokens = batch.column("tokens")
            ids, starts = tokens.values.to_numpy(zero_copy_only=False), tokens.offsets.to_numpy()
            texts = [decoder.decode(ids[first:last]) for first, last in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "tokens", "text"])

    return encoded.mapInArrow(decoded, f"id {encoded.schema['id'].dataType.simpleString()}, tokens array<int>, text string")
