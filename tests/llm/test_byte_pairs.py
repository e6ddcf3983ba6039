"""Tokens against the library that the tokenizer files are made for; all texts are made up."""

import hashlib
import os
import random
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from solarmeld.llm import byte_pairs as B
from solarmeld.llm import queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MERGES = B.read_merges(PATH)
LIBRARY = Tokenizer.from_file(PATH)
ENCODER = B.Encoder(MERGES)
DECODER = B.Decoder(MERGES)
PARTS = [t.decode() for t in list(MERGES.tokens.values())[:5000] if t.isascii()]


def tokens(text):
    return np.frombuffer(ENCODER.encode(text), np.int32).tolist()


def expected(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(st.characters(max_codepoint=0x500, exclude_categories=["Cs", "Cn"]))))
       .map("".join))
def test_tokens_are_the_librarys(text):
    assert tokens(text) == expected(text)
    assert DECODER.decode(np.array(tokens(text), int)) == text


@pytest.mark.parametrize("text", ["", "a" * 9000, " " * 9000 + "b", "=-" * 4000, "\n\n \t x", "it's 'sun we'll 'r",
                                  "x<|endoftext|> y<|endoftext|><|endoftext|>", "Grüße, 世界 🙂 " * 900, "word " * 200_000])
def test_long_words_and_marks(text):
    assert tokens(text) == expected(text)
    assert DECODER.decode(np.array(tokens(text), int)) == text


def test_later_bytes_change_no_token_before_the_lookahead():
    letters = [part for part in PARTS if part.isalpha()]
    draw = random.Random(5)
    for _ in range(200):
        word = "".join(draw.choices(letters, k=150)).encode()
        cut = len(word) // 2
        whole, end = iter(MERGES.merge(word)), 0
        for token in MERGES.merge(word[:cut]):
            end += len(MERGES.tokens[token])
            if end > cut - MERGES.lookahead:
                break
            assert next(whole) == token


def test_tokens_that_are_no_text_decode_as_the_library_does():
    draw = random.Random(6)
    for _ in range(500):
        ids = draw.choices(range(50257), k=20)
        assert DECODER.decode(np.array(ids)) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        B.read_merges(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_a_table(spark, crowded, scratch):
    texts = {1: None, 2: "", 3: "One text, twice.", 4: "One text, twice.", 5: "\x00\x1f é " * 5000}
    crowded(list(texts.items())).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.token_digests(spark, scratch).collect()}
    ids = {n: expected(text or "") for n, text in texts.items()}
    assert got == {n: (len(ids[n]), sha(",".join(map(str, ids[n]))), sha(texts[n] or "")) for n in texts}


def test_letters_are_those_of_the_library():
    for n in range(0x80, 0x11000):
        if unicodedata.category(chr(n)) not in ("Cn", "Cs"):
            text = f"a{chr(n)}1{chr(n)} {chr(n)}!{chr(n)}"
            assert len(B.words(text)) == len(LIBRARY.pre_tokenizer.pre_tokenize_str(text)), hex(n)


def test_no_documents(spark, documents):
    assert B.decode_tokens(B.encode_texts(documents([]), MERGES), MERGES).collect() == []
