"""Byte-pair encoding against the tokenizers library, and the lexicon against a dictionary."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchbook.llm import bpe
from matchbook.llm.lexicon import build_automaton, look_up


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Invented texts with mixed alphabets, control characters and special-token strings."""
    rng = random.Random(11)
    letters = "aaeinorst'shABCéñßΣσİ,.!-0123½²\x00\x1c\x1f\x85\xa0 日本👍🏽é \n\t"
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 300))) for _ in range(300)]
    return texts + [
        None, "", " \n", "don't'll ''s we've", "<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|> <|",
        "aaaa" * 9000, "the" * 20, "th" * 500, "ΑΣ Σ ΣΣ", "x\x00", "x\x00y", "\x00", "word " * 30000]


def test_equals_the_tokenizers_library(spark, vocabulary_path):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 5, "y") for i, t in enumerate(texts)],
                               "doc_id long, text string, ids int, id string")
    got = {r.doc_id: r for r in bpe.encode_and_decode(df, vocabulary_path, lexicon_words=50).collect()}
    tokenizer = Tokenizer.from_file(vocabulary_path)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, text[:200]
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_sample_documents_and_no_rows(spark, sf_small, vocabulary_path):
    df = spark.read.parquet(f"{sf_small}/documents.parquet").where(F.col("doc_id") < 200)
    tokenizer = Tokenizer.from_file(vocabulary_path)
    texts = {r.doc_id: r.text for r in df.collect()}
    for r in bpe.encode_and_decode(df, vocabulary_path).collect():
        assert r.ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
    assert bpe.encode_and_decode(df.limit(0), vocabulary_path).collect() == []


def test_lexicon_finds_its_words_and_no_others():
    rng = random.Random(2)
    words = sorted({bytes(rng.choices(b"abcd\xc3\xa9", k=rng.randrange(1, 9))) for _ in range(3000)})
    table, symbols = build_automaton(words)
    place = {w: i for i, w in enumerate(words)}
    asked = words + [w + b"a" for w in words] + [w[:-1] or b"z" for w in words] + [b"zz", b"az"]
    rows = bpe.letter_rows(asked, np.array([len(w) for w in asked]))
    assert look_up(table, symbols, *rows).tolist() == [place.get(w, -1) for w in asked]
    assert len(table) < len({w[:n] for w in words for n in range(len(w) + 1)}) / 2
