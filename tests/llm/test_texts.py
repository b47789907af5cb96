"""Quality rules, token counts and BPE coding against plain computations and the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from corpus import SCHEMA, documents, prose, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyho.llm import bpe_stream, quality, token_counts
from tallyho.llm.vocabulary import load, tokenizer_path

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def odd_texts() -> list[str]:
    rng = random.Random(2)
    parts = ["a", "B", "é", "1", " ", "\n", "'", "s", "!", "日", "́", "İ", "😀", " the", "ing", "\t", "\x85", "<|endoftext|>"]
    mixed = ["".join(rng.choice(parts) for _ in range(200)) for _ in range(60)]
    return [*mixed, "", "a" * 4000, "".join(rng.choice("thean") for _ in range(12000)), "x" + " " * 70000 + "y", "word " * 20000, "it's I'LL  don't \n \n x"]


@pytest.mark.parametrize("name", FILES)
def test_counts_and_codes_equal_the_library(name):
    path = tokenizer_path(name)
    library, texts = Tokenizer.from_file(path), odd_texts()
    encoder, decoder = bpe_stream.encoder(path), bpe_stream.decoder(path)
    for text, n in zip(texts, token_counts.counter(path).count(texts), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = list(encoder.encode(text))
        assert n == len(ids)
        assert b"".join(packed) == np.array(ids, "<u4").tobytes()
        assert "".join(decoder.decode(packed)) == library.decode(ids, skip_special_tokens=False)


def test_tokens_are_emitted_before_the_end(monkeypatch):
    encoder = bpe_stream.encoder(tokenizer_path(FILES[0]))
    taken = 0

    def symbols():
        nonlocal taken
        for symbol in load(tokenizer_path(FILES[0])).symbols("thean" * 5000):
            taken += 1
            yield symbol

    next(encoder.tokens(symbols()))
    assert taken == 3 * encoder.lookahead


def test_token_columns(spark):
    docs = documents(spark)
    path = tokenizer_path(FILES[0])
    coded = bpe_stream.decode_texts(bpe_stream.encode_texts(token_counts.count_tokens(docs, path), path), path).collect()
    assert all(r.decoded == (r.text or "") and r.n_tokens * 4 == len(r.token_ids) for r in coded)
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_long_words_take_little_time():
    """An unbroken text costs about as much a character as a short one."""
    encoder = bpe_stream.encoder(tokenizer_path(FILES[1]))
    library = Tokenizer.from_file(tokenizer_path(FILES[1]))
    text = "".join(random.Random(4).choice("thean") for _ in range(60_000))
    began = time.thread_time()
    packed = b"".join(encoder.encode(text))
    assert time.thread_time() - began < 3
    assert packed == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_coded_texts_keep_columns_with_clashing_names(spark):
    path = tokenizer_path(FILES[1])
    docs = documents(spark).withColumnsRenamed({"word": "n_tokens", "at": "input_n_tokens"})
    coded = bpe_stream.code_texts(docs, path)
    assert coded.columns == ["doc_id", "lang", "source", "n_chars", "input_n_tokens", "hub", "input_input_n_tokens", "token_ids", "n_tokens", "decoded_sha256"]
    library, texts = Tokenizer.from_file(path), {r.doc_id: r.text or "" for r in docs.collect()}
    found = coded.collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.token_ids == np.array(ids, "<u4").tobytes() and row.n_tokens == len(ids) and row.input_n_tokens == "x"
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_quality_counts_match_plain_counting(spark):
    for row in quality.measure_quality(documents(spark)).collect():
        own, got = words(row.text), row.quality
        windows = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        repeats = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} if len(own) < 2000 else None
        lines = [line for line in (row.text or "").split("\n") if words(line)]
        assert (got.n_words, got.word_chars) == (len(own), sum(map(len, own)))
        assert got.n_symbols == sum(c in "#*$%&|<>" for c in row.text or "")
        assert got.n_dup_lines == len(lines) - len(set(lines))
        if repeats is not None:
            assert got.n_repeat_words == len(repeats)
            assert got.base_failed == (len(own) < 10 or 100 * len(repeats) > 20 * len(own))
        assert not (got.base_failed and got.kept)


def test_quality_agrees_with_labels(spark):
    """Held-out labels: clean documents stay, most junk goes."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    rated = quality.measure_quality(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id")
    share = {r.good: r.kept for r in rated.where("not quality.base_failed").groupBy("good").agg(F.avg(F.col("quality.kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.995 and share[0] < 0.15


def test_distances():
    p = np.array([1.0, 1, 0])
    assert quality.js_distance(p, np.array([[2.0, 2, 0], [0, 0, 5]])).round(9).tolist() == [0, 1]


def test_junk_does_not_move_the_references(spark):
    """With a third of the rows junk, clean texts stay and the junk goes."""
    rng = random.Random(8)
    common, rare = quality.COMMON_WORDS["en"], prose(rng, 2000, 1).split()

    def clean(n: int) -> list[str]:
        return [rng.choice(common if rng.random() < 0.35 else rare) for _ in range(n)]

    # Junk made up for the test: shouting, and words followed by symbols.
    texts = [" ".join(clean(400)) + "." for _ in range(200)]
    texts += [" ".join(w.upper() + "!!" for w in clean(600)) if i % 2 else " ".join(w + "###" for w in clean(600)) for i in range(100)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good_documents(docs).collect()} == set(range(200))
