"""Chunked byte-level BPE against the encoding library on whole texts."""

from __future__ import annotations

import random

import pytest
import tiktoken
from corpus import SCHEMA, documents

from tallyho.llm import chunked_bpe
from tallyho.llm.vocabulary import BYTE_LEVEL_PATTERN, tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = {token: rank for rank, token in chunked_bpe.load_ranks(PATH).bytes.items()}
    return tiktoken.Encoding("whole", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts() -> list[str]:
    rng = random.Random(3)
    parts = ["a", "B", "é", "1", " ", "  ", "\n", "'", "'s", "'ll", "s", "!", "日", "́", "ʰ", "՘", "\U00011f50", "😀", " the", "ing", "\t", "\x85", "<|endoftext|>"]
    mixed = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 300))) for _ in range(400)]
    return [*mixed, "", "a" * 500, " " * 300, "x" + " " * 200 + "y", "'" * 99 + "s" * 99 + "'s", "word " * 100]


def test_short_and_odd_texts_equal_the_library(library):
    ranks = chunked_bpe.load_ranks(PATH)
    for text in odd_texts():
        ids = library.encode_ordinary(text)
        assert [int.from_bytes(p, "little") for p in map(bytes, zip(*[iter(ranks.encode(text))] * 4))] == ids
        assert ranks.decode(ids) == text.encode()


def test_stitched_chunks_equal_the_library(spark, library):
    """Tiny chunks, so that words, spaces and contractions lie across their edges or fill whole chunks."""
    texts = odd_texts()
    rows = [(i, t, "clash", 1) for i, t in enumerate([*texts, *texts[:5], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, token_ids long")
    found = chunked_bpe.decode_ids(chunked_bpe.encode_texts(docs, PATH, step=24, overlap=8), PATH).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.token_ids == library.encode_ordinary(row.text or ""), row.text
        assert row.decoded == (row.text or "").encode() and row.digest == "clash"


def test_whole_corpus_and_empty_table(spark, library):
    docs = documents(spark)
    found = {r.doc_id: r.token_ids for r in chunked_bpe.encode_texts(docs, PATH).collect()}
    assert found == {r.doc_id: library.encode_ordinary(r.text or "") for r in docs.collect()}
    assert chunked_bpe.encode_texts(spark.createDataFrame([], SCHEMA), PATH).count() == 0


def test_document_digests(spark, sf0001, library):
    """The job's counts and digests, from the table."""
    import hashlib

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = chunked_bpe.document_chunked_round_trip(spark, sf0001).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
