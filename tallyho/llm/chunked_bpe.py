"""Byte-level BPE encoding in overlapping chunks that tasks share, and decoding by joining bytes.

1. Texts longer than ``step`` characters are cut into chunks that overlap by ``overlap``.
2. Tasks split the chunks into pre-tokens, each from its own start.
3. Two neighbouring chunks are stitched at the first pre-token boundary after a non-space that
   both have in their overlap. From there on they agree, since the split pattern never looks back. A
   pre-token longer than the overlap has no such boundary; its chunks form one piece. A later
   stitch still holds: only a contraction cut at the very start of a chunk
   can differ, and it is over after three characters.
4. The pieces between stitches are encoded by themselves and their ids joined in order.

Shorter texts are one piece. Decoding joins the tokens' bytes, whatever characters they split.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.storage import saved
from tallyho.llm.vocabulary import BYTE_LEVEL_PATTERN, tokenizer_path
from tallyho.sources.tables import read_table

STEP = 1 << 16
OVERLAP = 256
KNOWN = 1 << 19
KNOWN_LENGTH = 32

_IDS = pa.list_(pa.int32())
# Letters, digits, spaces and signs whose classes are the same in every Unicode version in use.
_SETTLED = regex.compile("[\x00-\u052f\u1e00-\u2027\u2030-\u205e\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3\U0001f600-\U0001f64f]*")


class _Encoded(dict):
    """The packed ids of pre-tokens; short ones are remembered, up to a bound."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.encoding = encoding

    def __missing__(self, piece: str) -> bytes:
        found = array("i", self.encoding.encode_ordinary(piece)).tobytes()
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN:
                self.clear()
            self[piece] = found
        return found


class RankedBytes:
    """A file of token ranks: splits texts into pre-tokens, encodes and decodes them."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bytes = {rank: token for token, rank in ranks.items()}
        self._encoded = _Encoded(tiktoken.Encoding("pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}))
        self._split = regex.compile(BYTE_LEVEL_PATTERN)

    @cached_property
    def _other_classes(self) -> dict[int, str]:
        """Characters that ``regex`` classes otherwise than the encoding library, whose Unicode
        version may differ, each with a character of the class that the library gives it."""
        every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        single = {bytes([b]): b for b in range(256)}
        alike: dict[int, str] = {}
        for pattern, sample in ((r"[^\s\p{L}\p{N}]", "!"), (r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")):
            library = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
            theirs = bytes(library.encode_ordinary(every)).decode()
            alike |= dict.fromkeys(map(ord, set(theirs).difference(regex.findall(pattern, every))), sample)
        return alike

    def pre_tokens(self, text: str) -> list[str]:
        if _SETTLED.fullmatch(text):
            return self._split.findall(text)
        return [text[m.start() : m.end()] for m in self._split.finditer(text.translate(self._other_classes))]

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers of the machine's byte order."""
        return b"".join(map(self._encoded.__getitem__, self.pre_tokens(text)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@lru_cache(maxsize=4)
def load_ranks(path: str) -> RankedBytes:
    """The ranks of a file, read once in each Python process."""
    return RankedBytes(path)


def _encoder(ranks: str):
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = load_ranks(ranks)
        packed = [own.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encode


def _chunks(texts: DataFrame, step: int, overlap: int) -> DataFrame:
    """(digest, chunk, body) of (digest, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(*(c.to_pylist() for c in batch.columns)):
                bodies = [text[at : at + step + overlap] for at in range(0, len(text), step)]
                n = len(bodies)
                yield pa.RecordBatch.from_arrays([pa.array([digest] * n), pa.array(range(n), pa.int32()), pa.array(bodies)], names=["digest", "chunk", "body"])

    return texts.mapInArrow(cut, "digest binary, chunk int, body string")


def _boundaries(ranks: str, step: int, overlap: int):
    """Where pre-tokens begin in a chunk's first ``overlap`` characters, and in those that the next chunk has too."""

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def find(bodies: pa.Array) -> pa.Array:
        heads, tails = [], []
        for body in bodies:
            text = body.as_py()
            at = np.cumsum([0, *map(len, load_ranks(ranks).pre_tokens(text))])
            heads.append(at[at < overlap])
            # Later ones depend on what follows the chunk, and how spaces split depends on what follows them.
            tails.append([int(i) - step for i in at[(at >= step) & (at <= len(text) - 2)] if not text[i - 1].isspace()])
        return pa.StructArray.from_arrays([pa.array(heads, _IDS), pa.array(tails, _IDS)], names=["head", "tail"])

    return find


def _encoded_long(texts: DataFrame, ranks: str, step: int, overlap: int) -> DataFrame:
    """(digest, ids) of each different text of (digest, text), encoded in pieces."""
    chunks = _chunks(texts, step, overlap).dropDuplicates(["digest", "chunk"])
    chunks = saved(chunks.withColumn("starts", _boundaries(ranks, step, overlap)("body")), "text-chunks")
    in_order = Window.partitionBy("digest").orderBy("chunk")
    stitch = F.array_min(F.array_intersect("starts.head", F.lag("starts.tail").over(in_order)))
    stitches = chunks.select("digest", "chunk", F.when(F.col("chunk") == 0, 0).otherwise(stitch).alias("stitch"))
    places = stitches.select(
        "digest", "chunk",
        F.count("stitch").over(in_order).alias("piece"),
        F.coalesce("stitch", F.lit(0)).alias("start"),
        F.lead(F.coalesce("stitch", F.lit(0)) + step, 1, step + overlap).over(in_order).alias("end"),
    )
    own = F.col("body").substr(F.col("start") + 1, F.col("end") - F.col("start"))
    parts = chunks.join(places, ["digest", "chunk"]).select("digest", "piece", F.struct("chunk", own.alias("text")).alias("part"))
    pieces = parts.groupBy("digest", "piece").agg(F.array_join(F.array_sort(F.collect_list("part"))["text"], "").alias("text"))
    coded = pieces.select("digest", F.struct("piece", _encoder(ranks)("text").alias("ids")).alias("coded"))
    return coded.groupBy("digest").agg(F.flatten(F.array_sort(F.collect_list("coded"))["ids"]).alias("ids"))


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", output: str = "token_ids", step: int = STEP, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the ids of each whole text in the array column ``output`` (replaced if there).

    ``ranks`` is a file of base64 tokens and ranks that every executor can open at this path. Strings of
    special tokens are ordinary text. Null and empty texts have no ids (an empty array). Every row
    stays, repeated ones and those without id too; equal long texts are encoded once. ``docs`` is read twice.
    """
    long = F.coalesce(F.length(text) > step, F.lit(False))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != output]
    short = docs.where(~long).select(*columns, _encoder(ranks)(F.col(text)).alias(output))
    digest = F.unhex(F.sha2(F.col(text), 256)).alias("__digest")
    rows = docs.where(long).select(*columns, digest)
    coded = _encoded_long(rows.select("__digest", text), ranks, step, overlap).select(F.col("digest").alias("__digest"), F.col("ids").alias("__ids"))
    return short.union(rows.join(coded, "__digest").select(*columns, "__ids"))


def decode_ids(docs: DataFrame, ranks: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of the ids in column ``ids``, joined; null counts as no ids."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array((load_ranks(ranks).decode(r.values.to_numpy().tolist() if r.is_valid else ()) for r in rows), pa.binary())

    return docs.withColumn(output, decode(F.col(ids)))


def document_chunked_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the bytes they decode to."""
    path = ranks or tokenizer_path("byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, path).drop("text"), path)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
