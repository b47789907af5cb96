"""BPE encoding and decoding as streaming transducers with bounded memory.

The merge list fixes how far a token can depend on what follows it: a merge can
only be undone by an earlier-ranked merge that takes away a part of its right
symbol, that one by a still earlier one, and so on. ``sufficient_lookahead`` adds
up the longest such chain. The encoder buffers a little more than that, and emits
every token that ends before the last so many symbols; the rest stays in the
buffer. A pre-token's end settles all that is left, however long the pre-token.

The decoder turns ids into bytes and bytes into text, keeping only the bytes of an
unfinished character between calls.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyho.llm.vocabulary import Vocabulary, byte_symbols, load, tokenizer_path
from tallyho.sources.tables import read_table

KNOWN = 1 << 19
KNOWN_LENGTH = 64
DECODED_BYTES = 1 << 16
RESULT_BYTES = 1 << 20


def sufficient_lookahead(merges: list[tuple[int, int, int]]) -> int:
    """Symbols that must follow a place before it is settled whether a token ends there.

    Two texts that agree up to some place can first differ further left only by a merge
    whose right symbol reaches the difference. For each merge in rank order this takes its right
    symbol's length, or the end of any part of that symbol plus the reach of the earlier merges
    that have this part on their left, whichever is more.
    """
    parts: dict[int, tuple[tuple[int, int], ...]] = {}  # of a symbol: its parts and where they end in it
    reach: dict[int, int] = {}  # by left symbol, of the merges so far
    most = 1
    for left, right, merged in merges:
        for symbol in (left, right):
            parts.setdefault(symbol, ((symbol, 1),))
        length = parts[right][0][1]
        own = max(length, *(end + reach.get(part, 0) for part, end in parts[right]))
        reach[left] = max(reach.get(left, 0), own)
        most = max(most, own)
        first = parts[left][0][1]
        parts[merged] = ((merged, first + length), *parts[left], *((part, first + end) for part, end in parts[right]))
    return most


def _remember(known: dict[str, bytes], key: str, value: bytes) -> None:
    if len(known) >= KNOWN:
        known.clear()
    known[key] = value


class StreamingEncoder:
    """Encodes texts piece by piece; remembers short words it has seen, up to a bound."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.rules = {(a, b): (rank, merged) for rank, (a, b, merged) in enumerate(vocabulary.merges)}
        self.lookahead = sufficient_lookahead(vocabulary.merges)
        self.known_words: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def _merge(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """The tokens of ``symbols`` and how many symbols each takes."""
        if len(symbols) > KNOWN_LENGTH:
            return self._merge_many(symbols)
        rule, last = self.rules.get, (len(self.rules), -1)
        symbols, sizes = list(symbols), [1] * len(symbols)
        rules = [rule(pair, last) for pair in zip(symbols, symbols[1:])]
        while rules:
            lowest = min(rules)
            if lowest is last:
                break
            i = rules.index(lowest)
            symbols[i] = lowest[1]
            sizes[i] += sizes.pop(i + 1)
            del symbols[i + 1], rules[i]
            if i:
                rules[i - 1] = rule((symbols[i - 1], symbols[i]), last)
            if i < len(rules):
                rules[i] = rule((symbols[i], symbols[i + 1]), last)
        return symbols, sizes

    def _merge_many(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """The same with a heap of pairs, for which time grows little faster than the number of symbols."""
        rule, n = self.rules.get, len(symbols)
        symbols, ends, before = list(symbols), list(range(1, n + 1)), list(range(-1, n))  # a token ends where the next one begins
        heap = [(*found, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := rule(pair))]
        heapify(heap)
        while heap:
            _, merged, i = heappop(heap)
            j = ends[i]
            if symbols[i] is None or j == n or (rule((symbols[i], symbols[j])) or (0, None))[1] != merged:
                continue  # one of the two has been merged otherwise
            symbols[i], symbols[j], ends[i] = merged, None, ends[j]
            before[ends[j]] = i
            for k in (before[i], i):
                if k >= 0 and ends[k] < n and (found := rule((symbols[k], symbols[ends[k]]))):
                    heappush(heap, (*found, k))
        starts = [i for i, symbol in enumerate(symbols) if symbol is not None]
        return [symbols[i] for i in starts], [ends[i] - i for i in starts]

    def tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """The tokens of one pre-token, each as soon as later symbols can't change it."""
        buffer: list[int] = []
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) >= 3 * self.lookahead:
                done = 0
                for token, size in zip(*self._merge(buffer)):
                    if done + size > len(buffer) - self.lookahead:
                        break
                    yield token
                    done += size
                del buffer[:done]
        yield from self._merge(buffer)[0]

    def _piece(self, piece: str) -> bytes:
        found = self.known_pieces.get(piece)
        if found is None:
            symbols = self.vocabulary.symbols(piece)
            short = len(symbols) <= KNOWN_LENGTH  # all of it fits the buffer
            found = np.fromiter(self._merge(symbols)[0] if short else self.tokens(symbols), "<u4").tobytes()
            if short:
                _remember(self.known_pieces, piece, found)
        return found

    def _word(self, word: str) -> bytes:
        found = self.known_words.get(word)
        if found is None:
            found = b"".join(map(self._piece, self.vocabulary.pieces(word)))
            if len(word) <= KNOWN_LENGTH:
                _remember(self.known_words, word, found)
        return found

    def encode(self, text: str) -> Iterator[bytes]:
        """The text's ids as little-endian unsigned 32-bit integers, part by part."""
        for part in self.vocabulary.chunks(text):
            yield part.to_bytes(4, "little") if isinstance(part, int) else b"".join(map(self._word, part))


class StreamingDecoder:
    """Turns ids into text. Files without a decoder of their own show tokens separated by spaces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        joins = vocabulary.joins_bytes
        self.bytes = {
            i: bytes(map(byte_of.__getitem__, token)) if joins and all(c in byte_of for c in token) else token.encode()
            for i, token in vocabulary.tokens.items()
        }
        self.between = b"" if joins else b" "

    def decode(self, parts: Iterable[bytes]) -> Iterator[str]:
        """The text of packed ids, part by part; invalid bytes become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        begun = False
        for part in parts:
            if part:
                joined = self.between.join(map(self.bytes.__getitem__, np.frombuffer(part, "<u4").tolist()))
                yield state.decode(self.between + joined if begun else joined)
                begun = True
        yield state.decode(b"", True)


@lru_cache(maxsize=4)
def encoder(path: str) -> StreamingEncoder:
    return StreamingEncoder(load(path))


@lru_cache(maxsize=4)
def decoder(path: str) -> StreamingDecoder:
    return StreamingDecoder(load(path))


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the packed ids (little-endian unsigned 32-bit) of each text in column ``output``.

    ``vocabulary`` is a tokenizer file that every executor can open at this path. Null and
    empty texts have no ids (an empty value, not null). A column named ``output`` is replaced."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((b"".join(encoder(vocabulary).encode(t.as_py() or "")) for t in texts), pa.binary())

    return docs.withColumn(output, encode(F.col(text)))


def decode_texts(docs: DataFrame, vocabulary: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``docs`` with the text of the packed ids in column ``ids``; null counts as no ids."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        step = DECODED_BYTES
        values = (v.as_py() or b"" for v in packed)
        return pa.array(("".join(decoder(vocabulary).decode(v[i : i + step] for i in range(0, len(v), step))) for v in values), pa.string())

    return docs.withColumn(output, decode(F.col(ids)))


def code_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` without ``text``, with ``token_ids`` (packed), ``n_tokens`` and ``decoded_sha256``, the digest of the text they decode to.

    Results leave a task about every ``RESULT_BYTES``, so that memory doesn't follow the size of Spark's
    batches. Null and empty texts have no ids. Columns of ``docs`` that have one of these names stay, with ``input_`` before it."""
    added = ("token_ids binary", "n_tokens long", "decoded_sha256 string")
    kept = [f for f in docs.schema if f.name != "text"]
    names = [f.name for f in kept]
    for i, name in enumerate(names):
        while name in {a.split()[0] for a in added} or name in names[:i]:
            name = f"input_{name}"
        names[i] = name

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            first = size = 0
            for i, text in enumerate(batch.column(0), 1):
                ids = b"".join(encoder(vocabulary).encode(text.as_py() or ""))
                digest = hashlib.sha256()
                for part in decoder(vocabulary).decode(ids[at : at + DECODED_BYTES] for at in range(0, len(ids), DECODED_BYTES)):
                    digest.update(part.encode())
                rows.append((ids, len(ids) // 4, digest.hexdigest()))
                size += len(ids)
                if size >= RESULT_BYTES or i == len(batch):
                    coded = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.string()))]
                    own = batch.slice(first, i - first).columns[1:]
                    yield pa.RecordBatch.from_arrays([*own, *coded], names=[*names, *(a.split()[0] for a in added)])
                    rows, first, size = [], i, 0

    schema = StructType([StructField(n, f.dataType) for n, f in zip(names, kept)])
    for a in added:
        schema = schema.add(*a.split())
    return docs.select("text", *[F.col(f"`{f.name}`") for f in kept]).mapInArrow(code, schema)


def document_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they decode to."""
    path = vocabulary or tokenizer_path("word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = decode_texts(encode_texts(docs, path).drop("text"), path)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
