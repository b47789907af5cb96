"""Token counts by merging many pre-tokens at once in ragged numpy arrays.

Each round looks up the lowest-rank pair of every sequence and merges all its
places at once. That equals merging one pair at a time, because a merged symbol
only takes part in later ranks. What is left are the tokens. Counts of words
seen before are kept in a table of bounded size, so only new ones are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.vocabulary import Vocabulary, load, tokenizer_path
from tallyho.sources.tables import read_table

KNOWN_WORDS = 1 << 19
BATCH_WORDS = 1 << 17
BATCH_SYMBOLS = 1 << 18
_NONE = np.iinfo(np.int64).max


class MergeTable:
    """Ranks of symbol pairs, for arrays of pairs."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        table = np.array(merges, np.int64).reshape(-1, 3)
        keys = table[:, 0] << 32 | table[:, 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = table[:, 2]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], _NONE)


def merge_all(table: MergeTable, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many symbols each sequence has once no pair can be merged. ``symbols`` holds the
    sequences one after another; none may be empty."""
    counts = np.array(lengths, np.int64)
    if not len(counts) or not len(table.keys):
        return counts
    of = np.repeat(np.arange(len(counts)), counts)
    ranks = np.full(len(symbols), _NONE)
    joined = np.flatnonzero(of[1:] == of[:-1])
    ranks[joined] = table.ranks(symbols[joined], symbols[joined + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        lowest = np.minimum.reduceat(ranks, starts)
        each = np.repeat(lowest, np.diff(np.concatenate([starts, [len(of)]])))
        active = each < _NONE
        if not active.all():  # finished sequences leave the arrays
            symbols, of, ranks, each = symbols[active], of[active], ranks[active], each[active]
            if not len(symbols):
                break
        hit = np.flatnonzero(ranks == each)
        run = np.concatenate([[0], np.cumsum(np.diff(hit) != 1)])  # in a run such as aaaa, every other place
        first = np.flatnonzero(np.concatenate([[True], np.diff(run) > 0]))
        hit = hit[(np.arange(len(hit)) - first[run]) % 2 == 0]
        symbols[hit] = table.merged[ranks[hit]]
        np.subtract.at(counts, of[hit], 1)
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        place = np.cumsum(keep) - 1
        symbols, of, ranks = symbols[keep], of[keep], ranks[keep]
        changed = np.concatenate([place[hit], np.maximum(place[hit] - 1, 0)])
        ranks[changed] = _NONE
        pairs = changed[changed < len(of) - 1]
        pairs = pairs[of[pairs] == of[pairs + 1]]
        ranks[pairs] = table.ranks(symbols[pairs], symbols[pairs + 1])
    return counts


class TokenCounter:
    """Counts tokens of texts as the vocabulary's own library does."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.table = MergeTable(vocabulary.merges)
        self.known: dict[str, int] = {}

    def _learn(self, words: Iterable[str]) -> None:
        """Merge the pre-tokens of words that are not in the table yet, many at a time."""
        batch: list[str] = []
        pieces: list[int] = []
        symbols: list[int] = []
        lengths: list[int] = []

        def merge() -> None:
            if batch:
                counts = merge_all(self.table, np.array(symbols, np.int64), np.array(lengths, np.int64))
                ends = np.cumsum(pieces)
                total = np.concatenate([[0], np.cumsum(counts)])
                self.known.update(zip(batch, (total[ends] - total[ends - pieces]).tolist()))
            for held in (batch, pieces, symbols, lengths):
                held.clear()

        for word in words:
            own = [self.vocabulary.symbols(piece) for piece in self.vocabulary.pieces(word)]
            batch.append(word)
            pieces.append(len(own))
            for piece in own:
                symbols.extend(piece)
                lengths.append(len(piece))
            if len(symbols) >= BATCH_SYMBOLS:
                merge()
        merge()

    def _counted(self, texts: list[list[list[str]]]) -> Iterator[int]:
        """Tokens of each text's lists of words."""
        new = {word for parts in texts for part in parts for word in part if word not in self.known}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = {word for parts in texts for part in parts for word in part}
        self._learn(new)
        for parts in texts:
            yield sum(sum(map(self.known.__getitem__, part)) for part in parts)

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Tokens of each text; none for null. New words of many texts are merged together."""
        waiting: list[list[list[str]]] = []
        added: list[int] = []
        words = 0
        for text in texts:
            waiting.append([])
            added.append(0)
            for part in self.vocabulary.chunks(text or ""):
                if isinstance(part, int):
                    added[-1] += 1
                    continue
                waiting[-1].append(part)
                words += len(part)
                if words >= BATCH_WORDS:
                    counts = list(self._counted(waiting))
                    yield from map(sum, zip(counts[:-1], added))
                    waiting, added, words = [[]], [added[-1] + counts[-1]], 0
        yield from map(sum, zip(self._counted(waiting), added))


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    return TokenCounter(load(path))


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in column ``output`` (replaced if there).

    ``vocabulary`` is a tokenizer file that every executor can open at this path. Null and
    empty texts have no tokens. Each text is counted whole, on its own row."""

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(counter(vocabulary).count(t.as_py() for t in texts), pa.int64())

    return docs.withColumn(output, tokens(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary or tokenizer_path("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
