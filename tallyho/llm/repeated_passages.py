"""Removal of passages that repeat across documents, located by Aho-Corasick automata.

1. Sample phrases: in every window of ``WINDOW`` words the phrase of ``PHRASE`` words with the
   least hash. Documents that share a window sample the same phrase from it.
2. Confirm recurring phrases: those that several documents sample. Consecutive windows with
   one phrase form a stretch; a stretch found whole in an earlier document is settled here.
3. Compile the other recurring phrases into automata, in shards of bounded size that belong to
   some documents each, and stream those documents through to locate every occurrence.
4. Check the windows around each occurrence exactly: a window goes if an earlier document holds it.

Work grows with the text, since a document only meets the automaton of its shard. Frequent passages
are combined before they are shuffled, and no step gathers the documents of a passage.
Texts are compressed while they travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import words as W
from tallyho.llm.storage import saved
from tallyho.sources.tables import read_table

WINDOW = 50
PHRASE = 8
SHARD_PHRASES = 4000


def _stretches(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, first window, last window) of each run of windows that sample one phrase."""
    least = W.sliding_min(W.windows(hashes, PHRASE), WINDOW - PHRASE + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.append(first[1:], len(least)) - 1


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for i, data in enumerate(W.byte_views(batch.column("text"))):
            hashes = W.words(data)[0] if data is not None else ()
            if len(hashes) >= WINDOW:
                phrase, first, last = _stretches(hashes)
                parts.append((np.full(len(first), i), phrase, W.spans(hashes, first, last + WINDOW), first, last))
        if parts:
            row, phrase, stretch, first, last = map(np.concatenate, zip(*parts))
            own = batch.select(["at", "version"]).take(pa.array(row))
            longs = [pa.array(x.view(np.int64)) for x in (phrase, stretch)] + [pa.array(x.astype(np.int32)) for x in (first, last)]
            yield pa.RecordBatch.from_arrays([*own.columns, *longs], names=["at", "version", "phrase", "stretch", "first", "last"])


def _unpacked(packed: pa.Array) -> list[np.ndarray]:
    unzip = zstandard.ZstdDecompressor()
    return [np.frombuffer(unzip.decompress(p), np.uint8) if p else np.zeros(0, np.uint8) for p in packed.to_pylist()]


def _spaced(data: np.ndarray) -> bytes:
    return b" " + b" ".join(data.tobytes().split()) + b" "


def _open_windows(hashes: np.ndarray, places: list[dict]) -> np.ndarray:
    """Which windows no earlier document is known to hold."""
    still = np.ones(len(hashes) - WINDOW + 1, bool)
    for p in places:
        if p["whole"]:
            still[p["first"] : p["last"] + 1] = False
    return still


def _locate(shard: list[tuple]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(at, version, window hashes) around each occurrence of the shard's phrases in its documents."""
    automaton = ahocorasick.Automaton()
    for _, _, data, places, (hashes, starts, ends) in shard:
        sampled = W.windows(hashes, PHRASE)
        for p in places:
            if not p["whole"]:
                near = sampled[p["first"] : p["last"] + WINDOW - PHRASE + 1]
                i = p["first"] + int(np.argmin(near))
                automaton.add_word(_spaced(data[starts[i] : ends[i + PHRASE - 1]]).decode("latin-1"), True)
    if not len(automaton):
        return
    automaton.make_automaton()
    for at, version, data, places, (hashes, _, _) in shard:
        text = _spaced(data)
        ends = np.fromiter((end for end, _ in automaton.iter(text.decode("latin-1"))), np.int64)
        if len(ends):
            spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
            phrase = np.searchsorted(spaces, ends) - PHRASE  # its first word
            around = np.zeros(len(hashes) - WINDOW + 2, np.int64)
            np.add.at(around, np.maximum(phrase + PHRASE - WINDOW, 0), 1)
            np.subtract.at(around, np.minimum(phrase, len(hashes) - WINDOW) + 1, 1)
            found = (np.cumsum(around[:-1]) > 0) & _open_windows(hashes, places)
            yield at, version, np.unique(W.windows(hashes, WINDOW)[found])


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result(shard: list[tuple]) -> pa.RecordBatch:
        rows = list(_locate(shard))
        windows = pa.array([w.view(np.int64) for _, _, w in rows], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)] + [windows], names=["at", "version", "windows"])

    shard, phrases = [], 0
    for batch in batches:
        for i, data in enumerate(_unpacked(batch.column("packed"))):
            places = batch.column("places")[i].as_py()
            shard.append((batch.column("at")[i].as_py(), batch.column("version")[i].as_py(), data, places, W.words(data)))
            phrases += len(places)
            if phrases >= SHARD_PHRASES:
                yield result(shard)
                shard, phrases = [], 0
    if shard:
        yield result(shard)


_RESULT = "struct<n_words: long, removed: array<struct<first: int, end: int>>, kept_text: string>"


def _cut(packed: pa.Array, places: pa.Array, windows: pa.Array) -> pa.Array:
    rows = []
    for data, own, gone in zip(_unpacked(packed), places, windows):
        hashes = W.words(data)[0]
        held = np.zeros(len(hashes), bool)
        if len(hashes) >= WINDOW and (own.is_valid or gone.is_valid):
            marked = ~_open_windows(hashes, own.as_py() or [])
            if gone.is_valid:
                marked |= np.isin(W.windows(hashes, WINDOW), gone.values.to_numpy().view(np.uint64))
            held = W.covered(marked, WINDOW, len(hashes))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], held, [False]]).astype(np.int8)))
        words = data.tobytes().split()
        kept = words if not len(edges) else [w for w, out in zip(words, held.tolist()) if not out]
        spans = [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        rows.append({"n_words": len(hashes), "removed": spans, "kept_text": b" ".join(kept).decode()})
    span = pa.struct([("first", pa.int32()), ("end", pa.int32())])
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("removed", pa.list_(span)), ("kept_text", pa.string())]))


def _pack(texts: pa.Array) -> pa.Array:
    zipper = zstandard.ZstdCompressor(level=3)
    return pa.array([None if data is None else zipper.compress(data.tobytes()) for data in W.byte_views(texts)], pa.binary())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, removed, kept_text) for each row of ``docs`` (doc_id, text).

    Words covered by a window of ``WINDOW`` words that also starts in a document with a smaller
    doc_id are removed: ``removed`` has their ranges of word positions, ``kept_text`` the other words
    joined by single spaces. Windows are judged on the texts as given. Null and empty texts have no
    words. Documents without doc_id come after all others, as one document. Rows that repeat a doc_id count
    as one document, so that none of them loses words to the others.
    """
    last = (1 << 63) - 1
    pack, cut = F.arrow_udf(_pack, "binary"), F.arrow_udf(_cut, _RESULT)
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(last)).alias("at"), F.xxhash64("text").alias("version"))
    sampled = saved(keyed.select("at", "version", "text").mapInArrow(_sampled, "at long, version long, phrase long, stretch long, first int, last int"), "passage-phrases")
    recurring = sampled.groupBy("phrase").agg(F.min("at").alias("low"), F.max("at").alias("high")).where("low < high").select("phrase")
    recurring = sampled.join(recurring, "phrase")
    earliest = recurring.groupBy("stretch").agg(F.min("at").alias("earliest"))
    place = F.struct("first", "last", (F.col("earliest") < F.col("at")).alias("whole")).alias("place")
    places = recurring.join(earliest, "stretch").select("at", "version", place)
    places = saved(places.groupBy("at", "version").agg(F.collect_set("place").alias("places")), "passage-places")

    texts = keyed.select("doc_id", "at", "version", pack("text").alias("packed"))
    open_places = places.where(F.exists("places", lambda p: ~p["whole"]))
    shards = texts.join(open_places, ["at", "version"]).select("at", "version", "packed", "places")
    located = saved(shards.mapInArrow(_located, "at long, version long, windows array<long>"), "passage-windows")
    windows = located.select("at", "version", F.explode("windows").alias("window"))
    first = windows.groupBy("window").agg(F.min("at").alias("low"), F.max("at").alias("high")).where("low < high")
    later = windows.join(first, "window").where("low < at").groupBy("at", "version").agg(F.collect_set("window").alias("windows"))

    found = places.join(later, ["at", "version"], "left")
    return texts.join(found, ["at", "version"], "left").select("doc_id", cut("packed", "places", "windows").alias("cut")).select("doc_id", "cut.*")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat earlier documents, and the digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
