"""Quality rules: counting rules and distance from what a language normally looks like.

Every text gets two histograms: its characters by class, and its words by common
function words. The histograms of a language's plain prose, summed, are that
language's reference. A text whose Jensen-Shannon distance from the nearest
reference exceeds a bound is rejected (tables, symbol noise, shouting, word salad).

What counts as plain prose is fixed and does not depend on the other texts, so that
tables, noise, shouting and repetition don't move a reference, however many there are.

References are a few numbers per language in ``COMMON_WORDS``, summed on the
executors, so their size does not depend on the corpus. Texts are then judged
where they lie: no shuffle, and memory is bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import words as W
from tallyho.sources.tables import read_table

# Frequent function words by language code.
COMMON_WORDS = {
    "en": "the of and to in is that for it with as was on are by this be at or from an a".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
    "fr": "de la le et les des en un une du que est pour qui dans par sur au avec pas plus il".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como".split(),
}

# Characters counted as symbols by the counting rules.
SYMBOLS = b"#*$%&|<>"

# Plain prose: the largest shares of its characters that are capitals, digits and symbols, and
# the least and largest share of its words that are common words of its language.
PROSE_CAPITALS, PROSE_DIGITS, PROSE_SYMBOLS = 0.1, 0.1, 0.01
PROSE_COMMON_WORDS = 0.1, 0.6
# A longer text counts in its language's reference like one of so many words.
REFERENCE_WORDS = 1000

_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
_CLASSES = 8  # lower, upper, digit, white space, end marks, other marks, symbols, beyond ASCII


def _class_of_byte() -> np.ndarray:
    kinds = np.full(256, 5)
    kinds[0x80:] = 7
    for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,", b"", SYMBOLS + b"@=+~^_{}[]\\/")):
        kinds[list(members)] = kind
    return kinds


_KINDS = _class_of_byte()
_CONTINUATION = np.arange(256) & 0xC0 == 0x80
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_WORD_HASHES = np.array([W.words(np.frombuffer(w.encode(), np.uint8))[0][0] for w in _WORDS])
_WORD_ORDER = np.argsort(_WORD_HASHES)
_OWN_WORDS = {lang: np.isin(_WORDS, words) for lang, words in COMMON_WORDS.items()}


@dataclass(frozen=True)
class QualityLimits:
    """Bounds of the rules.

    ``min_words``, ``max_repeat_percent``: counting rules. ``class_distance`` and
    ``word_distance``: largest Jensen-Shannon distances (0 to 1) of a very long text from
    the nearest reference. A text of n words may lie further off by its allowance / sqrt(n),
    as histograms of few words vary more. Texts below ``min_class_chars`` characters or
    ``min_common_words`` words are not judged by that distance at all.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    class_distance: float = 0.14
    class_allowance: float = 0.8
    word_distance: float = 0.12
    word_allowance: float = 1.6
    min_class_chars: int = 150
    min_common_words: int = 60


def _histograms(data: np.ndarray, lower_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    by_byte = np.bincount(data, minlength=256)
    by_byte[_CONTINUATION] = 0
    classes = np.bincount(_KINDS, weights=by_byte, minlength=_CLASSES)
    at = np.searchsorted(_WORD_HASHES[_WORD_ORDER], lower_hashes)
    at[at == len(_WORDS)] = 0
    found = _WORD_ORDER[at[_WORD_HASHES[_WORD_ORDER][at] == lower_hashes]]
    common = np.bincount(found, minlength=len(_WORDS) + 1).astype(float)
    common[-1] = len(lower_hashes) - len(found)
    return classes, common


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, of the histogram ``p`` from each row of ``q``."""
    p = p / p.sum()
    q = q / q.sum(axis=1, keepdims=True)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _repeated_words(hashes: np.ndarray, window: int) -> int:
    """Number of words in windows that occur more than once."""
    windows = W.windows(hashes, window)
    if not len(windows):
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    return int(W.covered(times[which] > 1, window, len(hashes)).sum())


def _fails_counts(n_words: int, n_repeats: int, limits: QualityLimits) -> bool:
    return n_words < limits.min_words or 100 * n_repeats > limits.max_repeat_percent * n_words


def _is_prose(classes: np.ndarray, common: np.ndarray, lang: str) -> bool:
    _, capitals, digits, _, _, _, symbols, _ = classes / max(classes.sum(), 1)
    least, most = PROSE_COMMON_WORDS
    plain = capitals <= PROSE_CAPITALS and digits <= PROSE_DIGITS and symbols <= PROSE_SYMBOLS
    return bool(plain and least <= common[:-1][_OWN_WORDS[lang]].sum() / max(common.sum(), 1) <= most)


def language_references(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> dict[str, tuple[list[float], list[float]]]:
    """Character-class and common-word histograms of the plain prose of each language in ``COMMON_WORDS``.

    Texts that fail the counting rules or are too short to be judged by their words don't
    count. A language without plain prose has no reference.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {lang: np.zeros(_CLASSES + len(_WORDS) + 1) for lang in COMMON_WORDS}
        for batch in batches:
            for lang, data in zip(batch.column(0).to_pylist(), W.byte_views(batch.column(1))):
                if data is None:
                    continue
                classes, common = _histograms(data, W.words(data, lower=True)[0])
                n = int(common.sum())
                if n < limits.min_common_words or not _is_prose(classes, common, lang):
                    continue
                if not _fails_counts(n, _repeated_words(W.words(data)[0], limits.repeat_window), limits):
                    total[lang] += np.concatenate([classes, common]) * min(1, REFERENCE_WORDS / n)
        rows = [(lang, i, float(n)) for lang, row in total.items() for i, n in enumerate(row)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "bin", "n"])

    texts = docs.where(F.col("lang").isin(list(COMMON_WORDS))).select("lang", "text")
    bins = texts.mapInArrow(sums, "lang string, bin long, n double").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    rows = np.zeros((len(COMMON_WORDS), _CLASSES + len(_WORDS) + 1))
    order = {lang: i for i, lang in enumerate(COMMON_WORDS)}
    for row in bins.collect():  # languages times bins, both constants of this module
        rows[order[row.lang], row.bin] = row.n
    return {
        lang: (rows[i, :_CLASSES].tolist(), rows[i, _CLASSES:].tolist()) for lang, i in order.items() if rows[i].sum() > 0
    }


_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_distance double, word_distance double, base_failed boolean, kept boolean"
)


def _duplicate_lines(data: np.ndarray) -> int:
    seen: set[bytes] = set()
    repeated = 0
    for line in data.tobytes().split(b"\n"):
        if line.strip(b" \t\v\f\r"):
            repeated += line in seen
            seen.add(line)
    return repeated


def _measure(data: np.ndarray, judged: bool, classes: np.ndarray, common: np.ndarray, limits: QualityLimits) -> tuple:
    hashes, starts, ends = W.words(data)
    n = len(hashes)
    leading = np.concatenate([[0], np.cumsum(~_CONTINUATION[data])])
    repeats = _repeated_words(hashes, limits.repeat_window)
    failed = _fails_counts(n, repeats, limits)
    own_classes, own_common = _histograms(data, W.words(data, lower=True)[0])
    by_class = by_word = None
    if judged and len(classes) and own_classes.sum() >= limits.min_class_chars:
        by_class = float(js_distance(own_classes, classes).min())
    if judged and len(common) and n >= limits.min_common_words:
        by_word = float(js_distance(own_common, common).min())
    spread = 1 / np.sqrt(max(n, 1))
    far = (by_class or 0) > limits.class_distance + limits.class_allowance * spread
    far = far or (by_word or 0) > limits.word_distance + limits.word_allowance * spread
    return (
        n, int((leading[ends] - leading[starts]).sum()), int(_IS_SYMBOL[data].sum()), _duplicate_lines(data), repeats,
        by_class, by_word, failed, not (failed or bool(far)),
    )


def measure_quality(
    docs: DataFrame, limits: QualityLimits = QualityLimits(), output: str = "quality", references: dict | None = None
) -> DataFrame:
    """``docs`` with a struct column ``output``: the counts, distances and verdict of each text.

    Needs columns ``text`` and ``lang``; all others pass through, and one already named
    ``output`` is replaced. A null or empty text has no words and is not kept. Distances are null
    for short texts and for languages without a list of common words, which the distances then don't
    reject; all others are compared with every reference. Repeated rows are judged alike.
    """
    references = language_references(docs, limits) if references is None else references
    classes = np.array([r[0] for r in references.values()])
    common = np.array([r[1] for r in references.values()])
    schema = ", ".join(f.replace(" ", ": ", 1) for f in _MEASURES.split(", "))

    @F.arrow_udf(f"struct<{schema}>")
    def measures(text: pa.Array, lang: pa.Array) -> pa.Array:
        empty = np.zeros(0, np.uint8)
        rows = [
            _measure(empty if data is None else data, of is None or of in COMMON_WORDS, classes, common, limits)
            for data, of in zip(W.byte_views(text), lang.to_pylist())
        ]
        types = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
        fields = [pa.field(f.split()[0], types[f.split()[1]]) for f in _MEASURES.split(", ")]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], fields=fields)

    return docs.withColumn(output, measures(F.col("text"), F.col("lang")))


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with their columns unchanged."""
    verdict = "__quality_verdict"
    return measure_quality(docs, limits, output=verdict).where(F.col(verdict)["kept"]).drop(verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return measure_quality(docs).select("doc_id", "quality.*")
