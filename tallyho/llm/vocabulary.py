"""Byte-pair vocabularies: the file's symbols, merges and how it splits a text.

Files are those of the ``tokenizers`` library (JSON, model type BPE). Its own
normalizer and splitter define a text's pre-tokens; for the characters in
``_COMMON``, whose classes are the same in every Unicode version in use, the same
patterns run in the faster ``regex`` module.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# The split pattern that the byte-level pre-tokenizer documents.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SEGMENT_CHARS = 1 << 16

_COMMON = regex.compile("[\x00-԰Ḁ-‧ぁ-ゖァ-ヺ一-龥가-힣\U0001f600-\U0001f64f]*")
_NO_COMPOSITION = regex.compile("[\x00-įı-ɏ‐-‧]*")
_SEGMENT_END = regex.compile(r"\S(?=\s)")
_SPACES = regex.compile(r"\s\s")
_SPACED_WORD = regex.compile(r"\s*\S+|\s+")


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself if it
    is printable, else the next character from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """One tokenizer file. ``merges`` are (left id, right id, merged id) in rank order."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.added.items()]}
        self.joins_bytes = (spec["decoder"] or {}).get("type") == "ByteLevel"
        suffix = model["end_of_word_suffix"] or ""
        self.byte_ids = [self.ids[c] for c in byte_symbols()]
        self.last_byte_ids = [self.ids[c + suffix] for c in byte_symbols()]
        self._library = Tokenizer.from_file(path)
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._folds = spec["normalizer"] is not None
        splitters = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self._split = regex.compile(splitters[0].get("pattern", {}).get("Regex", BYTE_LEVEL_PATTERN))
        self._byte_of = {c: b for b, c in enumerate(byte_symbols())}

    def _library_pieces(self, text: str) -> list[str]:
        split = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(self._byte_of.__getitem__, piece)).decode("utf-8", "surrogateescape") for piece, _ in split]

    def chunks(self, text: str) -> Iterator[int | list[str]]:
        """The text as words with the white space before them, in lists of bounded length, and the
        ids of added tokens in it. Every pattern splits before white space, so that each word
        can be split into pre-tokens by itself."""
        for i, part in enumerate(self._special.split(text) if self._special else [text]):
            if i % 2:
                yield self.added[part]
                continue
            at = 0
            while at < len(part):
                end = _SEGMENT_END.search(part, at + SEGMENT_CHARS)
                segment = part[at : end.end() if end else len(part)]
                at += len(segment)
                if _SPACES.search(segment):
                    yield _SPACED_WORD.findall(segment)
                else:
                    first, *rest = segment.split(" ")
                    yield [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]

    def pieces(self, word: str) -> list[str]:
        """The pre-tokens of a word and the white space before it."""
        if self._folds:
            word = word.lower() if _NO_COMPOSITION.fullmatch(word) else self._library.normalizer.normalize_str(word)
        return self._split.findall(word) if _COMMON.fullmatch(word) else self._library_pieces(word)

    def symbols(self, piece: str) -> list[int]:
        """The ids of a pre-token's bytes, the last one marked as the end of a word if the file does so."""
        data = piece.encode("utf-8", "surrogateescape")
        return [*map(self.byte_ids.__getitem__, data[:-1]), self.last_byte_ids[data[-1]]]


@lru_cache(maxsize=4)
def load(path: str) -> Vocabulary:
    """The vocabulary of a file, read once in each Python process."""
    return Vocabulary(path)
