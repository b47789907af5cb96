"""Small corpora made up for the tests, with odd rows: nulls, empty and long texts, copies, extra columns."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, hub long, at string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, lines: int = 3) -> str:
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    chosen = [rng.choice(vocabulary) for _ in range(n)]
    return "\n".join(" ".join(chosen[i::lines]) for i in range(lines))


def documents(spark):
    """Documents with shared passages, near copies, repeated lines, and every kind of odd row."""
    rng = random.Random(5)
    base = [prose(rng, rng.choice([5, 40, 120, 300])) for _ in range(40)]
    passage = prose(rng, 70, 1)
    texts = [*base, *(t + "\n" + passage + "\nAll rights reserved, every year." for t in base[:12])]
    texts += [re.sub(r"^\S+", "changed", t) for t in base[20:30]] + base[5:9]
    texts += [None, "", "   \n\t", "one", "De " * 300, "A\x85b é 日本 🙂\n" * 5, prose(rng, 30000, 9), passage, passage]
    rows = [(i, t, ("en", None, "xx")[i % 3], (None, "a", "b", "a", "a")[i % 5], len(t or ""), "x", 1, None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)
