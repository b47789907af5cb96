"""URL filter: host and path rules looked up by digest in a memory-mapped sorted array.

``write_rules`` lays the rules out in one file: sorted 64-bit xxhash digests, then
the full rule strings. Spark hands the file to every executor (and to those that
replace lost ones), where tasks map it into memory, so only the pages that are
probed are read and all tasks of a machine share them. For each URL the possible
rules (every parent domain with every prefix of the path that has the length of
some rule) are hashed and searched by vectorised binary search; a hit counts only
if the stored string is equal, so colliding digests do no harm.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.session import fresh_dir
from tallyho.sources.tables import read_table


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


# Rules of the crawl: what the registry allows and blocks.
CRAWL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def pack_rules(rules: Iterable[UrlRule]) -> bytes:
    """The rule file: a JSON header line, sorted digests, string offsets, verdicts, strings.

    A rule given twice counts once; with different verdicts it is an error."""
    verdicts: dict[bytes, str] = {}
    for verdict, host, path in rules:
        if verdicts.setdefault(f"{host}{path}".encode(), verdict) != verdict:
            raise ValueError(f"both allowed and blocked: {host}{path}")
    order = sorted(verdicts, key=lambda k: (xxhash.xxh64_intdigest(k), k))
    digests = np.array([xxhash.xxh64_intdigest(k) for k in order], "<u8")
    offsets = np.cumsum([0, *map(len, order)]).astype("<u8")
    blocked = np.array([verdicts[k] == "block" for k in order], "u1")
    header = {"n": len(order), "path_lengths": sorted({len(path.encode()) for _, _, path in rules}), "labels": sorted({host.count(".") + 1 for _, host, _ in rules}, reverse=True)}
    return json.dumps(header).encode().ljust(1023) + b"\n" + digests.tobytes() + offsets.tobytes() + blocked.tobytes() + b"".join(order)


def write_rules(spark: SparkSession, rules: Iterable[UrlRule]) -> str:
    """Put the rule file into the shared folder and hand it to the executors; returns its name there."""
    content = pack_rules(tuple(rules))
    name = f"url-rules-{hashlib.sha256(content).hexdigest()[:32]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{fresh_dir(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    if name not in {f.rsplit("/", 1)[-1] for f in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(path.toString())
    return name


class RuleFile:
    """A mapped rule file."""

    def __init__(self, path: str) -> None:
        self.data = np.memmap(path, np.uint8, "r")
        header = json.loads(self.data[:1024].tobytes())
        n, at = header["n"], 1024
        self.path_lengths, self.labels = header["path_lengths"], header["labels"]
        self.digests = self.data[at : at + 8 * n].view("<u8")
        self.offsets = self.data[at + 8 * n : at + 16 * n + 8].view("<u8")
        self.blocked = self.data[at + 16 * n + 8 : at + 17 * n + 8]
        self.strings = self.data[at + 17 * n + 8 :]

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The place of each key among the rules, -1 for those that are no rule."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(keys), -1)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted) if len(self.digests) else ():
            k = at[i]
            while k < len(self.digests) and self.digests[k] == wanted[i]:  # equal digests lie side by side
                if self.strings[self.offsets[k] : self.offsets[k + 1]].tobytes() == keys[i]:
                    found[i] = k
                    break
                k += 1
        return found


def _candidates(host: bytes, path: bytes, listed: RuleFile) -> list[bytes]:
    """Every rule that could fit, most specific host first: parents of the host with as many labels as some rule."""
    if not host or not listed.labels:
        return []
    labels = host.rsplit(b".", listed.labels[0])
    parents = [b".".join(labels[-n:]) for n in listed.labels if n <= len(labels)]
    return [parent + path[:n] for parent in parents for n in listed.path_lengths if n <= len(path)]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], unlisted: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits the ``url`` column best, and the ``verdict``.

    The longest fitting rule wins; of equally long ones that with the longer host. Without a fitting
    rule ``rule`` is null and the verdict is ``unlisted``: a list of digests only knows what it
    holds. Null URLs and those without ``://`` have an empty host and path and fit no rule.
    Columns of ``pages`` with these four names are replaced; repeated rows are judged alike.
    """
    name = write_rules(pages.sparkSession, rules)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judged(host: pa.Array, path: pa.Array) -> pa.Array:
        listed = RuleFile(SparkFiles.get(name))
        keys, of = [], []
        for i, (h, p) in enumerate(zip(host.cast(pa.binary()).to_pylist(), path.cast(pa.binary()).to_pylist())):
            own = _candidates(h, p, listed)
            keys += own
            of += [i] * len(own)
        best: dict[int, int] = {}
        found = listed.find(keys)
        for j in np.flatnonzero(found >= 0):
            if of[j] not in best or len(keys[j]) > len(keys[best[of[j]]]):
                best[of[j]] = j
        rows = [best.get(i) for i in range(len(host))]
        rule = pa.array([None if j is None else keys[j].decode() for j in rows], pa.string())
        verdict = pa.array([unlisted if j is None else ("allow", "block")[listed.blocked[found[j]]] for j in rows], pa.string())
        return pa.StructArray.from_arrays([rule, verdict], names=["rule", "verdict"])

    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    return parts.withColumn("rule", judged("host", "path")).withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host, path, fitting rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
