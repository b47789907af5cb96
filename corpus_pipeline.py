"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and returns a
DataFrame that is written as Parquet and read again as the next step's ``docs``, so a
failed run can go on from the last step written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.bpe_stream import code_texts
from tallyho.llm.line_runs import remove_repeated_lines
from tallyho.llm.mixing import mix_documents
from tallyho.llm.near_duplicates import drop_near_duplicates
from tallyho.llm.quality import keep_good_documents
from tallyho.llm.storage import saved
from tallyho.llm.vocabulary import tokenizer_path
from tallyho.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated lines; those of which nothing is left go."""
    cut = remove_repeated_lines(docs)
    return cut.where(F.length(F.trim("text")) > 0).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mix_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, packed, and the digest of the text that they decode to."""
    return code_texts(docs.drop("n_chars"), tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("MinHash near-dedup", distinct_documents),
    ("mixing sources to target weights", mixed_documents),
    ("BPE encoding and decoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
