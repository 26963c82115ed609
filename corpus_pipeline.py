"""From raw documents to a training mix: a chain of stages, each stored before the next one reads it.

Every stage takes any table with ``doc_id``, ``text``, ``lang`` and ``source``, and treats it alike: a null ``doc_id`` is a
document as any other, columns of any other name pass through unchanged, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.contamination import find_passages, remove_passages
from motorlens.llm.mixing import mix_sources, mixed_texts
from motorlens.llm.near_copies import first_copies
from motorlens.llm.quality_model import good_documents
from motorlens.llm.repeats import remove_repeats
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet
from motorlens.sources.tables import read_table


def _with_new_texts(docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Gives ``rewrite`` the ids and texts, the other columns in one, and puts back together what it returns.

    Documents without a word left are dropped; ``n_chars``, where there is one, is the length of the new text.
    """
    names = [c for c in docs.columns if c not in ("doc_id", "text")]
    new = rewrite(docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *(F.col(f"`{c}`") for c in names)).alias("others")))
    columns = {c: F.col("others").getField(c) for c in names} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in names:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return new.where(r"text rlike '[^\\x20\\x09-\\x0D]'").select(*(columns[c].alias(c) for c in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model of trusted text finds too unlikely, those without text among them. Repeated rows stay."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each class of near copies: that with the smallest id, one without an id only if none has one."""
    return first_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages that documents with smaller ids hold. Documents without an id rank last and keep what they share."""
    return _with_new_texts(docs, remove_repeats)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages of benchmark items."""
    return _with_new_texts(docs, lambda texts: remove_passages(find_passages(texts, read_table(spark, sf_dir, "benchmark"))))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: pieces of texts with their positions, sources weighted to their targets. Repeated rows count once."""
    return mixed_texts(docs, mix_sources(docs)[1])


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_first_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmarks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), scratch_path(spark, name.replace(" ", "-")))
    return docs
