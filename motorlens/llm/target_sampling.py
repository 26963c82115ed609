"""Drawing the documents that resemble a target collection, by importance resampling over hashed word runs.

Every run of words is a feature, told by the CRC-32 of its bytes. A document is read once: the running checksums of
its words, joined by single spaces, give the checksum of any run. How much more often a bucket of features occurs in the
target than in the corpus is its gain; a document's weight is the sum of its features' gains. Adding Gumbel noise to the
weights and keeping the highest sums draws documents without replacement, in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.checksums import between, running_checksums
from motorlens.llm.ranking import numbered
from motorlens.llm.words import ALNUM, Words, bound_batches, find_words, lists, slices
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet
from motorlens.sources.tables import read_table


def run_checksums(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and checksum of every run of 1 to ``longest`` words joined by single spaces, text by text."""
    data = words.data.tobytes()
    pieces = (data[a:b] for a, b in zip(words.starts.tolist(), words.ends.tolist(), strict=True))
    running = running_checksums(chain.from_iterable(zip(repeat(b" "), pieces)))
    before, after = running[0::2], running[1::2]
    ends = np.cumsum(words.ends - words.starts + 1)
    starts = ends - (words.ends - words.starts)
    text, texts, found = words.text_of, [], []
    for n in range(1, longest + 1):
        first = np.arange(max(0, len(text) - n + 1))
        first = first[text[first] == text[first + n - 1]]
        last = first + n - 1
        texts.append(text[first])
        found.append(between(before[first], after[last], ends[last] - starts[first]))
    text, found = np.concatenate(texts), np.concatenate(found)
    order = np.argsort(text, kind="stable") if longest > 1 else slice(None)
    return text[order], found[order]


def _bucketed(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALNUM, lower=True)
            text, crc = run_checksums(words, longest)
            features = lists((crc % np.uint32(buckets)).astype(np.int32), np.bincount(text, minlength=batch.num_rows), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), features], ["doc_id", "n_words", "features"])

    return run


def _weighed(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            counts = features.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.append(0, np.cumsum(gains[features.flatten().to_numpy()]))
            ends = np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(counts), pa.array(sums[ends] - sums[ends - counts])],
                ["doc_id", "n_words", "n_features", "weight"])

    return run


def _bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; at most that many rows reach the driver."""
    counts = np.zeros(buckets)
    for bucket, count in featured.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = count
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    ratio = (target + 1) * (corpus.sum() + len(corpus)) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def rank_for_target(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
                    least_words: int = 20, seed: int = 2024) -> DataFrame:
    """A row for each document: ``doc_id``, ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank`` from 1.

    Both tables need a ``text``; other columns are not looked at. Words are letters and digits, with A-Z lower-cased; features
    are all runs of 1 to ``longest`` words, repeats counted. Of the documents with ``least_words`` words or more, those with
    the highest scores are drawn, ``percent`` of them, rounded down; ties go to the smaller ``doc_id``. The noise in
    a score comes from ``seed`` and ``doc_id`` alone, so the same documents give the same draw.

    A null text has no words and weight 0. Every row counts as a document of its own, repeated rows too. A null ``doc_id``
    counts as an empty one and loses ties. An empty target draws the documents that are least like the rest.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long"
    featured = documents.select("doc_id", "text").mapInArrow(_bucketed(longest, buckets), f"{schema}, features array<int>")
    featured = write_parquet(featured, scratch_path(spark, "features"))
    wanted = target.select(F.lit(0).alias("doc_id"), "text").mapInArrow(_bucketed(longest, buckets), "doc_id int, n_words long, features array<int>")
    gains = bucket_gains(_bucket_counts(featured, buckets), _bucket_counts(wanted, buckets))
    weighed = featured.mapInArrow(_weighed(gains), f"{schema}, n_features long, weight long")

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = weighed.withColumns({"score": F.col("weight") + noise, "eligible": F.col("n_words") >= least_words})
    ranked = numbered(scored, F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"))
    places = ranked.where("eligible").count() * percent // 100
    rank = F.when(F.col("number") < places, F.col("number") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws the tenth of all documents that is most like the benchmark texts, with every document's weight and score."""
    return rank_for_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
