"""Toxic passages: stretches of words that speak more for toxic than for clean documents.

Every word, and every start of a word, gets log-odds from labelled documents, shrunk by a Dirichlet prior. A
linear scan finds all segments of a text whose summed scores are maximal. How often clean text reaches such
scores by chance follows an extreme-value law; its tail gives the odds that the document is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.lookup import hash_table, look_up
from motorlens.llm.words import ALNUM, Words, find_words, hash_words, mix, slices
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet
from motorlens.sources.tables import read_table

#: Lengths of word starts in bytes, so that inflected forms share evidence.
STARTS = (4, 5, 6)
#: What a word without evidence takes off a segment's score.
DROP = 0.1


def _features(words: Words) -> list[np.ndarray]:
    """A key for each word, then one for each length of its start (0 if the word is not longer)."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))[words.starts]
    size = words.ends - words.starts
    return [hash_words(words) | np.uint64(1), *(np.where(size > n, mix((eight & np.uint64((1 << (8 * n)) - 1)) + np.uint64(n << 56)) | np.uint64(1), np.uint64(0)) for n in STARTS)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = find_words(batch.column("text"), ALNUM, lower=True)
        text = np.tile(words.text_of, 1 + len(STARTS))
        keys = np.concatenate(_features(words))
        order = np.lexsort((text, keys))
        keys, text = keys[order], text[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)] & (keys != 0)
        keys, text = keys[new], text[new]
        toxic = batch.column("toxic").to_numpy()[text]
        known, at = np.unique(keys, return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(np.bincount(at, toxic, len(known)).astype(np.int64)), pa.array(np.bincount(at, 1 - toxic, len(known)).astype(np.int64))], ["feature", "toxic", "clean"])


def _word_scores(words: Words, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    best = np.zeros(len(words.starts), np.float32)
    for keys in _features(words):
        best = np.maximum(best, look_up(table, np.maximum(keys, np.uint64(1)))[0])
    return np.where(best > 0, best, np.float32(-DROP)).astype(np.float64)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments of a sequence of scores: start, end (exclusive) and sum, in one pass.

    A segment is maximal if no part and no extension of it has a greater sum, and it lies in no such segment.
    """
    total = np.append(0.0, np.cumsum(scores))
    found: list[tuple[int, int, int]] = []  # start, end, and the last segment before that starts at a lower total
    for at in np.flatnonzero(scores > 0):
        start, end, j = int(at), int(at) + 1, len(found) - 1
        while True:
            while j >= 0 and total[found[j][0]] >= total[start]:
                j = found[j][2]
            if j < 0 or total[found[j][1]] >= total[end]:
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
            j = before
        found.append((start, end, j))
    return [(a, b, float(total[b] - total[a])) for a, b, _ in found]


def chance(sums: np.ndarray, size: int, rate: float) -> float:
    """How likely clean text of ``size`` words has segments with such sums: the least over the r highest of them, r = 1, 2, ...

    The sum of the r highest, scaled by ``rate``, beyond r * log(size), has the tail exp(-x) x^(r-1) / (r! (r-1)!); for r tests the
    chance is doubled r times.
    """
    best, x, log_factor = 1.0, 0.0, 0.0
    for r, value in enumerate(np.sort(sums)[::-1], 1):
        x += rate * value - np.log(max(size, 1))
        log_factor += np.log(r) + np.log(max(r - 1, 1))
        if x > r:
            best = min(best, float(np.exp(r * np.log(2) - x + (r - 1) * np.log(x) - log_factor)))
    return best


def _score(shared, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rate, prior = shared.value
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALNUM, lower=True)
            scores = _word_scores(words, table)
            likely, passages = np.full(batch.num_rows, prior), [[] for _ in range(batch.num_rows)]
            for t in np.unique(words.text_of[scores > 0]):
                segments = maximal_segments(scores[words.first[t] : words.first[t + 1]])
                p = chance(np.array([s for *_, s in segments]), words.counts[t], rate)
                likely[t] = prior / (prior + (1 - prior) * p)
                passages[t] = [{"start": a, "end": b, "score": s} for a, b, s in segments if rate * s > np.log(words.counts[t])]
            new = {"score": pa.array(likely), "passages": pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))}
            yield pa.RecordBatch.from_arrays([new.get(n) if n in new else batch.column(n) for n in names], names)

    return run


def _tally(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score, n = np.unique(_word_scores(find_words(batch.column("text"), ALNUM, lower=True), shared.value).round(1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(score), pa.array(n)], ["score", "n"])

    return run


def _growth_rate(score: np.ndarray, share: np.ndarray) -> float:
    """The positive root of sum(share * exp(rate * score)) = 1."""
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (rate, high) if np.sum(share * np.exp(rate * score)) < 1 else (low, rate)
    return low


def score_toxicity(documents: DataFrame, labels: DataFrame, train_chars: int = 100_000_000, prior_texts: float = 20.0, least_z: float = 4.0) -> DataFrame:
    """Adds ``score``, the chance that a document is toxic, and its toxic ``passages`` (word numbers, end exclusive, and score).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); only texts are looked at beside it. About ``train_chars`` characters of labelled
    documents, chosen by a hash of the id, teach the model, which bounds its size; equal texts count once, and a quarter of them
    serves to measure what chance does. Words
    and word starts count as evidence if a likelihood-ratio test puts them ``least_z`` standard deviations above what chance
    gives toxic texts. Words are runs of letters and digits in lower case. A text without evidence, also an empty or null one, scores the share of toxic
    documents; so do all if the labels lack one of the two classes. Equal rows get equal scores. Other columns
    pass through, but for those with the names of new columns, which are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("score", "passages")
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    size = documents.select("doc_id", F.length("text").alias("size")).join(labels, "doc_id").agg(F.sum("size")).first()[0] or 0
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1.0, train_chars / max(size, 1)) * 1_000_000
    taught = documents.where(part).select("doc_id", "text").join(labels, "doc_id")
    taught = taught.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    taught = write_parquet(taught, scratch_path(spark, "labelled"))
    unseen = F.pmod("key", F.lit(4)) == 0  # chance is measured on texts that the evidence does not come from
    tried, taught = taught.where(unseen & F.expr("toxic = 0")).select("text"), taught.where(~unseen).select("text", "toxic")
    n_toxic, n = taught.agg(F.sum("toxic"), F.count("*")).first()
    n_toxic, n_clean = n_toxic or 0, n - (n_toxic or 0)
    prior = (n_toxic + 1) / (n + 2)
    table, rate = hash_table(np.empty(0, np.uint64), np.empty(0)), 1.0
    if n_toxic and n_clean:
        counts = taught.mapInArrow(_count, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
        own = F.lit(prior_texts) * (F.col("t") + F.col("c")) / n
        counts = counts.withColumns({"a": F.col("t") + own, "b": F.col("c") + own})
        odds = F.log(F.col("a") / (n_toxic + prior_texts - F.col("a"))) - F.log(F.col("b") / (n_clean + prior_texts - F.col("b")))
        expected = (F.col("t") + F.col("c")) * (n_toxic / n)
        surprise = F.col("t") * F.log(F.col("t") / expected) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (F.col("t") + F.col("c") - expected))).otherwise(0)
        evidence = counts.where((F.col("t") > expected) & (2 * surprise > least_z**2)).select("feature", odds.alias("odds")).where("odds > 0").toArrow()
        table = hash_table(evidence.column("feature").to_numpy().view(np.uint64), evidence.column("odds").to_numpy())
        tally = tried.mapInArrow(_tally(spark.sparkContext.broadcast(table)), "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toArrow()
        score, count = (tally.column(k).to_numpy() for k in ("score", "n"))
        score, count = np.append(score, evidence.column("odds").to_numpy().max(initial=1.0)), np.append(count, 1)  # one more word with the strongest evidence
        rate = _growth_rate(score, count / count.sum())
    names = [*documents.columns, "score", "passages"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema), "score double", "passages array<struct<start: int, end: int, score: double>>"])
    return documents.mapInArrow(_score(spark.sparkContext.broadcast((table, rate, prior)), names), schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned without the third of ids that is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
