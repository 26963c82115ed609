"""Documents whose texts are nearly the same: Jaccard similarity of their runs of five words.

Equal texts count as one. Texts that agree in a band of MinHash values are linked to the first text of the
band; a link is dropped as soon as the values compared so far make the wanted similarity too unlikely. What
stays linked forms clusters, cut into blocks of bounded size. Inside each pair of blocks, pairs are pruned
the same way and the rest are compared exactly. Blocks return counts and one link per text, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.components import connected_components
from motorlens.llm.words import Words, bound_batches, find_words, hash_runs, hash_words, mix, ranges, run_starts, slices
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet
from motorlens.sources.tables import read_table

BANDS, ROWS = 24, 5
#: MinHash values that are compared before the next look at the odds.
STEP = 12
FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every run of ``size`` words; a shorter text with words is one run."""
    hashes = hash_words(words)
    at = np.flatnonzero(run_starts(words, size))
    text, runs = [words.text_of[at]], [hash_runs(hashes, size)[at]]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            text.append(short)
            runs.append(hash_runs(hashes, n)[words.first[short]])
    text, runs = np.concatenate(text), np.concatenate(runs)
    order = np.argsort(text, kind="stable")
    return text[order], runs[order]


def _signatures(text: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and a row of MinHash values for each."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    out = np.empty((len(first), len(FACTORS)), np.uint32)
    if len(first):
        for i, factor in enumerate(FACTORS):
            out[:, i] = np.minimum.reduceat(runs * factor, first) >> np.uint64(32)
    return text[first], out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """How many of the first STEP, 2 * STEP, ... values must agree.

    With every similarity equally likely beforehand, the chance that it reaches the threshold after m of n values
    agreed is that of at most m successes in n + 1 draws at the threshold.
    """
    out = []
    for n in range(STEP, len(FACTORS) + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _likely(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs (a, b) of rows of the two signature tables may still reach the threshold."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, enough in enumerate(least):
        part = slice(i * STEP, (i + 1) * STEP)
        matches = matches + (left[a[alive], part] == right[b[alive], part]).sum(axis=1)
        keep = matches >= enough
        alive, matches = alive[keep], matches[keep]
    return alive


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, values = _signatures(*_shingles(find_words(batch.column("text")), size))
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(text)), pa.array([x.tobytes() for x in values], pa.binary())], ["key", "signature"])

    return run


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), len(FACTORS))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _signature_rows(batch.column("signature")).astype(np.uint64)
        for i in range(BANDS):
            band = np.full(batch.num_rows, i, np.uint64)
            for value in values[:, i * ROWS : (i + 1) * ROWS].T:
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + value)
            yield pa.RecordBatch.from_arrays([pa.array(band.view(np.int64)), batch.column("key")], ["band", "key"])


def _prune(least: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(batch.num_rows)
            keep = _likely(_signature_rows(batch.column("left")), _signature_rows(batch.column("right")), rows, rows, least)
            yield batch.select(["a", "b"]).take(pa.array(keep))

    return run


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of rows that follow each other and have equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        own = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((own[:, 1:] != own[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _compare(size: int, threshold: float, least: list[int]):
    """Counts the links of every text of a pair of blocks, and names the first text that it is linked with."""
    def pairs(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, runs = _shingles(find_words(group.column("text").combine_chunks()), size)
        order = np.lexsort((runs, text))
        text, runs = text[order], runs[order]
        new = np.append(True, (text[1:] != text[:-1]) | (runs[1:] != runs[:-1]))
        text, runs = text[new], runs[new]
        count = np.bincount(text, minlength=group.num_rows)
        first = np.cumsum(count) - count
        rows, signatures = _signatures(text, runs)
        table = np.zeros((group.num_rows, len(FACTORS)), np.uint32)
        table[rows] = signatures
        number = np.unique(runs, return_inverse=True)[1]
        inside, found_a, found_b = np.zeros(number.max() + 1, np.uint8), [], []
        home = group.column("home").to_numpy()
        other = np.arange(group.num_rows)
        same = group.column("low")[0] == group.column("high")[0]
        for x in range(group.num_rows):
            partners = other[x + 1 :] if same else other[home != home[x]] if home[x] == home[0] else other[:0]
            partners = partners[_likely(table, table, np.full(len(partners), x), partners, least)] if len(partners) else partners
            if not len(partners):
                continue
            own = number[first[x] : first[x] + count[x]]
            inside[own] = 1
            sizes = count[partners]
            shared = np.add.reduceat(inside[number[ranges(first[partners], sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64)
            inside[own] = 0
            near = partners[shared >= threshold * (count[x] + sizes - shared) - 1e-9]
            found_a.append(np.full(len(near), x))
            found_b.append(near)
        both = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (found_a, found_b))
        return (*both, group.column("copies").to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["component", "low", "high"]):
            a, b, copies = pairs(group)
            key = group.column("key").to_numpy()
            links = np.bincount(a, copies[b], len(key)) + np.bincount(b, copies[a], len(key))
            root = key.copy()
            while len(a):  # the smallest key in reach
                low = np.minimum(root[a], root[b])
                if (root[a] == low).all() and (root[b] == low).all():
                    break
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(key[some]), pa.array(root[some]), pa.array(links[some].astype(np.int64))], ["key", "root", "links"])

    return run


def class_texts(documents: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-6, block: int = 256) -> DataFrame:
    """A row for each different text with words: ``key`` (its hash), ``first_id``, ``n_links`` and ``root``, which names its class.

    See ``find_near_copies`` for what links documents. ``first_id`` is the smallest ``doc_id`` with the text.

    A linked pair shares no band with a chance below 0.0001, and is pruned with a chance of about ``tolerance`` at
    each step. Clusters are cut for half the wanted similarity, so that links lead through texts in between.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("key"))
    signatures = keyed.select("key", "text").mapInArrow(_sketch(size), "key long, signature binary").groupBy("key").agg(F.first("signature").alias("signature"))
    signatures = write_parquet(signatures, scratch_path(spark, "signatures"))

    bands = signatures.mapInArrow(_bands, "band long, key long")
    hubs = bands.groupBy("band").agg(F.min("key").alias("hub"), F.max("key").alias("last")).where("hub < last").select("band", "hub")
    near = bands.join(hubs, "band").where("key != hub").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct()
    near = near.join(signatures.select(F.col("key").alias("a"), F.col("signature").alias("left")), "a")
    near = near.join(signatures.select(F.col("key").alias("b"), F.col("signature").alias("right")), "b")
    clusters = connected_components(near.mapInArrow(_prune(least_matches(threshold / 2, tolerance)), "a long, b long"))

    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    copies = keyed.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    members = clusters.withColumnRenamed("node", "key").join(blocks, "component").join(copies, "key")
    members = members.withColumn("home", F.pmod(F.xxhash64("key", F.lit(1)), "blocks").cast("int"))
    texts = keyed.join(members, "key").where("doc_id <=> first_id").dropDuplicates(["key"]).drop("doc_id", "first_id")
    texts = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    texts = texts.select("component", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high"), "home", "key", "copies", "text")
    where = ["component", "low", "high"]
    linked = texts.repartition(*where).sortWithinPartitions(*where, "home", "key").mapInArrow(_compare(size, threshold, least_matches(threshold, tolerance)), "key long, root long, links long")
    linked = write_parquet(linked, scratch_path(spark, "linked"))

    roots = connected_components(linked.select(F.col("key").alias("a"), F.col("root").alias("b")))
    found = (
        copies.join(signatures.select("key"), "key")
        .join(linked.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(roots.select(F.col("node").alias("key"), "component"), "key", "left")
        .select("key", "first_id", F.coalesce("component", "key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return write_parquet(found, scratch_path(spark, "classes"))


def find_near_copies(documents: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-6, block: int = 256) -> DataFrame:
    """A row for each document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of runs of ``size`` words (split by white
    space, compared as they are) is ``threshold`` or more; a text of fewer words is one run. ``n_links`` counts
    a document's links, copies included; ``class_id`` is the smallest ``doc_id`` among all documents that
    links connect with it. Texts without words, null among them, have no links and their own ``doc_id`` as class.
    Repeated rows count as copies. A null ``doc_id`` stays null and names a class only if all ids in it are null.
    """
    found = class_texts(documents, threshold, size, tolerance, block)
    classes = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    keyed = documents.select("doc_id", F.xxhash64("text").alias("key"))
    return keyed.join(found.join(classes, "root").select("key", "class_id", "n_links"), "key", "left").select(
        "doc_id", F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def first_copies(documents: DataFrame) -> DataFrame:
    """One row of ``documents``, unchanged, for each class of near copies: that with the smallest ``doc_id``.

    A null ``doc_id`` comes last, so a class without ids keeps a row as well. Of rows with one ``doc_id`` and text one stays,
    also where the text has no words.
    """
    found = class_texts(documents)
    best = F.min_by("key", F.struct(F.isnull("first_id"), "first_id", "key"))
    later = found.join(found.groupBy("root").agg(best.alias("best")), "root").select("key", "first_id", (F.col("key") == F.col("best")).alias("is_best"))
    own = documents.select(F.struct("*").alias("document")).withColumn("key", F.xxhash64("document.text"))
    kept = own.join(later, "key", "left").where("is_best is null or (is_best and document.doc_id <=> first_id)")
    return kept.withColumn("id", F.col("document.doc_id")).dropDuplicates(["key", "id"]).select("document.*")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document, and how many others are nearly the same."""
    return find_near_copies(read_table(spark, data_dir, "documents"))
