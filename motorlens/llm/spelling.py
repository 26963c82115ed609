"""Spelling variants: words that differ from a much more frequent word by one character.

A word with an end mark behind it is turned round at every place, so that any character can come last. Two words that differ
in one character then have turns that agree but for the last character. If one word has a character more, its turn without
that character is a whole turn of the other. Turns are sorted, and words that agree stand together. Their number is bounded
by the letters in use, however frequent a word is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.llm.ranking import numbered
from motorlens.llm.words import ranges, slices
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet
from motorlens.sources.tables import read_table

LETTERS = r"[A-Za-zÀ-ÿ]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = "\0"
#: Primes and the factors by which hashes of turns grow for each character; two pairs make one 62-bit key.
HASHES = ((2147483647, 911382323), (2147483629, 972663749), (2147483587, 1000000007), (2147483579, 1431655781))


def count_words(documents: DataFrame, shortest: int = 7, least: int = 2, drop_every: int | None = None) -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters, A-Z lower-cased, of ``shortest`` letters or more that occurs ``least`` times.

    ``drop_every`` makes spelling mistakes, for measuring how well they are found: with h the CRC-32 of ``<doc_id>:<word>``,
    a word whose h it divides loses the letter at h modulo its length. Null texts have no words; a null ``doc_id`` counts as
    an empty one.
    """
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{shortest},}})"), F.lit(1))).alias("word"))
    runs = runs.withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))
    if drop_every:
        h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")))
        at = F.pmod("h", F.length("word")).cast("int")
        shorter = F.concat(F.substr("word", F.lit(1), at), F.substr("word", at + 2))
        runs = runs.withColumn("h", h).withColumn("word", F.when(F.col("h") % drop_every == 0, shorter).otherwise(F.col("word"))).where(F.length("word") >= shortest)
    return runs.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _powers(factor: int, prime: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(factor, len(out), prime)) % np.uint64(prime)])
    return out[:count]


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two keys for every turn of every word, whole and without its last character.

    ``kind`` is 0 for a whole turn; else 1, or 2 if the same character follows the one left out, since leaving out
    either gives the same word. Turns are parts of the word written twice around the mark, so their hashes come from running ones.
    """
    for batch in slices(batches, 1 << 17):
        words = batch.column("text").to_pylist()
        code = np.frombuffer("".join(f"{w}{END}{w}" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        size = np.array([len(w) for w in words], np.int64)
        begin = np.cumsum(2 * size + 1) - 2 * size - 1
        inside = np.arange(len(code)) - np.repeat(begin, 2 * size + 1)
        whole, less = ranges(np.zeros(len(size), np.int64), size + 1), ranges(np.zeros(len(size), np.int64), size)
        word = np.concatenate([np.repeat(np.arange(len(size)), size + 1), np.repeat(np.arange(len(size)), size)])
        start = np.concatenate([whole, less + 1])
        length = size[word] + (np.arange(len(word)) < len(whole))
        hashes = []
        for prime, factor in HASHES:
            count = int(2 * size.max(initial=0)) + 2
            grow, shrink = _powers(factor, prime, count), _powers(pow(factor, -1, prime), prime, count)
            total = np.append(np.uint64(0), np.cumsum((code + np.uint64(1)) * shrink[inside] % np.uint64(prime)))
            at = begin[word] + start
            hashes.append((total[at + length] - total[at]) % np.uint64(prime) * grow[start + length - 1] % np.uint64(prime))
        left_out = begin[np.repeat(np.arange(len(size)), size)] + less
        kind = np.concatenate([np.zeros(len(whole), np.int8), np.where(code[left_out] == code[left_out + 1], 2, 1).astype(np.int8)])
        keys = [pa.array(((a << np.uint64(31)) + b).view(np.int64)) for a, b in (hashes[:2], hashes[2:])]
        own = [batch.column(name).take(pa.array(word)) for name in ("number", "n")]
        yield pa.RecordBatch.from_arrays([*keys, pa.array(kind), *own], ["key", "check", "kind", "number", "n"])


def _neighbours(words: DataFrame) -> DataFrame:
    """``number``, ``n_near`` and ``best`` (of the most frequent neighbour, minus its n and its number) for every word that has neighbours."""
    turns = words.select(F.col("word").alias("text"), "number", "n").mapInArrow(_turns, "key long, check long, kind byte, number long, n long")
    turns = turns.withColumn("own", F.struct((-F.col("n")).alias("minus"), "number"))
    together = Window.partitionBy("key", "check")
    ordered = together.orderBy(F.col("kind") == 0, "own")  # words that lack a character at this place come first, most frequent first
    of = lambda condition: F.when(condition, F.col("own"))
    whole, once = F.col("kind") == 0, F.col("kind") == 1
    turns = turns.withColumns({
        "replaced": F.count_if(~whole).over(together) - 1,
        "first": F.first(of(~whole)).over(ordered), "next": F.lead(of(~whole)).over(ordered),
        "shorter": F.min(of(whole)).over(together),
        "longer": F.count_if(once).over(together), "first_longer": F.min(of(once)).over(together),
    })
    other = F.when(F.col("first") == F.col("own"), F.col("next")).otherwise(F.col("first"))
    near = F.when(whole, F.col("longer")).otherwise(F.col("replaced") + (once & F.col("shorter").isNotNull()).cast("int"))
    best = F.when(whole, F.col("first_longer")).otherwise(F.least(other, F.when(once, F.col("shorter"))))
    return turns.select("number", near.alias("near"), best.alias("best")).where("near > 0").groupBy("number").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _ends(forms: DataFrame) -> DataFrame:
    """Follows each link from ``number`` to ``form`` to the last one, ``root``. Ways double in length each time."""
    spark = forms.sparkSession
    ends = write_parquet(forms.select("number", F.col("form").alias("root"), F.lit(True).alias("moved")), scratch_path(spark, "roots"))
    while ends.where("moved").limit(1).count():
        further = ends.select(F.col("number").alias("root"), F.col("root").alias("next"))
        moved = ends.join(further, "root", "left").select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        ends = write_parquet(moved, scratch_path(spark, "roots"))
    return ends.select("number", "root")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """A row for each ``word`` of a table of distinct words and their counts ``n``, with the word it is a variant of.

    Two words are near if one inserted, deleted or replaced character makes one the other; ``n_near`` counts a word's. Its
    ``form`` is the near word with the largest n (``form_n``), ties going to the first in code-point order, if that occurs at
    least ``times`` as often (2 or more); else null. ``root`` follows the forms to the last, and is the word itself without a
    form. Words may be of any length. Turns are compared by 124-bit hashes.
    """
    words = numbered(words.select("word", "n"), F.asc("word"))
    near = words.join(_neighbours(words), "number", "left")
    frequent = F.col("best.minus") * -1 >= F.col("n") * times
    near = near.select("word", "n", "number", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.number")).alias("form"), F.when(frequent, -F.col("best.minus")).alias("form_n"))
    near = write_parquet(near, scratch_path(words.sparkSession, "near-words"))
    linked = near.where("form is not null").select("number", "form")
    named = lambda column: words.select(F.col("number").alias(column), F.col("word").alias(f"{column}_word"))
    chosen = linked.join(_ends(linked), "number").join(named("form"), "form").join(named("root"), "root").select("number", "form_word", "root_word")
    return near.join(chosen, "number", "left").select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the longer words of all documents, one in 31 of which has lost a letter."""
    return group_variants(count_words(read_table(spark, data_dir, "documents"), drop_every=31))
