"""Mixing documents of several sources to target weights by a low-discrepancy schedule.

Words are dealt in blocks of equal size. Each source lays its documents in shuffled order end to end and cuts them into
blocks; the schedule is a row of places for blocks. Van der Corput points, taken through the sources' cumulated
shares, say which source fills a place, so every stretch of the mix is close to the targets. The r-th place of a
source takes its r-th block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlens.llm.words import find_words, slices
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet
from motorlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source or of the schedule that are added up on their own, and bins of the schedule for finding the source.
PARTS, BINS = 1024, 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``number`` and ``target`` for each row of ``sizes`` (source, source_size).

    The weights go to the sources in order of their names, null last, and start over when they are used up. The targets
    add up to ``share`` times all sizes; none is above ``most`` times its source's size, and what a source
    cannot take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sized = sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumns({"weight": weight, "bound": F.col("source_size") * F.lit(float(most))})
    fullest_first = Window.orderBy(F.col("bound") / F.col("weight"), "number")
    before = F.coalesce(F.sum("bound").over(fullest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fullest_first.rowsBetween(0, Window.unboundedFollowing))
    if_filled = (F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)) - before) / rest
    # The level that holds for those not filled rises with each source that is filled, and falls beyond them.
    level = F.max("level").over(Window.partitionBy())
    return sized.withColumn("level", if_filled).withColumn("target", F.least("bound", level * F.col("weight"))).select("source", "source_size", "number", "target")


def running_total(rows: DataFrame, group: str, part: Column, order: list, value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all earlier rows of the group, by ``part`` and then ``order``; each part is summed on its own."""
    rows = rows.withColumns({"part": part, "value": value})
    first = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "part").agg(F.sum("value").alias("sum")).withColumn("start", F.coalesce(F.sum("sum").over(first), F.lit(0))).drop("sum")
    inner = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("inside", F.coalesce(F.sum("value").over(inner), F.lit(0))).join(sums, [group, "part"]).withColumn(name, F.col("start") + F.col("inside")).drop("part", "value", "start", "inside")


def _schedule(targets: DataFrame, block: int) -> DataFrame:
    """A row for every place of the mix: its ``position``, the source's ``number`` and the ``rank`` among that source's places."""
    spark = targets.sparkSession
    ends = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.withColumn("places", F.ceil(F.floor("target") / block)).withColumn("end", F.sum("places").over(ends)).where("places > 0")
    shares = shares.select("number", (F.col("end") - F.col("places")).alias("begin"), "end")
    places = shares.agg(F.max("end")).first()[0] or 0
    width = max(1, -(-places // BINS))
    binned = shares.withColumn("bin", F.explode(F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width))))
    bits = max(1, places.bit_length())
    point = F.conv(F.reverse(F.lpad(F.bin("position"), bits, "0")), 2, 10).cast("decimal(20,0)")

    def belongs(value: Column) -> DataFrame:
        slots = spark.range(places).withColumnRenamed("id", "position").withColumn("at", value.cast("long"))
        return slots.withColumn("bin", F.floor(F.col("at") / width)).join(binned, "bin").where("at >= begin and at < end")

    wanted = belongs(F.col("position")).select("number", (F.col("at") - F.col("begin")).alias("rank"))
    dealt = belongs(F.floor(point * places / (1 << bits))).select("number", "position")
    dealt = running_total(dealt, "number", F.floor(F.col("position") * PARTS / F.lit(max(places, 1))), ["position"], F.lit(1), "rank")
    # The points miss a source's number of places by a few; what is missing follows at the end.
    return wanted.join(dealt, ["number", "rank"], "left").withColumn("position", F.coalesce("position", F.lit(places) + F.col("rank")))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and the pieces of them that make up the mix.

    The first table has ``doc_id``, ``key`` (a hash of the text), ``size`` in words, ``source_size`` and ``target`` of the
    source (see ``source_targets``), ``number`` of the source and ``begin``, the document's place in it. The second has a row
    for every piece: ``position`` of its block in the mix, the document's ``doc_id``, ``source`` and ``key``, ``number``, ``begin``, ``first_word`` and ``words``. The pieces
    of a source add up to its target, rounded down; a document is used up before any of its source is
    repeated. Repeated rows count as one document. Documents without words, null among them, have no pieces. The order
    comes from hashes of ids and texts, so the same documents give the same mix.
    """
    spark = documents.sparkSession
    sized = documents.select("doc_id", "source", F.xxhash64("text").alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).distinct()
    sized = write_parquet(sized, scratch_path(spark, "sized"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = write_parquet(source_targets(sizes, weights, share, most), scratch_path(spark, "targets"))
    sized = sized.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    sized = sized.withColumn("shuffled", F.xxhash64("doc_id", "key"))
    sized = running_total(sized, "number", F.pmod("shuffled", F.lit(PARTS)), ["shuffled", "doc_id", "key"], F.col("size"), "begin").drop("shuffled")
    sized = write_parquet(sized, scratch_path(spark, "shuffled"))

    rounds = F.sequence(F.lit(0), F.ceil(F.lit(most)).cast("int") - 1)
    laid = sized.where("size > 0").withColumn("round", F.explode(rounds)).withColumn("from", F.col("begin") + F.col("round") * F.col("source_size"))
    laid = laid.withColumn("to", F.least(F.col("from") + F.col("size"), F.floor("target"))).where("from < to")
    pieces = laid.withColumn("rank", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
    start, end = F.greatest("from", F.col("rank") * block), F.least("to", (F.col("rank") + 1) * block)
    pieces = pieces.select("doc_id", "source", "key", "number", "begin", "rank", (start - F.col("from")).alias("first_word"), (end - start).alias("words"))
    return sized, _schedule(targets, block).join(pieces, ["number", "rank"]).drop("rank")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = find_words(batch.column("text"))
        data = words.data.tobytes()
        listed = batch.column("pieces")
        row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False))
        position, first, count = (listed.flatten().field(k).to_numpy() for k in ("position", "first_word", "words"))
        begin = words.first[row] + first
        texts = [data[a:b].decode() for a, b in zip(words.starts[begin], words.ends[begin + count - 1], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(position), batch.column("doc_id").take(pa.array(row)), batch.column("source").take(pa.array(row)), pa.array(first), pa.array(count), pa.array(texts, pa.string())],
            ["position", "doc_id", "source", "first_word", "words", "text"])


def mixed_texts(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """The mix itself: ``position`` of a block, and the ``doc_id``, ``source``, ``first_word``, ``words`` and ``text`` of each piece in it.

    Repeated rows give their text once.
    """
    by_document = pieces.groupBy(F.struct("doc_id", "source", "key").alias("document")).agg(F.collect_list(F.struct("position", "first_word", "words")).alias("pieces"))
    keyed = documents.select(F.struct("doc_id", "source", F.xxhash64("text").alias("key")).alias("document"), "text").dropDuplicates(["document"])
    whole = keyed.join(by_document, "document").select("document.doc_id", "document.source", "text", "pieces")
    return whole.mapInArrow(_cut, "position long, doc_id long, source string, first_word long, words long, text string")


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words the mix takes, beside the size and the target of its source."""
    sized, pieces = mix_sources(read_table(spark, data_dir, "documents"))
    taken = pieces.groupBy("number", "begin").agg(F.sum("words").alias("taken"))
    empty = F.when(F.col("size") > 0, F.col("begin"))
    return (
        sized.withColumn("at", empty).join(taken.withColumnRenamed("begin", "at"), ["number", "at"], "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
