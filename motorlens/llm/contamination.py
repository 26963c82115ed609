"""Passages of benchmark items in training documents.

Every shard of documents gets a full-text index of its words; the items' phrases are searched in it backwards,
and the found positions merge into the spans to remove. Only runs of benchmark words that are long enough to hold
a phrase go into the index; nothing else can match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.fm_index import FmIndex
from motorlens.llm.words import ALNUM, Words, bound_batches, find_words, hash_words, lists, ranges, slices, without
from motorlens.sources.tables import read_table

MARKS = "n_words long, span_starts array<int>, span_ends array<int>, items array<string>"


def _phrases(items: list, window: int) -> dict:
    """The distinct words of the items, and their phrases by length as numbers of words, with each phrase's item."""
    words = find_words(pa.array([x["text"] for x in items], pa.string()), ALNUM, lower=True)
    known, number = np.unique(hash_words(words), return_inverse=True)
    by_size: dict[int, tuple[list, list]] = {}
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if size := min(window, b - a):
            rows = np.lib.stride_tricks.sliding_window_view(number[a:b], size)
            phrases, owners = by_size.setdefault(int(size), ([], []))
            phrases.append(rows)
            owners.append(np.full(len(rows), i))
    return {"words": known, "ids": [x["item_id"] for x in items], "phrases": {n: (np.concatenate(p), np.concatenate(o)) for n, (p, o) in by_size.items()}}


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list]:
    """The items in blocks of at most ``limit`` characters, or one longer item."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        if block and size + len(row["text"]) > limit:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["text"])
    if block:
        yield block


def _occurrences(words: Words, wanted: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and item of every occurrence of a phrase."""
    none = np.empty(0, np.int64)
    hashes = hash_words(words)
    number = np.minimum(np.searchsorted(wanted["words"], hashes), len(wanted["words"]) - 1)
    known = wanted["words"][number] == hashes
    begins, stops = known.copy(), known.copy()
    begins[1:] &= ~known[:-1]
    stops[:-1] &= ~known[1:]
    edges = words.first[:-1][words.counts > 0]
    begins[edges] = known[edges]
    stops[edges[1:] - 1] = known[edges[1:] - 1]
    starts, sizes = np.flatnonzero(begins), np.flatnonzero(stops) + 1 - np.flatnonzero(begins)
    enough = sizes >= min(wanted["phrases"])
    starts, sizes = starts[enough], sizes[enough]
    if not len(starts):
        return none, none, none
    at = ranges(starts, sizes + 1)  # with one place for the end of each run
    here, symbols = np.unique(number[ranges(starts, sizes)], return_inverse=True)
    text = np.zeros(len(at), np.int64)
    text[ranges(np.cumsum(sizes + 1) - sizes - 1, sizes)] = symbols + 1
    index = FmIndex(text)
    local = np.zeros(len(wanted["words"]), np.int64)
    local[here] = np.arange(len(here)) + 1
    found = []
    for size, (phrases, owners) in wanted["phrases"].items():
        rows = local[phrases]
        possible = np.flatnonzero(rows.all(axis=1))
        which, position = index.search(rows[possible])
        found.append((at[position], np.full(len(position), size), owners[possible[which]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search(shared, kinds: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALNUM, lower=True)
            start, size, item = _occurrences(words, wanted)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + size, -1)
            old_a, old_b = (batch.column(x) for x in ("span_starts", "span_ends"))
            shift = np.repeat(words.first[:-1], old_a.value_lengths().to_numpy(zero_copy_only=False))
            np.add.at(change, old_a.flatten().to_numpy() + shift, 1)
            np.add.at(change, old_b.flatten().to_numpy() + shift, -1)
            hit = np.cumsum(change[:-1]) > 0
            first, last = hit.copy(), hit.copy()
            first[1:] &= ~hit[:-1]
            last[:-1] &= ~hit[1:]
            edges = words.first[:-1][words.counts > 0]
            first[edges] = hit[edges]
            last[edges[1:] - 1] = hit[edges[1:] - 1]
            starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
            text_of, texts = words.text_of, len(words.counts)
            spans = np.bincount(text_of[starts], minlength=texts)
            items = batch.column("items").to_pylist()
            for t, i in np.unique(np.stack([text_of[start], item], axis=1), axis=0):
                if (name := wanted["ids"][i]) is not None and name not in items[t]:
                    items[t].append(name)
            new = {
                "n_words": pa.array(words.counts, pa.int64()),
                "span_starts": lists(starts - words.first[text_of[starts]], spans, pa.int32()),
                "span_ends": lists(ends - words.first[text_of[starts]], spans, pa.int32()),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays([new.get(f.name, batch.column(f.name) if f.name in batch.schema.names else None) for f in kinds], names=kinds.names)

    return run


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 16_000_000) -> DataFrame:
    """Adds to every document its count of words and the spans of words that occur in benchmark items.

    An item's phrases are all runs of ``window`` words, or the whole item where it has fewer. ``span_starts`` and
    ``span_ends`` hold the merged spans as word numbers (end exclusive), ``items`` the ids of the items found.
    Words are runs of letters and digits in lower case (A to Z). A null or empty text has no words and no
    spans; items without words match nothing; an item without an id marks words but is not listed. Equal documents
    get equal results. Other columns of ``documents`` pass through, but for those with the names of new columns,
    which are replaced.

    Items are sent to the tasks in blocks of ``block_chars`` characters, one pass over the rows for each block.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = documents.sparkSession
    bound_batches(spark)
    new = [x.split()[0] for x in MARKS.split(", ")]
    marked = documents.drop(*new).withColumns({
        "n_words": F.lit(0).cast("long"), "span_starts": F.array().cast("array<int>"), "span_ends": F.array().cast("array<int>"), "items": F.array().cast("array<string>"),
    })
    schema = marked.schema
    for block in list(_blocks(benchmark, block_chars)) or [[]]:
        wanted = _phrases(block, window)
        if wanted["phrases"]:
            marked = marked.mapInArrow(_search(spark.sparkContext.broadcast(wanted), to_arrow_schema(schema)), schema)
    return marked


def remove_passages(marked: DataFrame) -> DataFrame:
    """The documents that ``find_passages`` has marked, without the words in the spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = batch.column("span_starts").value_lengths().to_numpy(zero_copy_only=False)
            texts = batch.column("text").to_pylist()
            for t in np.flatnonzero(spans):
                words = find_words(batch.column("text").slice(t, 1), ALNUM)
                lower = find_words(batch.column("text").slice(t, 1), ALNUM, lower=True)
                words.starts, words.ends, words.first = lower.starts, lower.ends, lower.first
                starts, ends = (np.array(batch.column(x)[t].as_py()) for x in ("span_starts", "span_ends"))
                removed = np.zeros(len(words.starts), bool)
                removed[ranges(starts, ends - starts)] = True
                texts[t] = without(words, removed)[0].decode()
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.schema.field("text").type))

    return marked.mapInArrow(run, marked.schema)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of which benchmark items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = find_passages(documents, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate(F.zip_with("span_starts", "span_ends", lambda a, b: (b - a).cast("long")), F.lit(0).cast("long"), lambda x, y: x + y)
    return marked.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (F.size("span_starts") > 0).alias("contaminated"),
    )
