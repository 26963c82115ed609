"""Passages that repeat across documents, found in a De Bruijn graph of their words.

Every run of 13 words is an edge of the graph. Of the words in a run, the three in a row with the smallest hash are
its anchor, and the edges in a row that share an anchor are one path, handled as one row. A path that several
documents hold is shared as a whole. Where documents hold different paths around an anchor, their edges are compared
one by one. Shared paths and edges that have the same neighbours in every document do not branch. Where the graph does
is joined back to the documents, and what lies between two branchings becomes one passage. Its words are then
read at its place in every document, and only documents with the same words there count as repeating it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlens.llm.words import SPACED, Words, bound_batches, find_words, hash_runs, hash_words, mix, run_starts, slices, without
from motorlens.sources.tables import read_table

ANCHOR = 3
#: Marks the key of a path whose edges are to be compared one by one.
BRANCHING = np.uint64(1)


def _paths(words: Words, span: int, bits: int) -> dict[str, np.ndarray]:
    """Count of edges, text, anchor and hash of every path, and the first words and hashes of all edges."""
    hashes = hash_words(words) & np.uint64((1 << bits) - 1)
    small = hash_runs(mix(hashes), ANCHOR)
    width, have = span - ANCHOR + 1, 1
    while have < width:  # the least of ever more neighbours
        step = min(have, width - have)
        small, have = np.minimum(small[:-step], small[step:]), have + step
    at = np.flatnonzero(run_starts(words, span)) if len(words.starts) >= span else np.empty(0, np.int64)
    anchor, text, edges = small[at], words.text_of[at], hash_runs(hashes, span)[at]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(at)])
    path = np.add.reduceat(mix(edges), first) if len(first) else edges
    return {"size": np.diff(np.append(first, len(at))), "text": text[first], "anchor": anchor[first], "path": path, "at": at, "edges": edges}


def _listed(batch: pa.RecordBatch, name: str, values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which values are in the list that the batch has for their text."""
    lists = batch.column(name)
    owner = np.repeat(np.arange(batch.num_rows), pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False)).astype(np.uint64)
    return np.isin(mix(values + mix(text.astype(np.uint64))), mix(lists.flatten().to_numpy().view(np.uint64) + mix(owner)))


def _keys(p: dict[str, np.ndarray]) -> np.ndarray:
    """A key for each path, made of its anchor and enough of its hash to tell the paths around one anchor."""
    return (p["anchor"] ^ (p["path"] & ~np.uint64(0xFFFFFF))) & ~BRANCHING


def _sorted_paths(span: int, bits: int, again: bool):
    """The first row of each path in a slice of documents, or all rows of those that several of its documents hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            p = _paths(find_words(batch.column("text")), span, bits)
            rank, key = batch.column("rank").to_numpy()[p["text"]], _keys(p)
            order = np.lexsort((rank, key))
            rank, key, anchor = rank[order], key[order], p["anchor"][order]
            group = np.cumsum(np.append(False, key[1:] != key[:-1])[: len(key)])
            first = np.flatnonzero(np.diff(group, prepend=-1))
            if again:
                several = rank[first] < rank[np.append(first, len(rank))[1:] - 1]
                held = np.flatnonzero(several[group])
                yield pa.RecordBatch.from_arrays([pa.array(rank[held]), pa.array(key[held].view(np.int64))], ["rank", "key"])
            else:
                yield pa.RecordBatch.from_arrays([pa.array(anchor[first].view(np.int64)), pa.array(((key ^ anchor) >> np.uint64(24))[first].view(np.int64)), pa.array(rank[first])], ["anchor", "path", "rank"])

    return run


def _branching_edges(span: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = _paths(find_words(batch.column("text")), span, bits)
            keep = np.repeat(_listed(batch, "paths", _keys(p) | BRANCHING, p["text"]), p["size"])
            rank = batch.column("rank").to_numpy()[np.repeat(p["text"], p["size"])]
            yield pa.RecordBatch.from_arrays([pa.array(p["edges"][keep].view(np.int64)), pa.array(rank[keep])], ["edge", "rank"])

    return run


def _shared_parts(batch: pa.RecordBatch, words: Words, span: int, bits: int) -> dict[str, np.ndarray]:
    """The shared paths and then the shared edges of all texts, each with the one right before and after it (0: none)."""
    p = _paths(words, span, bits)
    begin = p["at"][np.cumsum(p["size"]) - p["size"]]
    paths = ("paths", _keys(p), mix(p["anchor"] + p["path"]), p["text"], begin, p["size"])
    edges = ("edges", p["edges"], p["edges"], np.repeat(p["text"], p["size"]), p["at"], np.ones(len(p["at"]), np.int64))
    found = []
    for name, key, part, text, start, size in (paths, edges):
        keep = _listed(batch, name, key, text)
        before, after = np.zeros(len(part), np.uint64), np.zeros(len(part), np.uint64)
        linked = np.flatnonzero(keep[1:] & keep[:-1] & (text[1:] == text[:-1]))
        before[linked + 1], after[linked] = part[linked], part[linked + 1]
        found.append([x[keep] for x in (part, text, start, size, before, after)])
    return dict(zip(("part", "text", "start", "size", "before", "after"), map(np.concatenate, zip(*found, strict=True)), strict=True))


def _neighbours(span: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s = _shared_parts(batch, find_words(batch.column("text")), span, bits)
            around = (s["before"] >> np.uint64(32) << np.uint64(32)) | (s["after"] >> np.uint64(32))  # half of each hash tells them apart
            yield pa.RecordBatch.from_arrays([*(pa.array(x.view(np.int64)) for x in (s["part"], around)), batch.column("rank").take(pa.array(s["text"]))], ["part", "around", "rank"])

    return run


def _single_spaced(words: Words) -> tuple[memoryview, np.ndarray]:
    """The words with one space after each, and where each begins; the last of a text may have none."""
    size = words.ends - words.starts
    spaced = words.ends < words.offsets[1:][words.text_of]
    keep = SPACED[words.data]
    keep[words.ends[spaced]] = True
    data, after = words.data[keep], np.cumsum(size + spaced)
    data[after[spaced] - 1] = 0x20
    return memoryview(data), after - size - spaced


def _passages(span: int, bits: int):
    """Joins parts up to the next branching and reads their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            s = _shared_parts(batch, words, span, bits)
            branches = _listed(batch, "branchings", s["part"], s["text"])
            first = np.flatnonzero((s["before"] == 0) | branches | np.append(True, branches)[:-1])
            last = np.append(first, len(s["part"]))[1:] - 1
            start, end = s["start"][first], (s["start"] + s["size"])[last] + span - 1
            data, begins = _single_spaced(words)
            stops = begins[end - 1] + (words.ends - words.starts)[end - 1]
            digests = [blake2b(data[a:b], digest_size=16).digest() for a, b in zip(begins[start].tolist(), stops.tolist(), strict=True)]
            text = s["text"][first]
            own = [batch.column(x).take(pa.array(text)) for x in ("rank", "text_key")]
            place = [pa.array(x - words.first[text], pa.int32()) for x in (start, end)]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), *own, *place], ["words", "rank", "text_key", "start", "end"])

    return run


def _remove(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            places = batch.column("repeated")
            text = np.repeat(np.arange(batch.num_rows), pc.fill_null(places.value_lengths(), 0).to_numpy(zero_copy_only=False))
            key, start, end = (x.to_numpy() for x in places.flatten().flatten())
            own = batch.column("text_key").to_numpy()[text] == key  # other texts may have the same doc_id
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, (start + words.first[text])[own], 1)
            np.add.at(change, (end + words.first[text])[own], -1)
            removed = np.cumsum(change[:-1]) > 0
            counts = np.diff(np.append(0, np.cumsum(removed))[words.first])
            new = {"text": pa.array(without(words, removed), pa.binary()).cast(pa.string()), "n_words": pa.array(words.counts), "n_removed": pa.array(counts)}
            document = batch.column("document")
            yield pa.RecordBatch.from_arrays([new[n] if n in new else document.field(n) for n in names], names)

    return run


def remove_repeats(documents: DataFrame, span: int = 13, hash_bits: int = 64) -> DataFrame:
    """Takes out of every text the words of passages that a document with a smaller ``doc_id`` also holds.

    A passage is ``span`` words (split by white space, compared as they are) in a row; longer ones consist of
    such. Passages are judged on the texts as given, not on what is left. ``n_words`` counts the words before,
    ``n_removed`` those taken out; a removed word takes the white space behind it along. A null text counts
    as empty and comes back empty. A null ``doc_id`` ranks behind all others; rows with one ``doc_id`` do not
    take from each other. Columns of the input pass through, but for those with the names of new ones.

    Candidates are found by hashes made of ``hash_bits`` bits for each word, and confirmed by 128-bit digests of the words
    at their places. Different passages with equal hashes are thus never taken for each other.
    """
    bound_batches(documents.sparkSession)
    schema = T.StructType([f for f in documents.schema if f.name not in ("n_words", "n_removed")]).add("n_words", "long").add("n_removed", "long")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    ranked = documents.select(rank.alias("rank"), F.xxhash64("text").alias("text_key"), "text", F.struct(*(F.col(f"`{name}`") for name in schema.names[:-2] if name != "text")).alias("document"))
    texts = ranked.select("rank", "text")
    differs = lambda value, *keys: F.min(value).over(Window.partitionBy(*keys)) < F.max(value).over(Window.partitionBy(*keys))
    held = texts.mapInArrow(_sorted_paths(span, hash_bits, False), "anchor long, path long, rank long")  # an anchor has few rows for each slice
    held = held.withColumns({"branches": differs("path", "anchor"), "several": differs("rank", "anchor")}).where("several")
    first = F.min("rank").over(Window.partitionBy("anchor", "path"))  # later documents repeat the whole path, whatever its edges
    held = held.withColumns({"shared": differs("rank", "anchor", "path"), "branches": F.col("branches") & (F.col("rank") == first)}).where("branches or shared")
    key = F.col("anchor").bitwiseXOR(F.shiftleft("path", 24)).bitwiseAND(~1)
    marked = F.filter(F.array(F.when(F.col("shared"), key), F.when(F.col("branches"), key.bitwiseOR(1))), F.isnotnull)
    inside = texts.mapInArrow(_sorted_paths(span, hash_bits, True), "rank long, key long")
    found = held.select("rank", F.explode(marked).alias("key")).union(inside).groupBy("rank").agg(F.collect_set("key").alias("paths"))

    edges = ranked.join(found.where(F.exists("paths", lambda x: x.bitwiseAND(1) == 1)), "rank").mapInArrow(_branching_edges(span, hash_bits), "edge long, rank long")
    single = edges.withColumn("several", differs("rank", "edge")).where("several").groupBy("rank").agg(F.collect_set("edge").alias("edges"))
    shared = ranked.join(found, "rank").join(single, "rank", "left")

    parts = shared.mapInArrow(_neighbours(span, hash_bits), "part long, around long, rank long")
    branchings = parts.withColumn("branches", differs("around", "part")).where("branches").groupBy("rank").agg(F.collect_set("part").alias("branchings"))
    passages = shared.join(branchings, "rank", "left").mapInArrow(_passages(span, hash_bits), "words binary, rank long, text_key long, start int, end int")
    source = F.min("rank").over(Window.partitionBy("words"))
    repeated = passages.withColumn("source", source).where("rank > source").groupBy("rank").agg(F.collect_list(F.struct("text_key", "start", "end")).alias("repeated"))
    return ranked.join(repeated, "rank", "left").mapInArrow(_remove(schema.names), schema)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words an earlier document repeats, and a digest of the words that stay."""
    kept = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
