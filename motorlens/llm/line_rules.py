"""Quality rules for web text: lines that many documents of a host share, and repetition inside a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.words import LOWER, Words, find_words, hash_runs, hash_words, mix, run_starts, slices, without
from motorlens.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NEW = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_line_words long, base_failed boolean, kept boolean"


def _line_of(words: Words) -> np.ndarray:
    """A number for the line of each word; lines end with a line feed or with the text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    return np.searchsorted(breaks, words.starts) + words.text_of


def _line_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of each line begin, and a hash of the line in lower case with single spaces."""
    first = np.flatnonzero(np.diff(_line_of(words), prepend=-1))
    if not len(first):
        return first, np.empty(0, np.uint64)
    lower = Words(LOWER[words.data], words.offsets, words.starts, words.ends, words.first)
    place = np.arange(len(words.starts)) - np.repeat(first, np.diff(np.append(first, len(words.starts))))
    return first, mix(np.add.reduceat(mix(hash_words(lower) + mix(place.astype(np.uint64))), first))


def _on_host(line: np.ndarray, host: pa.Array, text: np.ndarray) -> np.ndarray:
    """A hash of each line and the host of its text."""
    return mix(line + mix(host.to_numpy().view(np.uint64))[text])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = find_words(batch.column("text"))
        first, line = _line_hashes(words)
        line = _on_host(line, batch.column("host_key"), words.text_of[first])
        text, line = np.unique(np.stack([words.text_of[first].astype(np.uint64), line]), axis=1) if len(first) else (first, line)
        yield pa.RecordBatch.from_arrays([batch.column("text_key").take(pa.array(text.astype(np.int64))), pa.array(line.view(np.int64))], ["text_key", "line"])


def _repeated_words(words: Words) -> np.ndarray:
    """Words in runs of three that their text holds more than once."""
    at = np.flatnonzero(run_starts(words, 3)) if len(words.starts) > 2 else np.empty(0, np.int64)
    runs = hash_runs(hash_words(words), 3)[at]
    key = mix(runs + mix(words.text_of[at].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = at[order[np.append(False, same) | np.append(same, False)]] if len(at) else at
    change = np.zeros(len(words.starts) + 3, np.int64)
    change[again] += 1
    change[again + 3] -= 1
    return np.cumsum(change)[: len(words.starts)] > 0


def _judge(names: list[str], depleted: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            first, line = _line_hashes(words)
            per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[words.first])
            whole = lambda flags: np.diff(np.append(0, np.cumsum(flags))[words.offsets])
            begins = (words.data & 0xC0) != 0x80
            chars = np.append(0, np.cumsum(begins))
            again, seen = np.zeros(len(words.starts), bool), set()
            data, breaks = words.data.tobytes(), np.flatnonzero(words.data == 0x0A)
            text_of = words.text_of
            at = np.searchsorted(breaks, words.starts[first])
            start = np.maximum(words.offsets[text_of[first]], np.append(-1, breaks)[at] + 1)
            end = np.minimum(words.offsets[text_of[first] + 1], np.append(breaks, len(data))[at])
            for word, text, a, b in zip(first, text_of[first], start, end, strict=True):
                same = text, xxhash.xxh3_128_digest(data[a:b])
                again[word] = same in seen
                seen.add(same)
            listed = batch.column("frequent")
            owner = np.repeat(np.arange(batch.num_rows), pc.fill_null(listed.value_lengths(), 0).to_numpy(zero_copy_only=False)).astype(np.uint64)
            frequent = mix(listed.flatten().to_numpy().view(np.uint64) + mix(owner))
            line = _on_host(line, batch.column("host_key"), text_of[first])
            gone = np.isin(mix(line + mix(text_of[first].astype(np.uint64))), frequent)
            gone = np.repeat(gone, np.diff(np.append(first, len(words.starts))))
            count, repeated, lost = words.counts, per_text(_repeated_words(words)), per_text(gone)
            failed = (count < 50) | (100 * repeated > 50 * count)
            new = {
                "text": pa.array(without(words, gone), pa.binary()).cast(pa.string()), "n_words": count,
                "word_chars": per_text(chars[words.ends] - chars[words.starts]), "n_symbols": whole(SYMBOLS[words.data]), "n_dup_lines": per_text(again),
                "n_repeat_words": repeated, "n_line_words": lost, "base_failed": failed, "kept": ~failed & (lost <= depleted * count),
            }
            yield pa.RecordBatch.from_arrays([pa.array(new[n]) if n in new else batch.column(n) for n in names], names)

    return run


def apply_line_rules(documents: DataFrame, host: str = "source", least: int = 20, depleted: float = 0.5) -> DataFrame:
    """Takes lines that are frequent on a host out of its documents, and says which documents to keep.

    Lines are compared in lower case, with single spaces. A line is frequent if at least ``least`` different texts of the host hold it,
    however many texts the host has. A document is depleted if such lines held more than ``depleted`` of its words.

    Added columns: ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word that equal an
    earlier one; ``n_repeat_words``, words in runs of three that occur again in the text; ``n_line_words``, words in frequent
    lines; ``base_failed``, fewer than 50 words or more than half of them repeated; ``kept``, neither failed nor
    depleted. All counts are of the text as given. A null text counts as empty and comes back empty; a null host is one
    of its own. Equal rows get equal results and count once per host. Other columns pass through.
    """
    added = [x.split()[0] for x in NEW.split(", ")]
    documents = documents.drop(*added, "frequent", "host_key", "text_key")
    of = F.col(host).cast("string")
    keyed = documents.withColumns({"host_key": F.xxhash64(of), "text_key": F.xxhash64(of, "text")})
    lines = keyed.select("host_key", "text_key", "text").mapInArrow(_lines, "text_key long, line long").distinct()
    shared = lines.groupBy("line").count().where(F.col("count") >= least).select("line")
    frequent = lines.join(shared, "line").groupBy("text_key").agg(F.collect_list("line").alias("frequent"))  # at most the lines of a text
    names = [*documents.columns, *added]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema), NEW])
    return keyed.join(frequent, "text_key", "left").mapInArrow(_judge(names, depleted), schema)


def line_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the line and repetition rules find in every document, and whether it is kept."""
    return apply_line_rules(read_table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("source", "text")
