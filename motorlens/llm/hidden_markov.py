"""A hidden Markov language model: how likely a text is as a sequence of words.

Frequent words are symbols of their own; all others share symbols by their last bytes, and inside such a symbol each
word has its share of the symbol's count. Baum-Welch rounds add up expected counts over all partitions; only sums of fixed size
reach the driver. Texts are cut into segments whose effect on the state is a small matrix, so that long texts
run as fast as short ones, and the scaled forward recursion over these matrices is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.llm.lookup import hash_table, look_up
from motorlens.llm.words import SPACED, find_words, hash_words, mix, slices, text_bytes
from motorlens.session import scratch_path
from motorlens.sources.sinks import write_parquet
from motorlens.sources.tables import read_table

#: The token that ends every text.
END = np.uint64(1)
SEGMENT = 64


def _tokens(texts: pa.Array, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all texts, their group by last bytes, and where each text begins; every text ends with END."""
    words = find_words(texts, SPACED, lower=True)
    places = np.arange(len(words.starts)) + words.text_of
    first = words.first + np.arange(len(words.first))
    token, group = np.full(first[-1], END), np.zeros(first[-1], np.int64)
    token[places] = hash_words(words) | np.uint64(2)
    last = [words.data[np.maximum(words.ends - i, words.starts)].astype(np.uint64) for i in (1, 2, 3)]
    group[places] = (mix(last[0] + (last[1] << np.uint64(8)) + (last[2] << np.uint64(16))) % np.uint64(groups)).astype(np.int64)
    return token, group, first


def _count(groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            token, group, _ = _tokens(batch.column("text"), groups)
            token, at, count = np.unique(token, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(group[at]), pa.array(count)], ["token", "part", "n"])

    return run


@dataclass
class Vocabulary:
    """``table`` finds the frequent words' rows in ``count`` and ``symbol``; ``mass`` is the count of each group's other words, unseen ones included."""

    table: tuple[np.ndarray, np.ndarray]
    count: np.ndarray
    symbol: np.ndarray
    mass: np.ndarray

    def read(self, token: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbol and count of every token, and whether the count is known here; for others it is in the table of all counts."""
        row, known = look_up(self.table, token)
        row = row.astype(np.int64)
        return np.where(known & (self.symbol[row] >= 0), self.symbol[row], group), np.where(known, self.count[row], 0), known


class Segments:
    """The symbols of texts as rows of SEGMENT steps, longest rows first, with the chances of each state.

    Segments are the last axis inside the loops over steps, so that each operation runs over many of them.
    """

    def __init__(self, symbol: np.ndarray, first: np.ndarray, move: np.ndarray, emit: np.ndarray):
        size = np.diff(first)
        self.rows = -(-size // SEGMENT)
        begin = np.repeat(first[:-1], self.rows) + SEGMENT * (np.arange(self.rows.sum()) - np.repeat(np.cumsum(self.rows) - self.rows, self.rows))
        self.size = np.minimum(SEGMENT, np.repeat(first[1:], self.rows) - begin)
        self.order = np.argsort(-self.size, kind="stable")
        self.place = np.argsort(self.order)  # of each segment, in the order of the texts
        self.begin, self.size = begin[self.order], self.size[self.order]
        self.move, self.emit = move, emit
        self.active = np.searchsorted(-self.size, -np.arange(1, SEGMENT + 1), "right")
        self.symbols = [symbol[self.begin[:n] + step] for step, n in enumerate(self.active)]
        columns = np.ascontiguousarray(emit.T)
        self.chances = [np.take(columns, x, axis=1) for x in self.symbols]

    def matrices(self) -> tuple[np.ndarray, np.ndarray]:
        """What each segment does to the state, scaled to a sum of 1, and the log10 of the scale."""
        states = len(self.move)
        out, log = np.repeat(np.eye(states, dtype=self.move.dtype)[:, :, None], len(self.size), axis=2), np.zeros(len(self.size))
        for step in range(SEGMENT):
            n = self.active[step]
            now = self.move.T @ out[:, :, :n]
            now *= self.chances[step]
            scale = now.sum(axis=(0, 1))
            np.divide(now, scale, out=out[:, :, :n])
            log[:n] += np.log10(scale)
        return np.ascontiguousarray(out.transpose(2, 0, 1)), log

    def ends(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 likelihood of each text, the state before each segment, and what follows each segment says of its last state."""
        matrix, log = self.matrices()
        states, texts = len(self.move), np.argsort(-self.rows, kind="stable")
        offset = (np.cumsum(self.rows) - self.rows)[texts]
        likelihood = np.zeros(len(texts))
        before, after = (np.ones((len(self.size), states), self.move.dtype) for _ in range(2))
        state = np.tile(start, (len(texts), 1))
        running = np.searchsorted(-self.rows[texts], -np.arange(1, self.rows.max(initial=0) + 1), "right")
        for i, n in enumerate(running):
            at = self.place[offset[:n] + i]
            before[at] = state[:n]
            now = np.einsum("ns,nst->nt", state[:n], matrix[at])
            scale = now.sum(axis=1)
            state[:n], likelihood[texts[:n]] = now / scale[:, None], likelihood[texts[:n]] + np.log10(scale) + log[at]
        for i in range(len(running) - 1, 0, -1):
            at = self.place[offset[: running[i]] + i]
            back = np.einsum("nst,nt->ns", matrix[at], after[at])
            after[self.place[offset[: running[i]] + i - 1]] = back / back.sum(axis=1)[:, None]
        return likelihood, before, after

    def expected(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected counts of first states, moves and emissions, and the log10 likelihood of all texts."""
        likelihood, before, after = self.ends(start)
        forward, reached = [before.T], []
        for step, n in enumerate(self.active):
            reached.append(self.move.T @ forward[-1][:, :n])
            now = reached[-1] * self.chances[step]
            forward.append(now / now.sum(axis=0))
        moves, after = np.zeros(self.move.shape), np.ascontiguousarray(after.T)
        shares = [after[:, :0]] * SEGMENT
        for step in range(SEGMENT - 1, -1, -1):
            n = self.active[step]
            weight = self.chances[step] * after[:, :n]
            back = self.move @ weight
            weight /= (forward[step][:, :n] * back).sum(axis=0)
            moves += forward[step][:, :n] @ weight.T
            shares[step] = reached[step] * weight
            after[:, :n] = back / back.sum(axis=0)
        symbols = np.concatenate(self.symbols)
        emissions = np.stack([np.bincount(symbols, x, len(self.emit)) for x in np.concatenate(shares, axis=1)], axis=1)
        heads = self.place[(np.cumsum(self.rows) - self.rows)[self.rows > 0]]
        first = before[heads] * after.T[heads]
        return (first / first.sum(axis=1)[:, None]).sum(axis=0), moves * self.move, emissions, float(likelihood.sum())


def _symbols(words, groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*words.value)
        for batch in slices(batches, 4 << 20):
            token, group, first = _tokens(batch.column("text"), groups)
            symbol = vocabulary.read(token, group)[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([symbol[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())], ["text"])

    return run


def _expect(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, move, emit = model.value
        total = np.zeros((len(emit) + len(move) + 2, len(start)))
        for batch in slices(batches, 2 << 20):
            data, offsets = text_bytes(batch.column("text"))
            heads, moves, emissions, likelihood = Segments(np.frombuffer(data, np.int32), offsets // 4, move, emit).expected(start)
            total += np.concatenate([emissions, moves, heads[None], np.full((1, len(start)), likelihood)])
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, s]) for s in range(len(start)))], ["row", *(f"s{s}" for s in range(len(start)))])

    return run


def train(texts: DataFrame, words, symbols: int, groups: int, states: int, rounds: tuple[float, ...], seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, move and emission chances after Baum-Welch rounds over the given shares of the texts; a row of emissions for each symbol.

    The texts are stored as symbols once. A round whose share holds no text changes nothing.
    """
    random = np.random.default_rng(seed)
    start, move = np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    emit = random.uniform(0.5, 1.5, (symbols, states))
    columns = [f"s{s}" for s in range(states)]
    spark = texts.sparkSession
    texts = write_parquet(texts.mapInArrow(_symbols(words, groups), "text binary"), scratch_path(spark, "symbols"))
    for share in rounds:
        part = texts if share >= 1 else texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
        model = spark.sparkContext.broadcast(tuple(x.astype(np.float32) for x in (start, move, emit / emit.sum(axis=0))))  # enough for counts
        sums = part.mapInArrow(_expect(model), ", ".join(["row long", *(f"{c} double" for c in columns)])).groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
        total = np.zeros((symbols + states + 2, states))
        total[sums.column("row").to_numpy()] = np.stack([sums.column(c).to_numpy() for c in columns], axis=1)
        if not total.any():
            continue
        emit = total[:symbols] + 0.01 + 0.1 * total[:symbols].mean(axis=1, keepdims=True)
        move = total[symbols : symbols + states] + 1
        move, start = move / move.sum(axis=1, keepdims=True), total[symbols + states] + 1
        start = start / start.sum()
    return start, move, emit / emit.sum(axis=0)


def _score(words, model, groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (start, move, emit) = Vocabulary(*words.value), model.value
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, 4 << 20):
            token, group, first = _tokens(batch.column("text"), groups)
            symbol, count, known = vocabulary.read(token, group)
            likelihood = Segments(symbol, first, move, emit).ends(start)[0]
            shared = symbol < groups
            per_text = lambda x: np.diff(np.append(0, np.cumsum(x))[first])
            logs = np.where(known, np.log10(count + 1.0), 0)
            inside = np.where(shared, logs - np.log10(vocabulary.mass[np.where(shared, symbol, 0)]), 0)
            rows, size = row + np.arange(batch.num_rows), np.diff(first)
            row += batch.num_rows
            names = ["row", "doc_id", "n_tokens", "known", "logs", "score", "token", "times"]
            nothing = lambda n, kind: pa.nulls(n, kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), batch.column("doc_id"), pa.array(size), pa.array(per_text(known)), pa.array(per_text(logs)), pa.array(likelihood + per_text(inside)), nothing(len(rows), pa.int64()), nothing(len(rows), pa.int64())], names)
            text = np.repeat(rows, size)[~known]
            order = np.lexsort((token[~known], text))
            text, rare = text[order], token[~known][order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (rare[1:] != rare[:-1]))[: len(text)])
            n = len(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(text[new]), nothing(n, pa.int64()), *(nothing(n, k) for k in (pa.int64(), pa.int64(), pa.float64(), pa.float64())), pa.array(rare[new].view(np.int64)), pa.array(np.diff(np.append(new, len(text))))], names)

    return run


def score_texts(documents: DataFrame, learn_from: DataFrame, states: int = 6, symbols: int = 16_384, groups: int = 4_096, frequent: int = 250_000, rounds: tuple[float, ...] = (1.0,) * 12, seed: int = 1) -> DataFrame:
    """How likely every document is, by a model of the texts ``learn_from``.

    Tokens are words split by white space, A to Z in lower case, and one end for each text. Columns: ``doc_id``; ``n_tokens``; ``n_known``, tokens
    that occur in ``learn_from``; ``train_tokens`` there in all; ``base_score``, the log10 probability by the words' counts
    plus one; ``score``, that by a hidden Markov model with ``states`` states. A null or empty text is one end. Each row
    of ``documents`` gives one row. Without texts to learn from, all words are unknown.

    ``rounds`` gives the share of the texts, chosen by hash, for each Baum-Welch round; as given, each goes over everything. Up to ``symbols`` words have chances of their own, up to about ``frequent`` words are
    counted in the tasks; counts of rarer ones are joined.
    """
    spark = documents.sparkSession
    learn_from = learn_from.select("text")
    counts = learn_from.mapInArrow(_count(groups), "token long, part long, n long").groupBy("token").agg(F.min("part").alias("part"), F.sum("n").alias("n"))
    counts = write_parquet(counts, scratch_path(spark, "counts"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    level = F.floor(F.log2("n") * 8)
    levels = sorted(((r["level"], r["count"]) for r in counts.groupBy(level.alias("level")).count().toLocalIterator()), reverse=True)
    above = np.cumsum([n for _, n in levels])
    least = next((levels[i][0] for i in reversed(range(len(levels))) if above[i] <= frequent), 1 << 10)
    top = counts.where(level >= least).orderBy(F.desc("n"), "token").toArrow()
    token, part, count = (top.column(c).to_numpy() for c in ("token", "part", "n"))
    symbol = np.full(len(token) + 1, -1)
    symbol[: min(len(token), symbols)] = groups + np.arange(min(len(token), symbols))
    mass = np.ones(groups)
    others = counts.groupBy("part").agg(F.sum(F.col("n") + 1).alias("n")).toArrow()
    mass[others.column("part").to_numpy()] += others.column("n").to_numpy()
    np.subtract.at(mass, part[:symbols], count[:symbols] + 1.0)
    words = spark.sparkContext.broadcast((hash_table(token.view(np.uint64), np.arange(len(token))), np.append(count, 0), symbol, mass))

    model = spark.sparkContext.broadcast(train(learn_from, words, groups + symbols, groups, states, rounds, seed))
    kinds = "row long, doc_id long, n_tokens long, known long, logs double, score double, token long, times long"
    scored = write_parquet(documents.select("doc_id", "text").mapInArrow(_score(words, model, groups), kinds), scratch_path(spark, "scored"))
    rare = scored.where("token is not null").select("row", "token", "times").join(counts, "token")
    rare = rare.groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    none = F.coalesce("rare_logs", F.lit(0.0))
    return scored.where("token is null").drop("token", "times").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + none - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (F.col("score") + none).alias("score"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document, learned without the seventh of ids that is held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    return score_texts(documents, documents.where(~held_out)).withColumn("held_out", held_out)
