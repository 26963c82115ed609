"""Boosted regression trees over numbers and one-hot encoded categories, for tables with many rows.

Every input of a row is stored as a small code: the bin of a number, the index of a category, or eight yes/no inputs in one
byte. Spark keeps the codes in blocks of rows. For each level of a tree, the tasks add up rows and residuals by node and code;
the sums, whose size does not depend on the rows, decide all splits of the level. A category's sum is that of its one-hot slot,
so a row costs one step for each categorical input instead of one for each slot.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks get the functions of this module by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 1 << 16
TASK_ROWS = 1 << 20
ALONE_ROWS = 1 << 18  # up to as many rows, one task sums a level sooner than Spark starts a job for it
REFRESH = 25  # rounds after which scores are computed from the first blocks again, which bounds the lineage


def cut_values(values: np.ndarray, bins: int) -> list[float]:
    """The borders between bins: one bin for each distinct value, or ``bins`` of about equal size if there are more."""
    found, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    between = found[:-1] + np.diff(found) / 2
    if len(found) <= bins:
        return between.tolist()
    cuts, upto, size = [], np.cumsum(counts), counts.sum() / bins
    for i, border in enumerate(between):
        if abs(upto[i] - size * (len(cuts) + 1)) < abs(upto[i + 1] - size * (len(cuts) + 1)):
            cuts.append(float(border))
    return cuts


def number_cuts(df: DataFrame, columns: Sequence[str], bins: int, rows: int, seed: int) -> list[list[float]]:
    """Borders for each column. Above bins² rows (10,000 at least), a sample of about that size places them, as MLlib's trees do."""
    wanted = max(bins * bins, 10_000)
    known = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    known = known.sample(False, wanted / rows, seed) if rows > wanted else known
    return [cut_values(values, bins) for values in known.toPandas().to_numpy(float).T]


Rules = tuple[np.ndarray, np.ndarray]  # the column of each split, and the codes that it sends to the right


def nodes(codes: np.ndarray, rules: Rules) -> np.ndarray:
    """The node that each row reaches below the given splits, which are whole levels from the root on."""
    (column, right), rows = rules, codes.shape[1]
    node, place, flat = np.zeros(rows, int), np.arange(rows), codes.ravel()
    for level in range((len(column) + 1).bit_length() - 1):
        of_level = slice((1 << level) - 1, (2 << level) - 1)
        code = flat[(column[of_level] * rows)[node] + place]
        node = 2 * node + right[of_level].ravel()[node * right.shape[1] + code]
    return node


class Coding:
    """The codes of the inputs, and all splits that a tree can make on them, in the order of the encoded slots.

    Yes/no inputs share bytes if ``packed``. ``right[s]`` tells which codes of column ``column[s]`` split ``s`` sends to the right; the last row, split -1, sends none.
    """

    def __init__(self, cuts: Sequence[Sequence[float]], categories: Sequence[int], packed: bool = True):
        self.cuts, self.categories = [np.array(c, float) for c in cuts], list(categories)
        flags = [i for i, c in enumerate(cuts) if packed and len(c) == 1]
        self.bytes = [flags[i:i + 8] for i in range(0, len(flags), 8)]
        self.wide = [i for i, c in enumerate(cuts) if len(c) > packed]
        self.widths = [len(cuts[i]) + 1 for i in self.wide] + [1 << len(b) for b in self.bytes] + [n + 1 for n in categories]
        self.widths = self.widths or [1]
        splits = [(i, column, np.arange(self.widths[column]) > cut) for column, i in enumerate(self.wide) for cut in range(len(cuts[i]))]
        splits += [(i, len(self.wide) + b, np.arange(self.widths[len(self.wide) + b]) >> bit & 1 > 0) for b, of_byte in enumerate(self.bytes) for bit, i in enumerate(of_byte)]
        splits.sort(key=lambda s: s[0])
        self.slots = len(cuts) + sum(categories)
        slot = len(cuts)
        for column, n in enumerate(categories, len(self.wide) + len(self.bytes)):
            splits += [(slot + value, column, np.arange(n + 1) == value) for value in range(n)]
            slot += n
        self.kind = np.min_scalar_type(max(self.widths) - 1)
        self.slot = np.array([s[0] for s in splits], int)
        self.column = np.array([s[1] for s in splits] + [0], int)
        self.right = np.zeros((len(splits) + 1, max(self.widths)), bool)
        for s, (_, _, right) in enumerate(splits):
            self.right[s, :len(right)] = right

    def encode(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        """A row of codes for each column, from the numbers and then the category indices of some rows."""
        bins = lambda i: np.searchsorted(self.cuts[i], inputs[i])
        codes = [bins(i) for i in self.wide] + [sum(bins(i) << bit for bit, i in enumerate(b)) for b in self.bytes]
        codes += [np.minimum(np.nan_to_num(v, nan=n), n) for v, n in zip(inputs[len(self.cuts):], self.categories)]
        codes = codes or [np.zeros(len(inputs[0]))]
        return np.array(codes).astype(self.kind)

    def rules(self, splits: np.ndarray) -> Rules:
        """What tasks need to know of some splits."""
        return self.column[splits], self.right[splits]

    def best_splits(self, sums: np.ndarray, min_rows: int, allowed: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each node: its split (-1: none), what it takes off the squared error, and rows and residuals of the node and of its right side."""
        whole = sums[:, :, :self.widths[0]].sum(axis=2)
        split, taken, at_right = np.full(whole.shape[1], -1), np.zeros(whole.shape[1]), np.zeros_like(whole)
        able = np.flatnonzero(whole[0] >= 2 * max(min_rows, 1))
        if not len(self.slot) or not len(able):
            return split, taken, whole, at_right
        sums, of_able = sums[:, able], whole[:, able]
        right, start = np.zeros((2, len(able), len(self.slot))), 0
        for column, width in enumerate(self.widths):
            of_column, part = np.flatnonzero(self.column[:-1] == column), sums[:, :, start:start + width]
            if column < len(self.wide) + len(self.bytes):
                right[:, :, of_column] = part @ self.right[of_column, :width].T.astype(float)
            else:  # one code each
                right[:, :, of_column] = part[:, :, :-1]
            start += width
        left = of_able[:, :, None] - right
        fits = np.minimum(left[0], right[0]) >= max(min_rows, 1)
        if allowed is not None:
            fits &= allowed[able][:, self.slot]
        square = lambda part: part[1] ** 2 / np.maximum(part[0], 1)
        gain = np.where(fits, square(left) + square(right) - square(of_able)[:, None], 0)
        best, node = gain.argmax(axis=1), np.arange(len(able))
        found = gain[node, best] > 1e-12 * square(of_able)
        able, best, node = able[found], best[found], node[found]
        split[able], taken[able], at_right[:, able] = best, gain[node, best], right[:, node, best]
        return split, taken, whole, at_right


Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]  # codes, labels, scores, residuals, seed of its draws


def residuals(label: np.ndarray, score: np.ndarray, logistic: bool) -> np.ndarray:
    """The negative gradient of (label - score)², or of 2·ln(1 + e^(-2·label·score)) with labels -1 and 1."""
    return 4 * label / (1 + np.exp(np.minimum(2 * label * score, 700))) if logistic else 2 * (label - score)


def boost(coding: Coding, rows, total: Callable, advance: Callable, *, rounds: int, step: float, depth: int, min_rows: int, seed: int,
          row_share: float = 1.0, input_share: float = 1.0) -> list[dict]:
    """Grows one tree after the other. ``total`` adds up a function of all blocks; ``advance`` adds
    the last tree to their scores, or all trees so far to the first scores."""
    trees: list[dict] = []
    for k in range(rounds):
        splits, gains = np.empty(0, int), np.empty(0)
        value, is_open = np.zeros(1), np.ones(1, bool)
        for level in range(depth):
            draw = np.random.default_rng([seed, k, level])
            allowed = None
            if input_share < 1:
                kept = int(np.ceil(input_share * coding.slots))
                allowed = draw.random((1 << level, coding.slots)).argsort(axis=1) < kept
            at = np.flatnonzero(is_open)
            sums = total(rows, coding.widths, coding.rules(splits), is_open, k, row_share)
            best, gain, whole, right = coding.best_splits(sums, min_rows, None if allowed is None else allowed[at])
            mean = lambda part: part[1] / np.maximum(part[0], 1)
            value[at] = np.where(whole[0] > 0, mean(whole), value[at])
            of_level, split = np.full((2, len(is_open)), [[-1.0], [0.0]]), best >= 0
            of_level[:, at] = best, gain
            splits, gains = np.append(splits, of_level[0].astype(int)), np.append(gains, of_level[1])
            value, is_open, sides = np.repeat(value, 2), np.zeros(2 * len(is_open), bool), (whole - right, right)
            for side, part in enumerate(sides):
                child = 2 * at[split] + side
                value[child], is_open[child] = mean(part)[split], True
            if not is_open.any():
                break
        trees.append({"splits": splits, "gains": gains, "values": value * (step if k else 1.0)})
        if k + 1 < rounds:
            rows = advance(rows, [(coding.rules(t["splits"]), t["values"]) for t in (trees if len(trees) % REFRESH == 0 else trees[-1:])])
    return trees


def block_sums(block: Block, widths: list[int], rules: Rules, is_open: np.ndarray, tree: int, row_share: float) -> np.ndarray:
    """Rows and residuals of a block by open node and code, the columns side by side."""
    codes, _, _, residual, seed = block
    if row_share < 1:
        drawn = np.flatnonzero(np.random.default_rng([seed, tree]).random(len(residual)) < row_share)
        codes, residual = codes.take(drawn, axis=1), residual[drawn]
    node, parts, count = nodes(codes, rules), [], int(is_open.sum())
    if count < len(is_open):
        within = np.flatnonzero(is_open[node])
        node, codes, residual = (np.cumsum(is_open) - 1)[node[within]], codes.take(within, axis=1), residual[within]
    for of_column, width in zip(codes, widths):
        at = node * width + of_column
        parts.append([np.bincount(at, minlength=count * width).reshape(count, width), np.bincount(at, residual, count * width).reshape(count, width)])
    return np.concatenate(parts, axis=2)


def add_trees(block: Block, trees: list[tuple[Rules, np.ndarray]], logistic: bool) -> Block:
    codes, label, score, _, seed = block
    score = score + sum(values[nodes(codes, rules)] for rules, values in trees)
    return codes, label, score, residuals(label, score, logistic), seed


def coded_blocks(df: DataFrame, coding: Coding, inputs: Sequence[str], label: str, seed: int = 0) -> DataFrame:
    """(codes, labels, seed): the rows in blocks."""

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(parts: list) -> pd.DataFrame:
            codes, labels = np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[1] for p in parts])
            draws = int(np.frombuffer(codes.tobytes()[:4].ljust(4, b"\0"), np.uint32)[0]) ^ int(codes.sum(dtype=np.uint64) & 0x7FFFFFFF)
            return pd.DataFrame({"codes": [codes.tobytes()], "labels": [labels.tobytes()], "seed": [draws + seed]})

        parts, held = [], 0
        for frame in frames:
            if len(frame):
                values = frame.to_numpy(float)
                parts.append((coding.encode(values[:, :-1].T), values[:, -1]))
                held += len(frame)
            if held >= BLOCK_ROWS:
                yield block(parts)
                parts, held = [], 0
        if parts:
            yield block(parts)

    columns = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*inputs, label])]
    return df.select(*columns).mapInPandas(code, "codes binary, labels binary, seed long")


def read_block(codes: bytes, labels: bytes, seed: int, kind: np.dtype, logistic: bool) -> Block:
    label = np.frombuffer(labels, float)
    label = 2 * label - 1 if logistic else label
    return np.frombuffer(codes, kind).reshape(-1, len(label)), label, np.zeros(len(label)), label, seed


def boost_blocks(coding: Coding, blocks: list[Block], logistic: bool = False, **settings) -> list[dict]:
    """Trees for a bounded number of rows that one task holds."""
    total = lambda rows, *at: reduce(np.add, (block_sums(b, *at) for b in rows))
    advance = lambda rows, trees: [add_trees(b, trees, logistic) for b in (rows if len(trees) == 1 else blocks)]
    return boost(coding, blocks, total, advance, **settings)


def held_out_errors(folds: Sequence[tuple[Coding, DataFrame]], candidates: Sequence[dict]) -> list[float]:
    """The mean over all folds of each candidate's root mean squared error on the held-out rows of a bounded sample.

    A fold is its coding and its blocks with a column ``held``. Each task fits one candidate on one fold.
    """
    codings, settings = [coding for coding, _ in folds], list(candidates)

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        fold, candidate = int(frame.fold[0]), int(frame.candidate[0])
        coding = codings[fold]
        blocks = lambda held: [read_block(r.codes, r.labels, r.seed, coding.kind, False) for r in frame[frame.held == held].sort_values("seed").itertuples()]
        trees = [(coding.rules(t["splits"]), t["values"]) for t in boost_blocks(coding, blocks(False), **settings[candidate])]
        errors = np.concatenate([label - score for _, label, score, _, _ in (add_trees(b, trees, False) for b in blocks(True))])
        return pd.DataFrame({"candidate": [candidate], "error": [float(np.sqrt(np.mean(errors ** 2)))]})

    blocks = reduce(DataFrame.unionByName, [rows.withColumn("fold", F.lit(k)) for k, (_, rows) in enumerate(folds)])
    pairs = blocks.withColumn("candidate", F.explode(F.array(*[F.lit(i) for i in range(len(settings))])))
    spread = pairs.repartition(8 * len(folds) * len(settings), "fold", "candidate")
    found = spread.groupBy("fold", "candidate").applyInPandas(fit, "candidate int, error double").collect()
    return [float(np.mean(sorted(r["error"] for r in found if r["candidate"] == i))) for i in range(len(settings))]


def boost_table(coding: Coding, blocks: DataFrame, rows: int, logistic: bool, **settings) -> list[dict]:
    """Trees for any number of rows, which stay in the tasks. Few rows are left to one task, which grows all trees."""
    if rows <= ALONE_ROWS:
        held = blocks.repartition(1).rdd
        return held.mapPartitions(lambda part: [boost_blocks(coding, [read_block(*r, coding.kind, logistic) for r in part], logistic, **settings)]).first()
    tasks = max(min(blocks.sparkSession.sparkContext.defaultParallelism, -(-rows // BLOCK_ROWS)), -(-rows // TASK_ROWS), 1)
    kind = coding.kind
    first = blocks.repartition(tasks).rdd.map(lambda r: read_block(*r, kind, logistic)).persist(StorageLevel.MEMORY_AND_DISK)
    kept = [first]

    def total(rdd, *at) -> np.ndarray:
        def of_task(held: Iterator[Block]) -> Iterator[np.ndarray]:
            sums = None
            for block in held:
                part = block_sums(block, *at)
                sums = part if sums is None else sums + part
            return iter([] if sums is None else [sums])

        return rdd.mapPartitions(of_task).treeReduce(np.add, 1 if tasks <= 32 else 2)

    def advance(rdd, trees: list):
        kept.append((rdd if len(trees) == 1 else first).map(lambda block: add_trees(block, trees, logistic)).persist(StorageLevel.MEMORY_AND_DISK))
        if len(kept) > 3:  # the scores before the last ones are no longer read
            kept.pop(1).unpersist()
        return kept[-1]

    try:
        return boost(coding, first, total, advance, **settings)
    finally:
        for rdd in kept:
            rdd.unpersist()


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees. Adds ``prediction``, and for a classifier ``probability`` of both classes."""

    fitted = Param(Params._dummy(), "fitted", "inputs, their codes, and the trees")

    def __init__(self, fitted: dict | None = None):
        super().__init__()
        if fitted is not None:
            self._set(fitted=fitted)

    def _coding(self) -> Coding:
        fitted = self.getOrDefault("fitted")
        return Coding(fitted["cuts"], fitted["categories"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted, coding = self.getOrDefault("fitted"), self._coding()
        trees = [(coding.rules(np.array(t["splits"], int)), np.array(t["values"])) for t in fitted["trees"]]

        @F.pandas_udf("double")
        def score(*inputs: pd.Series) -> pd.Series:
            codes = coding.encode([v.to_numpy(float) for v in inputs])
            return pd.Series(sum(values[nodes(codes, rules)] for rules, values in trees))

        scored = score(*[F.col(c).cast("double") for c in fitted["inputs"]])
        if not fitted["logistic"]:
            return dataset.withColumn("prediction", scored)
        rows = dataset.withColumn("_margin", scored)
        sure = 1 / (1 + F.exp(-2 * F.col("_margin")))
        return rows.withColumns({"probability": array_to_vector(F.array(1 - sure, sure)), "prediction": (F.col("_margin") > 0).cast("double")}).drop("_margin")

    @property
    def featureImportances(self) -> DenseVector:
        """What the splits on each encoded slot take off the squared error, as shares of 1."""
        coding = self._coding()
        sums = np.zeros(coding.slots)
        for tree in self.getOrDefault("fitted")["trees"]:
            splits = np.array(tree["splits"], int)
            np.add.at(sums, coding.slot[splits[splits >= 0]], np.array(tree["gains"])[splits >= 0])
        return DenseVector(sums / (sums.sum() or 1))


class BoostedTrees(Estimator):
    """Fits trees to ``label`` from numeric columns and columns of category indices."""

    def __init__(self, numbers: Sequence[str], categories: Sequence[str], label: str, bins: int = 255, logistic: bool = False, **settings):
        super().__init__()
        self.numbers, self.categories, self.label, self.bins, self.logistic, self.settings = list(numbers), list(categories), label, bins, logistic, settings

    def coding(self, dataset: DataFrame) -> tuple[Coding, int]:
        """The codes of the inputs, and the number of rows."""
        seen = dataset.agg(F.count(F.lit(1)), *[F.max(c) for c in self.categories]).first()
        cuts = number_cuts(dataset, self.numbers, self.bins, seen[0], self.settings["seed"]) if self.numbers else []
        return Coding(cuts, [int(n or 0) + 1 for n in seen[1:]]), seen[0]

    def blocks(self, dataset: DataFrame, held: Column) -> tuple[Coding, DataFrame]:
        """The codes as the rows that are not ``held`` give them, and all rows in blocks."""
        coding, _ = self.coding(dataset.filter(~held))
        parts = [coded_blocks(dataset.filter(held == side), coding, [*self.numbers, *self.categories], self.label).withColumn("held", F.lit(side)) for side in (False, True)]
        return coding, parts[0].unionByName(parts[1])

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        coding, rows = self.coding(dataset)
        if not rows:
            raise ValueError("no rows to learn from")
        inputs = [*self.numbers, *self.categories]
        trees = boost_table(coding, coded_blocks(dataset, coding, inputs, self.label), rows, self.logistic, **self.settings)
        return BoostedTreesModel({
            "inputs": inputs, "cuts": [c.tolist() for c in coding.cuts], "categories": coding.categories, "logistic": self.logistic,
            "trees": [{name: part.tolist() for name, part in tree.items()} for tree in trees],
        })
