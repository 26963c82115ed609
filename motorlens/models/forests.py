"""Random forests whose trees grow until their leaves are pure, for tables with many rows.

Rows are stored as the small codes of ``motorlens.models.boosting``. While a branch of a tree has many rows, sums over all tasks
decide its splits. Once it has few enough, its rows are brought together, and one task grows the rest of the branch. So the work
follows the rows that are still apart, not the number of nodes times the number of inputs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.models.boosting import BLOCK_ROWS, Coding, coded_blocks, number_cuts

# Tasks get the functions of this module by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BRANCH_ROWS = 1 << 21  # the most rows of a branch that one task grows
BRANCHES = 64  # a forest of few trees is cut into about as many branches, so that all tasks have work


class Tree(NamedTuple):
    """Nodes from the root on. An inner node tests the code in ``column``; its children are at ``left`` and ``left + 1``."""

    column: np.ndarray  # -1: a leaf
    cut: np.ndarray  # right are larger codes of a number, or this code of a category
    left: np.ndarray
    value: np.ndarray


KINDS = Tree(np.int16, np.uint16, np.int32, np.float64)


def goes_right(codes: np.ndarray, rows: np.ndarray, column: np.ndarray, cut: np.ndarray, numbers: int) -> np.ndarray:
    code = codes.ravel()[column.astype(np.int64) * codes.shape[1] + rows]
    return np.where(column < numbers, code > cut, code == cut)


def reach(tree: Tree, codes: np.ndarray, numbers: int) -> np.ndarray:
    """The leaf that each row comes to."""
    node, going = np.zeros(codes.shape[1], np.int64), np.arange(codes.shape[1])
    while True:
        here = node[going]
        inner = tree.column[here] >= 0
        going, here = going[inner], here[inner]
        if not len(going):
            return node
        node[going] = tree.left[here] + goes_right(codes, going, tree.column[here], tree.cut[here], numbers)


def drawn_slots(draw: np.random.Generator, count: int, slots: int, kept: int) -> np.ndarray | None:
    """For each of ``count`` nodes, ``kept`` different slots; None if all are kept."""
    if kept >= slots:
        return None
    chosen, node = np.zeros((count, slots), bool), np.arange(count)
    for last in range(slots - kept, slots):
        slot = draw.integers(0, last + 1, count)
        chosen[node, np.where(chosen[node, slot], last, slot)] = True
    return chosen


def sums_by_key(key: np.ndarray, weight: np.ndarray, residual: np.ndarray, keys: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys that occur, in order, with their sums. Many keys for few rows are sorted instead of counted."""
    if keys <= 4 * len(key):
        weights = np.bincount(key, weight, keys)
        found = np.flatnonzero(weights)
        return found, weights[found], np.bincount(key, residual, keys)[found]
    bits = int(len(key)).bit_length()
    ordered = np.sort(key << bits | np.arange(len(key)))
    order, key = ordered & ((1 << bits) - 1), ordered >> bits
    start = np.flatnonzero(np.diff(key, prepend=-1))
    if not len(start):
        return key, weight, residual
    return key[start], np.add.reduceat(weight[order], start), np.add.reduceat(residual[order], start)


def grow(coding: Coding, codes: np.ndarray, weight: np.ndarray, label: np.ndarray, depth: int, kept: int, min_rows: int,
         draw: np.random.Generator) -> tuple[Tree, np.ndarray]:
    """A tree for rows that one task holds, level by level, and what the splits on each slot take off the squared error."""
    numbers, levels, gains = len(coding.wide), [], np.zeros(coding.slots)
    node, count, made = np.zeros(len(label), np.int64), 1, 0
    for level in range(depth + 1):
        whole = np.bincount(node, weight, count)
        mean = np.bincount(node, weight * label, count) / whole
        tree = Tree(np.full(count, -1, KINDS.column), np.zeros(count, KINDS.cut), np.zeros(count, KINDS.left), mean)
        levels.append(tree)
        if level == depth:
            break
        apart = label - mean[node]  # from here on, the residuals of a node add up to 0
        spread = np.bincount(node, weight * apart ** 2, count)
        is_open = (spread > 1e-24 * whole * mean ** 2) & (whole >= 2 * min_rows)
        if not is_open.any():
            break
        chosen, residual = drawn_slots(draw, count, coding.slots, kept), weight * apart
        gain, slot, next_slot, of_node = np.zeros(count), np.zeros(count, int), len(coding.cuts), node * coding.slots
        for column, width in enumerate(coding.widths):
            first_slot = coding.wide[column] if column < numbers else next_slot
            next_slot += 0 if column < numbers else width - 1
            if chosen is None:
                part = node * width + codes[column], weight, residual
            else:
                at = np.flatnonzero(chosen[:, first_slot][node] if column < numbers else chosen.ravel()[of_node + first_slot + codes[column]])
                part = node[at] * width + codes[column][at], weight[at], residual[at]
            if not len(part[0]):
                continue
            key, rows_in, sum_in = sums_by_key(*part, count * width)
            of = key // width
            start = np.flatnonzero(np.diff(of, prepend=-1))
            sizes = np.diff(start, append=len(of))
            if column < numbers:
                upto = lambda part: np.cumsum(part) - np.repeat((np.cumsum(part) - part)[start], sizes)
                rows_in, sum_in = upto(rows_in), upto(sum_in)
            rows_out = whole[of] - rows_in
            fits = np.minimum(rows_in, rows_out) >= max(min_rows, 1)
            taken = np.where(fits, sum_in ** 2 * (1 / rows_in + 1 / np.maximum(rows_out, 1)), 0)
            best = np.maximum.reduceat(taken, start)
            at = np.flatnonzero(taken == np.repeat(best, sizes))[::-1]
            first = np.zeros(count, int)
            first[of[at]] = at
            better = of[start][best > gain[of[start]]]
            first = first[better]
            gain[better], tree.column[better], tree.cut[better] = taken[first], column, key[first] % width
            slot[better] = first_slot + (0 if column < numbers else key[first] % width)
        split = is_open & (gain > 1e-12 * spread)
        tree.column[~split] = -1
        np.add.at(gains, slot[split], gain[split])
        rank, made = np.cumsum(split) - 1, made + count
        tree.left[split] = made + 2 * rank[split]
        rows = np.flatnonzero(split[node])
        node, codes, weight, label = node[rows], codes.take(rows, axis=1), weight[rows], label[rows]
        count = 2 * int(split.sum())
        if not count:
            break
        node = 2 * rank[node] + goes_right(codes, np.arange(len(node)), tree.column[node], tree.cut[node], numbers)
    return Tree(*(np.concatenate(part) for part in zip(*levels))), gains


def drawn_rows(seed: int, tree: int, rows: int) -> np.ndarray:
    """How often a tree's draw with replacement has each row of a block."""
    return np.random.default_rng([seed, tree]).poisson(1.0, rows).astype(np.uint8)


class Top:
    """The first splits of a tree. ``large`` nodes are still to be split by sums over all tasks; ``branches`` are left to one task each."""

    def __init__(self, rows: int, mean: float, depth: int, limit: int):
        self.tree = Tree(*(np.array([v], kind) for v, kind in zip((-1, 0, 0, mean), KINDS)))
        self.depth, self.limit, self.large, self.branches = depth, limit, [], []
        self.levels = {}
        self.add(0, rows, 0)

    def add(self, node: int, rows: float, level: int) -> None:
        self.levels[node] = level
        if level < self.depth:
            (self.large if rows > self.limit else self.branches).append(node)

    def split(self, coding: Coding, splits: np.ndarray, whole: np.ndarray, right: np.ndarray) -> None:
        """Gives each large node its split, or leaves it a leaf for want of one."""
        nodes, self.large = self.large, []
        for node, split, of_node, of_right in zip(nodes, splits, whole.T, right.T):
            if split < 0:
                continue
            column, left, tree = coding.column[split], len(self.tree.column), self.tree
            tree.column[node], tree.left[node] = column, left
            tree.cut[node] = coding.right[split].argmax() - (column < len(coding.wide))
            sides = [of_node - of_right, of_right]
            self.tree = Tree(*(np.append(part, new).astype(kind) for part, new, kind in zip(tree, ([-1, -1], [0, 0], [0, 0], [s[1] / s[0] for s in sides]), KINDS)))
            for child, side in enumerate(sides, left):
                self.add(child, side[0], self.levels[node] + 1)

    def whole(self, branches: dict[int, Tree]) -> Tree:
        """The tree with its branches in place."""
        parts, size = [self.tree], len(self.tree.column)
        for node, branch in branches.items():
            branch = branch._replace(left=branch.left + np.int32(size - 1))
            for part, new in zip(self.tree, branch):
                part[node] = new[0]
            parts.append(Tree(*(part[1:] for part in branch)))
            size += len(branch.column) - 1
        return Tree(*(np.concatenate(part) for part in zip(*parts)))


def grow_forest(coding: Coding, blocks: DataFrame, rows: int, mean: float, *, trees: int, depth: int, share: float, min_rows: int, seed: int,
                branch_rows: int | None = None) -> tuple[list[Tree], np.ndarray]:
    """All trees, and the share of each slot in what the splits take off the squared error."""
    limit = branch_rows or min(BRANCH_ROWS, max(BLOCK_ROWS, trees * rows // BRANCHES))
    tops = [Top(rows, mean, depth, limit) for _ in range(trees)]
    kept, numbers, gains = max(int(np.ceil(share * coding.slots)), 1), len(coding.wide), np.zeros((trees, coding.slots))

    def read(frames: Iterator[pd.DataFrame], wanted: dict[int, tuple[Tree, list[int]]]) -> Iterator[tuple]:
        """The drawn rows of each block and tree, with the number of their node among the wanted ones."""
        for frame in frames:
            for row in frame.itertuples():
                label = np.frombuffer(row.labels, float)
                codes = np.frombuffer(row.codes, coding.kind).reshape(-1, len(label))
                for t, (tree, nodes) in wanted.items():
                    weight, place = drawn_rows(row.seed, t, len(label)), np.full(len(tree.column), -1)
                    place[nodes] = np.arange(len(nodes))
                    place = place[reach(tree, codes, numbers)]
                    used = (weight > 0) & (place >= 0)
                    yield t, row.seed, place[used], codes[:, used], weight[used], label[used]

    while wanted := {t: (top.tree, top.large) for t, top in enumerate(tops) if top.large}:

        def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held: dict[int, np.ndarray] = {}
            for t, _, place, codes, weight, label in read(frames, wanted):
                count, parts = len(wanted[t][1]), []
                for code, width in zip(codes, coding.widths):
                    key = place * width + code
                    parts.append([np.bincount(key, w, count * width).reshape(count, width) for w in (weight, weight * label)])
                held[t] = held.get(t, 0) + np.concatenate(parts, axis=2)
            for t, found in held.items():
                yield pd.DataFrame({"tree": [t], "sums": [found.tobytes()]})

        def choose(frame: pd.DataFrame) -> pd.DataFrame:
            t = int(frame.tree[0])
            count = len(wanted[t][1])
            found = sum(np.frombuffer(s).reshape(2, count, -1) for s in sorted(frame.sums))
            best = coding.best_splits(found, min_rows, drawn_slots(np.random.default_rng([seed, t, len(wanted[t][0].column), 0]), count, coding.slots, kept))
            return pd.DataFrame({"tree": [t], "best": [np.vstack([best[0], best[1], *best[2:]]).tobytes()]})

        found = blocks.mapInPandas(sums, "tree int, sums binary").groupBy("tree").applyInPandas(choose, "tree int, best binary")
        for t, best in found.collect():
            best = np.frombuffer(best).reshape(6, -1)
            splits = best[0].astype(int)
            np.add.at(gains[t], coding.slot[splits[splits >= 0]], best[1][splits >= 0])
            tops[t].split(coding, splits, best[2:4], best[4:])

    wanted = {t: (top.tree, top.branches) for t, top in enumerate(tops) if top.branches}
    left = {(t, node): depth - top.levels[node] for t, top in enumerate(tops) for node in top.branches}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for t, block, place, codes, weight, label in read(frames, wanted):
            found = [(node, place == i) for i, node in enumerate(wanted[t][1])]
            yield pd.DataFrame([(t, node, block, codes[:, at].tobytes(), weight[at].tobytes(), label[at].tobytes()) for node, at in found if at.any()],
                               columns=["tree", "node", "seed", "codes", "weights", "labels"])

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        t, node = int(frame.tree[0]), int(frame.node[0])
        frame = frame.sort_values(["seed", "codes"])
        weight, label = (np.frombuffer(b"".join(frame[c]), kind).astype(float) for c, kind in (("weights", np.uint8), ("labels", float)))
        codes = np.concatenate([np.frombuffer(c, coding.kind).reshape(len(coding.widths), -1) for c in frame.codes], axis=1)
        tree, of_slots = grow(coding, codes, weight, label, left[t, node], kept, min_rows, np.random.default_rng([seed, t, node, 1]))
        return pd.DataFrame([(t, node, *(part.tobytes() for part in tree), of_slots.tobytes())], columns=["tree", "node", *Tree._fields, "gains"])

    grown: list[dict[int, Tree]] = [{} for _ in tops]
    if wanted:
        spread = min(8 * len(left), 200 + trees * rows // (8 * BRANCH_ROWS))
        dealt = blocks.mapInPandas(deal, "tree int, node int, seed long, codes binary, weights binary, labels binary").repartition(spread, "tree", "node")
        for t, node, *parts, of_slots in dealt.groupBy("tree", "node").applyInPandas(
                finish, "tree int, node int, column binary, cut binary, left binary, value binary, gains binary").collect():
            grown[t][node] = Tree(*(np.frombuffer(part, kind) for part, kind in zip(parts, KINDS)))
            gains[t] += np.frombuffer(of_slots)
    shares = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
    return [top.whole(dict(sorted(of_tree.items()))) for top, of_tree in zip(tops, grown)], shares / (shares.sum() or 1)


class ForestModelWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        rows = [(t, *(bytearray(part.tobytes()) for part in tree)) for t, tree in enumerate(self.model.trees)]
        self.sparkSession.createDataFrame(rows, "tree int, column binary, cut binary, left binary, value binary").write.parquet(f"{path}/trees")


class ForestModelReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.parquet(f"{path}/trees").collect()
        model = ForestModel(trees=[Tree(*(np.frombuffer(part, kind) for part, kind in zip(r[1:], KINDS))) for r in sorted(rows, key=lambda r: r[0])])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class ForestModel(Model, MLWritable, MLReadable):
    """Fitted trees. Adds ``prediction``, the mean of the trees, and for a classifier ``probability`` of both classes."""

    fitted = Param(Params._dummy(), "fitted", "inputs, their codes, the range of the labels and the shares of the slots")

    def __init__(self, fitted: dict | None = None, trees: Sequence[Tree] = ()):
        super().__init__()
        self.trees, self._sent = list(trees), None
        if fitted is not None:
            self._set(fitted=fitted)

    def write(self) -> MLWriter:
        return ForestModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = self.getOrDefault("fitted")
        coding, (low, high) = Coding(fitted["cuts"], fitted["categories"], packed=False), fitted["range"]
        if self._sent is None:
            self._sent = dataset.sparkSession.sparkContext.broadcast([tuple(tree) for tree in self.trees])
        sent = self._sent

        @F.pandas_udf("double")
        def score(*inputs: pd.Series) -> pd.Series:
            codes = coding.encode([v.to_numpy(float) for v in inputs])
            total = sum(tree.value[reach(tree, codes, len(coding.wide))] for tree in (Tree(*parts) for parts in sent.value))
            return pd.Series(np.clip(total / len(sent.value), low, high))

        scored = score(*[F.col(c).cast("double") for c in fitted["inputs"]])
        if not fitted["classes"]:
            return dataset.withColumn("prediction", scored)
        rows = dataset.withColumn("_sure", scored)
        sure = F.col("_sure")
        return rows.withColumns({"probability": array_to_vector(F.array(1 - sure, sure)), "prediction": (sure > 0.5).cast("double")}).drop("_sure")

    @property
    def featureImportances(self) -> DenseVector:
        """What the splits on each encoded slot take off the squared error, as shares of 1."""
        return DenseVector(self.getOrDefault("fitted")["shares"])


class Forest(Estimator):
    """Fits trees to ``label``, each on its own draw of the rows. ``share`` of the encoded slots, drawn anew, is open to each split.

    With ``classes``, labels are 0 and 1. The split that takes most off their squared error also takes most off the Gini impurity.
    """

    def __init__(self, label: str, bins: int = 64, classes: bool = False, share: float | str = 1.0, **settings):
        super().__init__()
        self.numbers, self.categories = [], []
        self.label, self.bins, self.classes, self.share, self.settings = label, bins, classes, share, settings

    def reading(self, numbers: Sequence[str], categories: Sequence[str]) -> Forest:
        """Names the numeric columns and the columns of category indices to learn from."""
        self.numbers, self.categories = list(numbers), list(categories)
        return self

    def _fit(self, dataset: DataFrame) -> ForestModel:
        label = F.col(self.label).cast("double")
        rows, mean, low, high, *seen = dataset.agg(F.count(F.lit(1)), F.avg(label), F.min(label), F.max(label), *[F.max(c) for c in self.categories]).first()
        if not rows:
            raise ValueError("no rows to learn from")
        cuts = number_cuts(dataset, self.numbers, self.bins, rows, self.settings["seed"]) if self.numbers else []
        coding = Coding(cuts, [int(n or 0) + 1 for n in seen], packed=False)
        inputs, share = [*self.numbers, *self.categories], coding.slots ** -0.5 if self.share == "sqrt" else self.share
        tasks = max(min(dataset.sparkSession.sparkContext.defaultParallelism, -(-rows // BLOCK_ROWS)), -(-rows // (1 << 20)))
        blocks = coded_blocks(dataset, coding, inputs, self.label, self.settings["seed"]).repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trees, shares = grow_forest(coding, blocks, rows, mean, share=share, **self.settings)
        finally:
            blocks.unpersist()
        return ForestModel({"inputs": inputs, "cuts": [c.tolist() for c in coding.cuts], "categories": coding.categories, "classes": self.classes,
                            "range": [low, high], "shares": shares.tolist()}, trees)
