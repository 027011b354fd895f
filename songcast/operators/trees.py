"""Forests and boosted regression trees whose cost follows the rows, not the nodes.

Deep trees have tens of thousands of nodes with few rows each. Here only nodes with
many rows are split across tasks: each task adds up its rows by bin of each feature, and
the sums are merged. Once a node's rows are few, they are gathered and one task grows
everything below it, so a tree needs few jobs however deep it is.

`Forest` and `BoostedTrees` take the parameters of MLlib's regressors and follow
their rules: bins from a sample of about 10,000 rows, variance impurity, bootstrap samples and
a random subset of the features at each node of a forest, squared error in boosting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A tree is an array of nodes, its root first. Rows whose bin of `feature` is at most `cut`
# go to node `child`, the others to the one after it. A leaf has no child (0).
NODE = np.dtype([("feature", "i1"), ("cut", "u1"), ("child", "<i4"), ("value", "<f8")])

BINNING_ROWS = 10_000
BLOCK_ROWS = 100_000
# One task grows what lies below a node of at most so many rows: the least bound and the greatest.
GATHERED_ROWS = 100_000, 200_000
# Nodes of one level whose sums are held at once.
NODES_AT_ONCE = 2048


# ------------------------------------------------------------------- bins

def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Up to `bins` - 1 values between which about equally many of `values` lie."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) < bins:
        return middles
    stride, edges = len(values) / bins, []
    reached = np.cumsum(counts)
    for i, middle in enumerate(middles):
        target = stride * (len(edges) + 1)
        if abs(reached[i] - target) < abs(reached[i + 1] - target):
            edges.append(middle)
    return np.array(edges)


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each feature (column) of each row."""
    return np.stack([np.searchsorted(e, values[:, i]).astype(np.uint8) for i, e in enumerate(edges)], axis=1)


def leaves(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The node of `tree` at which each row of bins ends."""
    at, rows = np.zeros(len(codes), np.int32), np.arange(len(codes))
    feature, cut, child = (np.ascontiguousarray(tree[name]) for name in ("feature", "cut", "child"))
    while len(rows):
        here = at[rows]
        inner = child[here] > 0
        rows, here = rows[inner], here[inner]
        at[rows] = child[here] + (codes[rows, feature[here]] > cut[here])
    return at


# ----------------------------------------------------------------- splits

class Rules:
    """When and on which features nodes are split."""

    def __init__(self, features: int, considered: int, bins: int, depth: int, least_rows: int, least_gain: float, seed: int):
        self.features, self.considered, self.bins, self.depth = features, considered, bins, depth
        self.least_rows, self.least_gain, self.seed = least_rows, least_gain, seed

    def choose(self, nodes: int, *place: int) -> np.ndarray:
        """The features that each of `nodes` nodes considers, in rising order."""
        if self.considered == self.features:
            return np.tile(np.arange(self.features), (nodes, 1))
        order = np.random.default_rng([self.seed % 2**32, *place]).random((nodes, self.features)).argsort(axis=1)
        return np.sort(order[:, : self.considered], axis=1)


def bin_sums(codes, target, weight, node, chosen, bins: int) -> np.ndarray:
    """Weight and weighted target by node, considered feature and bin."""
    sums = np.empty((*chosen.shape, bins, 2))
    rows, weighted, size = np.arange(len(node)), weight * target, len(chosen) * bins
    for j in range(chosen.shape[1]):
        cell = node * bins + codes[rows, chosen[node, j]]
        sums[:, j, :, 0] = np.bincount(cell, weight, size).reshape(-1, bins)
        sums[:, j, :, 1] = np.bincount(cell, weighted, size).reshape(-1, bins)
    return sums


def best_splits(sums: np.ndarray, chosen: np.ndarray, rules: Rules) -> tuple[np.ndarray, np.ndarray]:
    """The best split of each node as NODE values, `child` 1 where it is worth making,
    and the weight and target sum of both its sides."""
    nodes = np.arange(len(sums))
    left = sums.cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        before = total[..., 1] ** 2 / total[..., 0]
        gain = left[..., 1] ** 2 / left[..., 0] + right[..., 1] ** 2 / right[..., 0] - before
    gain[(left[..., 0] < rules.least_rows) | (right[..., 0] < rules.least_rows)] = -np.inf
    flat = gain.reshape(len(sums), -1)
    best = flat.argmax(axis=1)
    at, cut = best // rules.bins, best % rules.bins
    weight, target = total[:, 0, 0, 0], total[:, 0, 0, 1]
    # Rounding makes tiny gains where all targets are equal.
    worth = flat[nodes, best] > np.maximum(1e-12 * before[:, 0, 0], rules.least_gain * weight)
    found = np.zeros(len(sums), NODE)
    found["feature"], found["cut"], found["child"], found["value"] = chosen[nodes, at], cut, worth, target / weight
    return found, np.stack([left[nodes, at, cut], right[nodes, at, cut]], axis=1)


def grow_below(codes, target, weight, depth: int, rules: Rules, *place: int) -> np.ndarray:
    """The tree of the given rows, whose root lies at `depth` of a larger one."""
    tree, node, start = [np.zeros(1, NODE)], np.zeros(len(codes), np.int64), 0
    tree[0]["value"] = np.average(target, weights=weight)
    while depth < rules.depth and len(codes):
        level = tree[-1]
        chosen = rules.choose(len(level), *place, depth)
        sides = np.zeros((len(level), 2, 2))
        for first in range(0, len(level), NODES_AT_ONCE):
            part = slice(first, first + NODES_AT_ONCE)
            own = slice(None) if len(level) <= NODES_AT_ONCE else (node >= first) & (node < first + NODES_AT_ONCE)
            sums = bin_sums(codes[own], target[own], weight[own], node[own] - first, chosen[part], rules.bins)
            with np.errstate(divide="ignore", invalid="ignore"):
                found, sides[part] = best_splits(sums, chosen[part], rules)
            found["value"] = level["value"][part]
            level[part] = found
        split = np.flatnonzero(level["child"])
        if not len(split):
            break
        start += len(level)
        level["child"][split] = start + 2 * np.arange(len(split))
        following = np.zeros(2 * len(split), NODE)
        following["value"] = (sides[split, :, 1] / sides[split, :, 0]).ravel()
        kept = level["child"][node] > 0
        codes, target, weight, node = codes[kept], target[kept], weight[kept], node[kept]
        right = codes[np.arange(len(node)), level["feature"][node]] > level["cut"][node]
        node = level["child"][node] - start + right
        tree.append(following)
        depth += 1
    return np.concatenate(tree)


# ------------------------------------------------------------------- jobs

class Sample:
    """The weight of each row in each tree: how often a bootstrap sample holds it, or
    whether a sample without repeats does."""

    def __init__(self, rate: float, repeats: bool, seed: int):
        self.rate, self.repeats, self.seed = rate, repeats, seed

    def __call__(self, rows: int, block: tuple[int, int], tree: int) -> np.ndarray:
        if self.rate == 1 and not self.repeats:
            return np.ones(rows)
        draw = np.random.default_rng([self.seed % 2**32, tree, *block])
        return (draw.poisson(self.rate, rows) if self.repeats else draw.random(rows) < self.rate).astype(float)


def _members(block, tree: np.ndarray, number: int, nodes: np.ndarray, sample: Sample):
    """The block's rows at the given nodes of a tree: place in `nodes`, row and weight."""
    place, codes, _ = block
    slot = np.full(len(tree), -1)
    slot[nodes] = np.arange(len(nodes))
    at, weight = slot[leaves(tree, codes)], sample(len(codes), place, number)
    rows = np.flatnonzero((at >= 0) & (weight > 0))
    return at[rows], rows, weight[rows]


def grow(blocks: RDD, rows: int, numbers: range, rules: Rules, sample: Sample) -> list[np.ndarray]:
    """One tree for each of `numbers` over all rows of `blocks`."""
    sc = blocks.context
    least, most = GATHERED_ROWS
    bound = max(least, min(most, rows * len(numbers) // 50))
    trees = [np.zeros(1, NODE) for _ in numbers]
    large = {i: np.zeros(1, int) for i in range(len(trees))} if rows > bound else {}
    small = [] if large else [(rows, i, 0, 0) for i in range(len(trees))]  # rows, tree, node, depth
    depth = 0
    while large:
        chosen = {i: rules.choose(len(nodes), numbers[i], depth) for i, nodes in large.items()}
        shared = sc.broadcast(({i: trees[i] for i in large}, large, chosen))

        def add_up(part: Iterator) -> Iterator:
            grown, wanted, features = shared.value
            sums = {}
            for block in part:
                for i, nodes in wanted.items():
                    node, own, weight = _members(block, grown[i], numbers[i], nodes, sample)
                    found = bin_sums(block[1][own], block[2][own], weight, node, features[i], rules.bins)
                    sums[i] = sums[i] + found if i in sums else found
            return iter(sums.items())

        def split(i: int, sums: np.ndarray) -> tuple:
            return i, best_splits(sums, shared.value[2][i], rules)

        merged = blocks.mapPartitions(add_up).reduceByKey(np.add, min(len(large), sc.defaultParallelism))
        depth, nodes_before, large = depth + 1, large, {}
        for i, (found, sides) in merged.map(lambda kv: split(*kv)).collect():
            nodes, tree = nodes_before[i], trees[i]
            worth = np.flatnonzero(found["child"])
            found["child"][worth] = len(tree) + 2 * np.arange(len(worth))
            tree[nodes] = found
            added, size = np.zeros(2 * len(worth), NODE), sides[worth, :, 0].ravel()
            added["value"] = sides[worth, :, 1].ravel() / size
            trees[i] = np.concatenate([tree, added])
            if depth < rules.depth:
                places = len(tree) + np.arange(len(added))
                if (size > bound).any():
                    large[i] = places[size > bound]
                small += [(n, i, p, depth) for n, p in zip(size[size <= bound], places[size <= bound])]

    # The largest come first, so dealing them out in turn gives each task about as many rows.
    small.sort(key=lambda s: (-s[0], *s[1:]))
    wanted = defaultdict(list)
    for number, (_, i, node, _) in enumerate(small):
        wanted[i].append((node, number))
    shared = sc.broadcast((trees, {i: np.array(pairs) for i, pairs in wanted.items()}))
    places = sc.broadcast(small)

    def deal(block) -> Iterator:
        grown, gathered = shared.value
        for i, pairs in gathered.items():
            node, own, weight = _members(block, grown[i], numbers[i], pairs[:, 0], sample)
            order = np.argsort(node, kind="stable")
            own, weight = own[order], weight[order]
            found, first = np.unique(node[order], return_index=True)
            for at, start, end in zip(found, first, [*first[1:], len(own)]):
                rows_here = own[start:end]
                yield int(pairs[at, 1]), (block[1][rows_here], block[2][rows_here], weight[start:end].astype(np.float32))

    def finish(part: Iterator) -> Iterator:
        gathered = defaultdict(list)
        for number, piece in part:
            gathered[number].append(piece)
        for number in list(gathered):
            codes, target, weight = map(np.concatenate, zip(*gathered.pop(number)))
            _, i, node, level = places.value[number]
            yield i, node, grow_below(codes, target, weight.astype(float), level, rules, numbers[i], node)

    total = sum(s[0] for s in small)
    tasks = max(1, min(len(small), max(sc.defaultParallelism, int(total // most) + 1)))
    below = defaultdict(list)
    for i, node, tree in blocks.flatMap(deal).partitionBy(tasks, int).mapPartitions(finish).collect():
        below[i].append((node, tree))
    return [_joined(tree, below[i]) for i, tree in enumerate(trees)]


def _joined(tree: np.ndarray, below: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """`tree` with the trees that continue it at some of its leaves."""
    parts, size = [tree], len(tree)
    for node, part in sorted(below, key=lambda b: b[0]):
        part["child"][part["child"] > 0] += size - 1
        tree[node] = part[0]
        parts.append(part[1:])
        size += len(part) - 1
    return np.concatenate(parts)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(examples: DataFrame, edges: list[np.ndarray], rows: int) -> RDD:
    """The examples (`x`, `y`) as blocks: their place, bins and target. Every level of a tree
    takes a task for each partition, so small partitions are put together."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, target, held = [], [], 0

        def packed() -> pa.RecordBatch:
            columns = {"codes": [b"".join(codes)], "target": [b"".join(target)]}
            return pa.RecordBatch.from_pydict(columns, pa.schema([("codes", pa.binary()), ("target", pa.binary())]))

        for batch in batches:
            if batch.num_rows:
                codes.append(binned(_matrix(batch.column(0)), edges).tobytes())
                target.append(batch.column(1).to_numpy().tobytes())
                held += batch.num_rows
            if held >= BLOCK_ROWS:
                yield packed()
                codes, target, held = [], [], 0
        if held:
            yield packed()

    def unpack(part: int, rows: Iterator) -> Iterator:
        for n, (codes, target) in enumerate(rows):
            yield (part, n), np.frombuffer(codes, np.uint8).reshape(-1, len(edges)), np.frombuffer(target)

    blocks = examples.mapInArrow(pack, "codes binary, target binary").rdd.mapPartitionsWithIndex(unpack)
    return blocks.coalesce(max(blocks.context.defaultParallelism, rows // BLOCK_ROWS))


def _prepared(estimator, dataset: DataFrame) -> tuple[RDD, int, list[np.ndarray]]:
    """The blocks of `dataset`, its number of rows and the edges of its bins."""
    features, label = estimator.getFeaturesCol(), estimator.getLabelCol()
    examples = dataset.select(vector_to_array(features).alias("x"), F.col(label).cast("double").alias("y"))
    rows, bins = examples.count(), estimator.getMaxBins()
    wanted = max(bins**2, BINNING_ROWS)
    sample = examples.select("x") if rows <= wanted else examples.select("x").sample(wanted / rows, estimator.getSeed())
    values = _matrix(sample.toArrow().column(0).combine_chunks())
    edges = [bin_edges(values[:, i], bins) for i in range(values.shape[1])]
    return _blocks(examples, edges, rows).persist(StorageLevel.MEMORY_AND_DISK), rows, edges


def _rules(estimator, features: int, considered: int) -> Rules:
    return Rules(
        features, considered, estimator.getMaxBins(), estimator.getMaxDepth(),
        estimator.getMinInstancesPerNode(), estimator.getMinInfoGain(), estimator.getSeed(),
    )


def _model(estimator, model: TreesModel) -> TreesModel:
    return model._set(featuresCol=estimator.getFeaturesCol(), predictionCol=estimator.getPredictionCol())


class Forest(RandomForestRegressor):
    """A forest of trees, each on a bootstrap sample and with a third of the features at each node."""

    def _fit(self, dataset: DataFrame) -> ForestModel:
        blocks, rows, edges = _prepared(self, dataset)
        try:
            rules = _rules(self, len(edges), -(-len(edges) // 3))
            sample = Sample(self.getSubsamplingRate(), True, self.getSeed())
            trees = grow(blocks, rows, range(self.getNumTrees()), rules, sample)
        finally:
            blocks.unpersist()
        return _model(self, ForestModel(trees, [1.0] * len(trees), edges))


class BoostedTrees(GBTRegressor):
    """Trees that each correct the squared error of those before."""

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        blocks, rows, edges = _prepared(self, dataset)
        rules = _rules(self, len(edges), len(edges))
        sample = Sample(self.getSubsamplingRate(), False, self.getSeed())
        trees, weights, held = [], [], [blocks]
        try:
            for number in range(self.getMaxIter()):
                trees += grow(blocks, rows, range(number, number + 1), rules, sample)
                weights.append(self.getStepSize() if number else 1.0)
                blocks = _corrected(blocks, trees[-1], weights[-1], first=number == 0)
                held.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                if len(held) > 2:  # the one before is complete, as a tree has been grown on it
                    held.pop(0).unpersist()
        finally:
            for left in held:
                left.unpersist()
        return _model(self, BoostedTreesModel(trees, weights, edges))


def _corrected(blocks: RDD, tree: np.ndarray, weight: float, first: bool) -> RDD:
    """The blocks with what the next tree has to learn: the gradient of the squared error,
    which is twice the error left."""
    shared = blocks.context.broadcast(tree)

    def correct(block):
        place, codes, target = block
        value = weight * shared.value["value"][leaves(shared.value, codes)]
        return place, codes, 2 * (target - value) if first else target - 2 * value

    return blocks.map(correct)


# ----------------------------------------------------------------- models

class TreesModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """Trees with their weights; the prediction is the weighted sum of what they predict,
    or its mean where `averaged`."""

    averaged = False

    def __init__(self, trees: list[np.ndarray], weights: list[float], edges: list[np.ndarray]):
        super().__init__()
        self.trees, self.treeWeights, self.edges = trees, weights, edges
        self._shared = None

    def _values(self, each_tree: bool) -> Column:
        if self._shared is None:
            self._shared = SparkSession.active().sparkContext.broadcast((self.trees, self.treeWeights, self.edges))
        shared, parts = self._shared, len(self.trees) if self.averaged else 1

        def predict(features: pd.Series) -> pd.Series:
            trees, weights, edges = shared.value
            if not len(features):
                return pd.Series([], dtype=object if each_tree else float)
            codes = binned(np.stack(features.to_numpy()), edges)
            values = (tree["value"][leaves(tree, codes)] for tree in trees)
            if each_tree:
                return pd.Series(list(np.stack(list(values), axis=1)))
            return pd.Series(sum(weight * value for weight, value in zip(weights, values)) / parts)

        udf = F.pandas_udf(predict, "array<double>" if each_tree else "double")
        return udf(vector_to_array(self.getFeaturesCol()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self._values(each_tree=False))

    def each_tree(self, dataset: DataFrame, output: str) -> DataFrame:
        """Append what each tree predicts, as one array."""
        return dataset.withColumn(output, self._values(each_tree=True))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class ForestModel(TreesModel):
    averaged = True


class BoostedTreesModel(TreesModel):
    pass


class _Writer(MLWriter):
    def __init__(self, model: TreesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model = self.model
        extra = {"treeWeights": model.treeWeights, "edges": [e.tolist() for e in model.edges]}
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, extraMetadata=extra)
        rows = [(i, tree.tobytes()) for i, tree in enumerate(model.trees)]
        self.sparkSession.createDataFrame(rows, "tree int, nodes binary").write.parquet(f"{path}/trees")


class _Reader(MLReader):
    def __init__(self, kind: type[TreesModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> TreesModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.schema("tree int, nodes binary").parquet(f"{path}/trees").collect()
        trees = [np.frombuffer(r["nodes"], NODE) for r in sorted(rows)]
        model = self.kind(trees, metadata["treeWeights"], [np.array(e) for e in metadata["edges"]])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model._resetUid(metadata["uid"])
