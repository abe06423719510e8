"""Gradient-boosted decision trees for two classes: fitted on a table of any size, and small enough to score inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.storage import stored

#: Gradients are summed as whole multiples of this, so that the order of the rows doesn't matter.
UNIT = 2.0**-24


class BoostedTrees:
    """Fits trees of a fixed depth to the gradient of the log loss, on binned features."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.edges: list[np.ndarray] = []
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.base = 0.0

    def fit(self, spark: SparkSession, rows: DataFrame) -> BoostedTrees:
        """Fit to all ``rows``, which need ``features`` (an array of doubles, equally long in all rows) and ``label`` (boolean).

        Rows that fall into the same bins are one row with a count. Each level of a tree takes one pass
        over these. Only sums by node, feature and bin reach the driver.
        """
        borders = [float(p) for p in np.linspace(0, 1, self.bins)[1:-1]]
        values = rows.select("label", F.posexplode("features").alias("feature", "value")).groupBy("feature")
        about = values.agg(F.percentile("value", borders).alias("edges"), F.avg(F.col("label").cast("int")).alias("share")).orderBy("feature").collect()
        self.edges = [np.unique(r.edges) for r in about]
        share = np.clip(about[0].share, 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        binned = rows.mapInArrow(self._binned_rows, "bins binary, label boolean").groupBy("bins", "label").agg(F.count("*").alias("times"))
        binned = stored(spark, binned, "binned-features")
        for _ in range(self.rounds):
            self.trees.append(self._tree(binned))
        return self

    def probability(self, features: np.ndarray) -> np.ndarray:
        return self._probability(self._binned(features))

    def _probability(self, binned: np.ndarray) -> np.ndarray:
        margin = np.full(len(binned), self.base)
        for feature, border, leaves in self.trees:
            margin += leaves[self._nodes(feature, border, binned, self.depth) - len(feature)]
        return 1 / (1 + np.exp(-margin))

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, f, "right") for e, f in zip(self.edges, features.T)]) if len(features) else np.zeros((0, len(self.edges)), int)

    def _binned_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, len(self.edges))
            bins = [row.tobytes() for row in self._binned(features).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([pa.array(bins, pa.binary()), batch.column("label")], ["bins", "label"])

    def _tree(self, rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The feature and bin that each inner node splits at, and the value of each leaf."""
        inner = 2**self.depth - 1
        feature, border, leaves = np.zeros(inner, int), np.full(inner, self.bins - 1), np.zeros(inner + 1)
        for level in range(self.depth):
            nodes = np.arange(2**level)
            g, h = self._sums(rows, feature, border, level).cumsum(axis=-1)
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = (g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)).reshape(len(nodes), -1)
            best = gain.argmax(axis=1)
            better = gain[nodes, best] > 1e-6
            at = nodes + len(nodes) - 1
            feature[at[better]], border[at[better]] = (part[better] for part in np.divmod(best, self.bins))
        # The last level's sums on both sides of its splits are those of the leaves.
        left = nodes, feature[at], border[at]
        for side, (side_g, side_h) in enumerate(((g[left], h[left]), (all_g[:, 0, 0] - g[left], all_h[:, 0, 0] - h[left]))):
            leaves[side::2] = self.rate * side_g / (side_h + 1)
        return feature, border, leaves

    def _sums(self, rows: DataFrame, feature: np.ndarray, border: np.ndarray, level: int) -> np.ndarray:
        """Gradients and their weights, summed by node of a level, feature and bin."""
        shape = 2, 2**level, len(self.edges), self.bins

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, shape[1] * shape[2] * shape[3]), np.int64)
            for batch in batches:
                if not batch.num_rows:
                    continue
                binned = np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(batch.num_rows, -1).astype(int)
                p, times = self._probability(binned), batch.column("times").to_numpy()
                label = batch.column("label").to_numpy(zero_copy_only=False)
                node = self._nodes(feature, border, binned, level) - (shape[1] - 1)
                cells = (node[:, None] * shape[2] + np.arange(shape[2])) * shape[3] + binned
                for k, value in enumerate((label - p, p * (1 - p))):
                    np.add.at(total[k], cells, (np.rint(value / UNIT).astype(np.int64) * times)[:, None])
            cell = np.flatnonzero(total.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cell, *total[:, cell])], ["cell", "gradient", "weight"])

        out = np.zeros((2, shape[1] * shape[2] * shape[3]))
        summed = rows.mapInArrow(sums, "cell long, gradient long, weight long").groupBy("cell").agg(F.sum("gradient"), F.sum("weight"))
        for cell, *both in summed.collect():
            out[:, cell] = both
        return out.reshape(shape) * UNIT

    @staticmethod
    def _nodes(feature: np.ndarray, border: np.ndarray, binned: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row reaches after so many levels."""
        node = np.zeros(len(binned), int)
        for _ in range(levels):
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > border[node])
        return node
