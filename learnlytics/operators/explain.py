"""Shapley explanations of the boosted risk model (path-dependent TreeSHAP,
Lundberg, Erion and Lee, 2018).

The fitted trees are model-sized: their node tables are shipped with the task
closure, so the rows never leave the executors. Contributions are in log-odds,
as the trees' leaf values are.

Path-dependent TreeSHAP has a closed form per leaf. Merge the splits on one
feature along the leaf's path into an interval (lo, hi] and a cover fraction
z (the product of child-to-parent cover ratios); let o be 1 when the row lies
in the interval. For the n distinct features of the path, feature u gets

    value * (o_u - z_u) * sum_k k! (n-1-k)! / n! * [t^k] prod_{s != u} (z_s + o_s t)

The weight k! (n-1-k)! / n! is the integral of t^k (1-t)^(n-1-k) over 0..1, so
the sum is that of prod_{s != u} (z_s (1-t) + o_s t). This is a polynomial of
degree n - 1, which Gauss-Legendre quadrature integrates exactly with n / 2
points. So a block of rows is explained with array operations, whatever the
depth of the trees.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.operators.features import RISK_FEATURES
from learnlytics.schema import KEY
from learnlytics.session import ship_package, spread


def tree_tables(model: PipelineModel) -> list[dict]:
    """Node arrays of every tree of the boosted stage: children, split
    feature and threshold, leaf value, cover (weight of the training rows) and
    the tree's weight in log-odds."""
    return [{k: v.tolist() for k, v in t.items()} | {"scale": 1.0} for t in model.stages[-1].trees()]


def expected_value(tree: dict, node: int = 0) -> float:
    """Cover-weighted mean leaf value of a tree."""
    if tree["left"][node] < 0:
        return tree["value"][node]
    c = tree["cover"][node]
    lft, rgt = tree["left"][node], tree["right"][node]
    return (tree["cover"][lft] * expected_value(tree, lft) + tree["cover"][rgt] * expected_value(tree, rgt)) / c


def leaf_paths(tree: dict) -> list[tuple[float, list[tuple[int, float, float, float]]]]:
    """Per leaf: its value and, per distinct feature on its path, (feature,
    lo, hi, z): the row follows the path on that feature when
    ``not x <= lo`` and ``x <= hi`` (a missing value goes right)."""
    left, right, feat, thr, value, cover = (tree[k] for k in ("left", "right", "feat", "thr", "value", "cover"))
    out = []
    stack = [(0, {})]
    while stack:
        j, path = stack.pop()
        if left[j] < 0:
            out.append((value[j], [(f, lo, hi, z) for f, (lo, hi, z) in path.items()]))
            continue
        f = feat[j]
        lo, hi, z = path.get(f, (-np.inf, np.inf, 1.0))
        for child, went_left in ((left[j], True), (right[j], False)):
            p = dict(path)
            frac = cover[child] / cover[j]
            p[f] = (lo, min(hi, thr[j]), z * frac) if went_left else (max(lo, thr[j]), hi, z * frac)
            stack.append((child, p))
    return out


#: Numbers that one step over a block of rows holds at most, per array.
BLOCK = 1 << 21


class Leaves:
    """One tree's leaves as arrays, with a slot per distinct feature of a leaf's path.

    Slots beyond a leaf's own path hold an interval without bounds and a cover
    fraction of 1, so they add nothing.
    """

    def __init__(self, tree: dict, n_features: int):
        leaves = leaf_paths(tree)
        depth = max(1, max(len(path) for _, path in leaves))
        shape = (len(leaves), depth)
        self.feature = np.zeros(shape, dtype=np.int64)
        self.low, self.high, self.cover = np.full(shape, -np.inf), np.full(shape, np.inf), np.ones(shape)
        used = np.zeros(shape, dtype=bool)
        for i, (_, path) in enumerate(leaves):
            for d, slot in enumerate(path):
                self.feature[i, d], self.low[i, d], self.high[i, d], self.cover[i, d] = slot
                used[i, d] = True
        self.open = np.isposinf(self.high)
        self.unbounded = ~used
        self.value = tree["scale"] * np.array([value for value, _ in leaves])[:, None]
        # slot -> feature column, for adding slots into features
        self.columns = np.zeros((used.size, n_features))
        self.columns[np.flatnonzero(used), self.feature[used]] = 1.0
        points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
        self.points = list(zip((points + 1) / 2, weights / 2))

    def add_to(self, x: np.ndarray, phi: np.ndarray) -> None:
        """Add this tree's contributions for the rows ``x`` into ``phi``."""
        step = max(1, BLOCK // self.feature.size)
        for at in range(0, len(x), step):
            values = x[at:at + step][:, self.feature]  # (row, leaf, slot)
            inside = (~(values <= self.low) & ((values <= self.high) | self.open)) | self.unbounded
            mean = np.zeros(values.shape)
            for t, weight in self.points:
                factor = self.cover * (1 - t) + t * inside
                mean += weight * factor.prod(-1, keepdims=True) / factor
            slots = self.value * (inside - self.cover) * mean
            phi[at:at + step] += slots.reshape(len(slots), -1) @ self.columns


#: Rows that one task explains: some seconds of work with hundreds of trees.
ROWS_PER_TASK = 2_000


def shap_values(rows: DataFrame, model: PipelineModel, features: Sequence[str] = RISK_FEATURES,
                keep: Sequence[str] = KEY) -> DataFrame:
    """Per row: the base value and one log-odds contribution per feature
    (``contributions`` in feature order); base + sum equals the model's
    log-odds for the row."""
    ship_package(rows.sparkSession)
    trees = tree_tables(model)
    base = sum(t["scale"] * expected_value(t) for t in trees)
    feats = list(features)
    keep = list(keep)

    def explain(batches):
        import pandas as pd

        leaves = [Leaves(t, len(feats)) for t in trees if t["left"][0] >= 0]
        for pdf in batches:
            xs = pdf[feats].astype(float).to_numpy()
            phi = np.zeros((len(xs), len(feats)))
            for t in leaves:
                t.add_to(xs, phi)
            res = pdf[keep].copy()
            res["base_value"] = base
            res["contributions"] = list(phi)
            yield res

    schema = rows.select(*keep).schema.simpleString()[7:-1]
    return spread(rows.select(*keep, *feats), ROWS_PER_TASK).mapInPandas(
        explain, f"{schema},base_value double,contributions array<double>")


def contributions_long(shap: DataFrame, features: Sequence[str] = RISK_FEATURES,
                       keep: Sequence[str] = KEY) -> DataFrame:
    """One row per (row, feature): the feature's contribution."""
    names = F.array(*[F.lit(f) for f in features])
    e = shap.select(*keep, F.posexplode("contributions").alias("i", "contribution"))
    return e.select(*keep, F.get(names, F.col("i")).alias("feature"), "contribution")


def rank_features(long: DataFrame) -> DataFrame:
    """Features by mean absolute contribution (one row per feature)."""
    g = long.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    # one row per feature: a window over that small table
    w = Window.orderBy(F.desc("mean_abs_contribution"), F.asc("feature"))
    return g.withColumn("feature_rank", F.row_number().over(w))


def top_risk_factors(long: DataFrame, k: int = 3, keep: Sequence[str] = KEY) -> DataFrame:
    """Per row, the ``k`` features that raise its risk most (largest positive
    contributions), as factor_1..factor_k. The per-row group is the feature
    list, so the window is bounded."""
    w = Window.partitionBy(*keep).orderBy(F.desc("contribution"), F.asc("feature"))
    ranked = long.where(F.col("contribution") > 0).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    g = ranked.groupBy(*keep).agg(F.array_sort(F.collect_list(F.struct("_r", "feature"))).alias("_f"))
    return g.select(*keep, *[F.get(F.col("_f"), i)["feature"].alias(f"factor_{i + 1}") for i in range(k)])
