"""Weekly engagement scores, learned feature weights, trajectories and
trajectory archetypes.

Cohort statistics (per module and week, or per week) are aggregated in one
partial-aggregatable pass and joined back. Their row count is bounded by the
catalog (modules times the 39 scored weeks), which is what makes the
broadcast safe at any data size.
"""

from __future__ import annotations

import math

import numpy as np
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from learnlytics.functions.columns import clip01, round_even, success_flag
from learnlytics.operators.features import peer_zscore
from learnlytics.operators.stats import group_quantiles
from learnlytics.schema import ENGAGEMENT_FEATURES, KEY
from learnlytics.session import ship_package

TRAJECTORY_STEPS = 10
ADJ = [f"{c}_adj" for c in ENGAGEMENT_FEATURES]
SCALED = [f"{c}_s" for c in ENGAGEMENT_FEATURES]
EQUAL_WEIGHTS = {c: 1.0 / len(ENGAGEMENT_FEATURES) for c in ENGAGEMENT_FEATURES}


def cohort_zscore(weekly: DataFrame, by: Sequence[str] = ("code_module", "week"),
                  features: Sequence[str] = ENGAGEMENT_FEATURES, keep: Sequence[str] = (*KEY, "week")) -> DataFrame:
    """Course-adjusted features ``<x>_adj``: z-scores within module and week,
    pooling presentations (sample std; constant cohort divides by 1; a cohort
    of one row gives null), beside the columns ``keep``."""
    return peer_zscore(weekly, list(features), list(by), "_adj", keep=list(keep))


def _week_quantiles(df: DataFrame, cols: Sequence[str], by: str, lo: float, hi: float,
                    approx: bool, accuracy: int) -> DataFrame:
    if not approx:
        q = group_quantiles(df, cols, by, [lo, hi])
        return q.select(by, *[x for c in cols for x in (F.col(f"{c}__q0").alias(f"{c}__p_lo"),
                                                          F.col(f"{c}__q1").alias(f"{c}__p_hi"))])
    aggs = []
    for c in cols:
        q = F.percentile_approx(c, [lo, hi], accuracy)
        aggs += [q[0].alias(f"{c}__p_lo"), q[1].alias(f"{c}__p_hi")]
    return df.groupBy(by).agg(*aggs)


def quantile_scale(adj: DataFrame, cols: Sequence[str] = ADJ, by: str = "week",
                   lo: float = 0.01, hi: float = 0.99, approx: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """Scale each column to 0..1 between its ``lo`` and ``hi`` quantiles per
    ``by`` group: ``clip((x - p_lo) / (p_hi - p_lo), 0, 1)``, 0.5 for null x
    or an empty range.

    Exact quantiles interpolate linearly at position ``q (n - 1)`` and come
    from range-partitioned value counts (``group_quantiles``), so no task holds
    a whole group. ``approx=True`` uses the mergeable quantile sketch of
    ``percentile_approx`` (rank error ``n / accuracy``). Output columns drop
    the ``_adj`` suffix and add ``_s``.
    """
    stats = _week_quantiles(adj, cols, by, lo, hi, approx, accuracy)
    j = adj.join(F.broadcast(stats), [by], "left")
    out = []
    for c in cols:
        x, plo, phi = F.col(c), F.col(f"{c}__p_lo"), F.col(f"{c}__p_hi")
        name = (c[:-4] if c.endswith("_adj") else c) + "_s"
        val = (F.when(x.isNull() | plo.isNull() | (phi == plo), F.lit(0.5))
               .otherwise(clip01(F.try_divide(x - plo, phi - plo))))
        out.append(val.alias(name))
    keep = [c for c in adj.columns if c not in cols]
    return j.select(*keep, *out)


def engagement_score(scaled: DataFrame, weights: Mapping[str, float] | None = None,
                     keep: Sequence[str] | None = None) -> DataFrame:
    """``100 * sum(weight * scaled)``, clipped to 0..100 and rounded half to
    even to one decimal. Weights default to 1/7 each."""
    w = dict(weights or EQUAL_WEIGHTS)
    total = sum((F.lit(float(w[c])) * F.col(f"{c}_s") for c in ENGAGEMENT_FEATURES), F.lit(0.0))
    score = round_even(F.least(F.lit(100.0), F.greatest(F.lit(0.0), total * 100.0)), 1)
    cols = list(keep) if keep is not None else [*KEY, "week"]
    return scaled.select(*cols, score.alias("engagement_score"))


def enrolment_means(adj: DataFrame, cols: Sequence[str] = ADJ) -> DataFrame:
    """Per enrolment: number of weekly rows and the mean of each adjusted
    feature over them (nulls skipped)."""
    return adj.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("weeks"), *[F.avg(c).alias(c) for c in cols]
    )


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Global z-score with the population std; a constant column becomes 0.

    The means and deviations are one aggregate row, joined back by value.
    """
    stats = df.agg(*[x for c in cols for x in (F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s"))])
    row = stats.collect()[0]
    out = []
    for c in cols:
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        if m is None or s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*keep, *out)


def logistic_newton(data: DataFrame, cols: Sequence[str], label: str, c: float = 1.0,
                    max_iter: int = 100, tol: float = 1e-10) -> np.ndarray:
    """Coefficients and intercept (last) of the L2 logistic regression
    minimising ``0.5 |w|^2 + C * sum(log-loss)``, intercept unpenalised.

    Newton's method: each iteration is one aggregate over ``data`` giving
    the gradient and the Hessian (d + 1 and (d + 1)(d + 2)/2 sums, combined
    map-side), and a (d + 1)-square solve on the driver. It converges in a
    handful of passes where a first-order solver needs dozens.
    """
    d = len(cols)
    x = [F.col(col) for col in cols] + [F.lit(1.0)]
    y = F.col(label)
    b = np.zeros(d + 1)
    pairs = [(i, j) for i in range(d + 1) for j in range(i, d + 1)]
    for _ in range(max_iter):
        eta = sum((F.lit(float(b[i])) * x[i] for i in range(d + 1)), F.lit(0.0))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        fit = data.select(*cols, (p - y).alias("_r"), (p * (F.lit(1.0) - p)).alias("_w"))
        r, w = F.col("_r"), F.col("_w")
        row = fit.agg(*[F.sum(r * x[i]).alias(f"g{i}") for i in range(d + 1)],
                      *[F.sum(w * x[i] * x[j]).alias(f"h{i}_{j}") for i, j in pairs]).collect()[0]
        g = c * np.array([row[f"g{i}"] or 0.0 for i in range(d + 1)])
        h = np.zeros((d + 1, d + 1))
        for i, j in pairs:
            h[i, j] = h[j, i] = c * (row[f"h{i}_{j}"] or 0.0)
        g[:d] += b[:d]
        h[np.arange(d), np.arange(d)] += 1.0
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        b = b - step
        if np.max(np.abs(step)) < tol:
            return b
    raise RuntimeError(f"the logistic regression did not converge in {max_iter} passes")


def learn_feature_weights(means: DataFrame, info: DataFrame, cols: Sequence[str] = ADJ,
                          c: float = 1.0, max_iter: int = 100, tol: float = 1e-10) -> dict[str, float]:
    """Weights of the seven features from an L2 logistic regression of
    success (Pass or Distinction) on standardised enrolment means.

    The objective is ``0.5 |w|^2 + C * sum(log-loss)`` with an unpenalised
    intercept, fitted by ``logistic_newton``. Returns ``|w_i| / sum |w_j|``
    per feature name (without ``_adj``). Only sums reach the driver.
    """
    rows = means.join(info.select(*KEY, success_flag("final_result").alias("label")), KEY, "inner").dropna(
        subset=list(cols))
    names = [x[:-4] if x.endswith("_adj") else x for x in cols]
    stats = rows.agg(F.count(F.lit(1)).alias("_n"),
                     *[x for col in cols for x in (F.avg(col).alias(f"{col}__m"), F.stddev_pop(col).alias(f"{col}__s"))]
                     ).collect()[0]
    n = stats["_n"]
    if n == 0:
        return {k: 1.0 / len(names) for k in names}
    zcols = []
    for col in cols:
        m, s = stats[f"{col}__m"], stats[f"{col}__s"]
        zcols.append((F.lit(0.0) if not s else (F.col(col) - F.lit(m)) / F.lit(s)).alias(col))
    data = rows.select(F.col("label").cast("double").alias("label"), *zcols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        coef = logistic_newton(data, list(cols), "label", c, max_iter, tol)[: len(cols)]
    finally:
        data.unpersist()
    total = float(sum(abs(x) for x in coef))
    if total == 0.0:
        return {k: 1.0 / len(names) for k in names}
    return {k: float(abs(v)) / total for k, v in zip(names, coef)}


def weights_table(spark, weights: Mapping[str, float]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "feature string, weight double")


def score_trajectories(scores: DataFrame, info: DataFrame, steps: int = TRAJECTORY_STEPS) -> DataFrame:
    """Resample each enrolment's week-ordered scores to ``steps`` points.

    Point j interpolates linearly at position ``j (n - 1) / (steps - 1)`` of
    the n sorted scores (gaps between weeks are ignored; n = 1 repeats the
    value). An enrolment has at most 39 scored weeks, so its list is bounded.
    """
    j = scores.join(info.select(*KEY, "final_result"), KEY, "inner")
    g = j.groupBy(*KEY, "final_result").agg(
        F.array_sort(F.collect_list(F.struct("week", "engagement_score"))).alias("pts")
    )
    s = F.col("pts")
    n = F.size(s)

    def point(i):
        pos = i.cast("double") * (n - 1) / float(steps - 1)
        lo = F.floor(pos).cast("int")
        hi = F.least(lo + 1, n - 1)
        frac = pos - lo
        a = F.get(s, lo)["engagement_score"]
        b = F.get(s, hi)["engagement_score"]
        return a + (b - a) * frac

    traj = F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), point)
    return g.select(*KEY, "final_result", traj.alias("trajectory"))


# ---------------------------------------------------------------------------
# k-means with many starts, all advanced together
# ---------------------------------------------------------------------------

_MASK64 = (1 << 64) - 1


def _mix64(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser: a well-spread 64-bit hash of each value."""
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & np.uint64(_MASK64)
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & np.uint64(_MASK64)
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & np.uint64(_MASK64)
        return z ^ (z >> np.uint64(31))


def _uniform(h: np.ndarray, salt: int) -> np.ndarray:
    """A uniform number in (0, 1) per point and salt, from the point's hash."""
    z = _mix64(h ^ np.uint64(salt & _MASK64))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


class KMeansRuns:
    """Lloyd's k-means over an array column, with every (k, start) pair
    advanced together.

    Each iteration is one pass over the points: every task assigns its points
    to the nearest centre of every run with NumPy and emits partial sums per
    (run, cluster); Spark adds them up. Only the centres (runs times k
    vectors) and the totals reach the driver, so the points never leave the
    executors and the plan stays the same size whatever the number of runs.

    Starting centres follow k-means++: each next centre is drawn with
    probability proportional to the squared distance to those already chosen,
    by keeping the point with the smallest ``-ln(u) / d^2`` for a uniform u
    derived from a seeded hash of the point's key.
    """

    def __init__(self, points: DataFrame, vector: str, dim: int, id_cols: Sequence[str], seed: int = 42):
        ship_package(points.sparkSession)
        self.dim = dim
        self.seed = seed
        self._cached = points.select(
            F.xxhash64(F.lit(seed), *id_cols).alias("_h"),
            *[F.get(F.col(vector), i).cast("double").alias(f"_v{i}") for i in range(dim)],
        ).persist(StorageLevel.MEMORY_AND_DISK)
        # the points may come in a few parts or in hundreds; each pass needs one task per POINTS_PER_TASK
        tasks = max(1, -(-self._cached.count() // self.POINTS_PER_TASK))
        self.points = self._cached.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)

    POINTS_PER_TASK = 50_000
    #: Points compared with all centres at a time, so that the distances stay in the processor's cache.
    BLOCK = 1024

    def close(self):
        self.points.unpersist()
        self._cached.unpersist()

    @staticmethod
    def _matrix(pdf) -> tuple[np.ndarray, np.ndarray]:
        x = pdf.drop(columns="_h").to_numpy(np.float64)
        h = pdf["_h"].to_numpy().astype(np.int64).view(np.uint64)
        return x, h

    def init_plus_plus(self, runs: Sequence[tuple[int, int]]) -> dict:
        dim = self.dim
        centres = {run: [] for run in runs}
        kmax = max(k for k, _ in runs)
        for step in range(kmax):
            active = [run for run in runs if run[0] > step]
            chosen = {run: np.array(centres[run]) for run in active}
            salts = {run: (run[0] * 1_000_003 + run[1]) * 1009 + step for run in active}

            def pick(batches, chosen=chosen, salts=salts, active=active, step=step):
                best = {}
                for pdf in batches:
                    x, h = KMeansRuns._matrix(pdf)
                    if len(x) == 0:
                        continue
                    for run in active:
                        u = _uniform(h, salts[run])
                        if step == 0:
                            key = -np.log(u)
                        else:
                            d2 = ((x[:, None, :] - chosen[run][None, :, :]) ** 2).sum(-1).min(1)
                            with np.errstate(divide="ignore"):
                                key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                        i = int(np.argmin(key))
                        if run not in best or key[i] < best[run][0]:
                            best[run] = (float(key[i]), x[i].tolist())
                import pandas as pd
                rows = [(k, r, kv, v) for (k, r), (kv, v) in best.items()]
                yield pd.DataFrame(rows, columns=["k", "r", "key", "v"])

            picks = self.points.mapInPandas(pick, "k int, r int, key double, v array<double>")
            least = picks.groupBy("k", "r").agg(F.min(F.struct("key", "v")).alias("least")).collect()
            found = {(row["k"], row["r"]): row["least"] for row in least}
            for run in active:
                row = found.get(run)
                if row is None or row["key"] == float("inf"):
                    v = centres[run][-1] if centres[run] else [0.0] * dim
                else:
                    v = row["v"]
                centres[run].append([float(x) for x in v])
        return centres

    def step(self, centres: dict):
        """One Lloyd pass: new centres and the cost of the current ones."""
        runs = list(centres)
        mats = {run: np.array(centres[run], dtype=np.float64) for run in runs}
        dim = self.dim

        ends = np.cumsum([len(mats[run]) for run in runs])
        every = np.concatenate([mats[run] for run in runs])
        block = self.BLOCK

        def assign(batches):
            import pandas as pd
            acc = {run: (np.zeros(len(mats[run]), np.int64), np.zeros(len(mats[run])), np.zeros((len(mats[run]), dim)))
                   for run in runs}
            for pdf in batches:
                points, _ = KMeansRuns._matrix(pdf)
                for at in range(0, len(points), block):
                    x = np.ascontiguousarray(points[at:at + block].T)
                    # squared distances of all runs' centres, one dimension after the other
                    d = np.zeros((len(every), x.shape[1]))
                    for i in range(dim):
                        apart = x[i] - every[:, i:i + 1]
                        apart *= apart
                        d += apart
                    for run, end in zip(runs, ends):
                        n, cost, sums = acc[run]
                        k = len(n)
                        own = d[end - k:end]
                        a = own.argmin(0)
                        n += np.bincount(a, minlength=k)
                        cost += np.bincount(a, weights=own.min(0), minlength=k)
                        for i in range(dim):
                            sums[:, i] += np.bincount(a, weights=x[i], minlength=k)
            rows = []
            for (k, r), (n, cost, sums) in acc.items():
                for c in range(len(n)):
                    if n[c] > 0:
                        rows.append((k, r, c, int(n[c]), float(cost[c]), *sums[c].tolist()))
            yield pd.DataFrame(rows, columns=["k", "r", "c", "n", "cost", *axes])

        axes = [f"s{i}" for i in range(dim)]
        parts = self.points.mapInPandas(assign, ", ".join(["k int, r int, c int, n long, cost double", *[f"{a} double" for a in axes]]))
        totals = parts.groupBy("k", "r", "c").agg(*[F.sum(a).alias(a) for a in ("n", "cost", *axes)]).collect()
        new = {run: [list(c) for c in cs] for run, cs in centres.items()}
        cost = {run: 0.0 for run in centres}
        for row in totals:
            run = (row["k"], row["r"])
            new[run][row["c"]] = [row[a] / row["n"] for a in axes]
            cost[run] += row["cost"]
        return new, cost

    def fit(self, ks: Sequence[int], restarts: int, max_iter: int = 300, tol: float = 1e-9):
        """Run every (k, start) to convergence; return per k the lowest-cost
        centres and that cost."""
        runs = [(k, r) for k in ks for r in range(restarts)]
        centres = self.init_plus_plus(runs)
        cost = {}
        active = dict(centres)
        for _ in range(max_iter):
            if not active:
                break
            new, c = self.step(active)
            done = []
            for run in active:
                shift = max(max(abs(a - b) for a, b in zip(x, y)) for x, y in zip(new[run], active[run]))
                scale = max(1.0, max(abs(v) for cc in active[run] for v in cc))
                centres[run] = new[run]
                cost[run] = c[run]
                if shift <= tol * scale:
                    done.append(run)
            active = {run: centres[run] for run in active if run not in done}
        best = {}
        for k in ks:
            cbest, rbest = min((cost[(k, r)], r) for r in range(restarts))
            if (k, rbest) in active:
                raise RuntimeError(f"k-means with {k} clusters did not converge in {max_iter} passes")
            best[k] = (centres[(k, rbest)], cbest)
        return best

    def assign(self, df: DataFrame, vector: str, centres: Sequence[Sequence[float]], out: str = "cluster") -> DataFrame:
        """Label each row of ``df`` with the index of its nearest centre
        (the lowest index on a tie)."""
        def dist(c):
            return sum(((F.col(vector)[i] - F.lit(float(c[i]))) ** 2 for i in range(self.dim)), F.lit(0.0))
        lit = F.array(*[F.struct(F.lit(i).alias("i"), dist(c).alias("d")) for i, c in enumerate(centres)])
        best = F.array_min(F.transform(lit, lambda e: F.struct(e["d"].alias("d"), e["i"].alias("i"))))
        return df.withColumn(out, best["i"].cast("int"))


def cluster_trajectories(traj: DataFrame, k: int = 4, restarts: int = 20, seed: int = 42,
                         max_iter: int = 300) -> tuple[DataFrame, list[list[float]], float]:
    """k-means on unscaled trajectories (Euclidean), best of ``restarts``.

    Rows without a final result are dropped. Returns the rows with a
    ``cluster`` column, the centres and their within-cluster sum of squares.
    """
    rows = traj.where(F.col("final_result").isNotNull())
    km = KMeansRuns(rows, "trajectory", TRAJECTORY_STEPS, KEY, seed)
    try:
        centres, cost = km.fit([k], restarts, max_iter)[k]
    finally:
        km.close()
    return km.assign(rows, "trajectory", centres), centres, cost


def kmeans_elbow(traj: DataFrame, ks: Sequence[int] = range(2, 8), restarts: int = 10,
                 seed: int = 42, max_iter: int = 300) -> list[tuple[int, float]]:
    """Within-cluster sum of squares of the best start for each k."""
    rows = traj.where(F.col("final_result").isNotNull())
    km = KMeansRuns(rows, "trajectory", TRAJECTORY_STEPS, KEY, seed)
    try:
        best = km.fit(list(ks), restarts, max_iter)
    finally:
        km.close()
    return [(k, float(best[k][1])) for k in ks]


def cluster_profiles(clustered: DataFrame, steps: int = TRAJECTORY_STEPS) -> DataFrame:
    """Per cluster: members, element-wise mean trajectory, its level (mean of
    the points) and delta (mean of the last 3 minus mean of the first 3)."""
    g = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.avg(F.col("trajectory")[i]).alias(f"m{i}") for i in range(steps)],
    )
    level = sum((F.col(f"m{i}") for i in range(steps)), F.lit(0.0)) / steps
    delta = (sum((F.col(f"m{i}") for i in range(steps - 3, steps)), F.lit(0.0)) / 3
             - sum((F.col(f"m{i}") for i in range(3)), F.lit(0.0)) / 3)
    return g.select(
        F.col("cluster").cast("int").alias("cluster"), "members",
        F.array(*[F.col(f"m{i}") for i in range(steps)]).alias("mean_trajectory"),
        level.alias("level"), delta.alias("delta"),
    )


ARCHETYPES = ["Early Dropout", "Declining Engager", "Late Recoverer", "Steady Engager"]


def label_archetypes(profiles: DataFrame) -> DataFrame:
    """Name clusters, later rules overwriting earlier ones: lowest level is
    Early Dropout, lowest delta Declining Engager, highest delta Late
    Recoverer, the rest Steady Engager. Minima tie to the lowest cluster id,
    the maximum to the highest. The three picks are one aggregate row."""
    pick = profiles.agg(
        F.min_by("cluster", F.struct("level", "cluster")).alias("low_level"),
        F.min_by("cluster", F.struct("delta", "cluster")).alias("low_delta"),
        F.max_by("cluster", F.struct("delta", "cluster")).alias("high_delta"),
    ).collect()[0]
    c = F.col("cluster")
    # apply in order: the last matching rule wins
    label = F.lit("Steady Engager")
    rules = [(pick["low_level"], "Early Dropout"), (pick["low_delta"], "Declining Engager"),
             (pick["high_delta"], "Late Recoverer")]
    for cid, name in rules:
        if cid is not None:
            label = F.when(c == F.lit(cid), F.lit(name)).otherwise(label)
    return profiles.withColumn("archetype", label)


def stand_in_clusters(traj: DataFrame) -> DataFrame:
    """Clusters fixed by outcome (Withdrawn 0, Fail 1, Pass 2, Distinction 3),
    for checking the labelling without a fitted model."""
    order = F.create_map(*[F.lit(x) for kv in (("Withdrawn", 0), ("Fail", 1), ("Pass", 2), ("Distinction", 3))
                           for x in kv])
    return traj.where(F.col("final_result").isNotNull()).withColumn(
        "cluster", F.try_element_at(order, F.col("final_result")).cast("int")
    ).where(F.col("cluster").isNotNull())


def sample_per_group(df: DataFrame, by: Sequence[str], n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """Up to ``n`` rows per group, chosen uniformly by a seeded hash of the key.

    ``row_number() <= n`` lets Spark keep only each task's first n rows per
    group before the shuffle (a partial group limit), so a huge group never
    reaches one task whole.
    """
    from pyspark.sql import Window

    h = F.xxhash64(F.lit(seed), *key)
    w = Window.partitionBy(*by).orderBy(h, *key)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def archetype_trajectories(scores: DataFrame, archetypes: DataFrame, sample: int | None = 5,
                           seed: int = 42) -> DataFrame:
    """Weekly mean score of sampled members of each archetype (everyone when
    ``sample`` is None), with the sample size and the archetype's size."""
    members = archetypes.select(*KEY, "archetype")
    sizes = members.groupBy("archetype").agg(F.count(F.lit(1)).alias("archetype_size"))
    picked = members if sample is None else sample_per_group(members, ["archetype"], sample, seed, KEY)
    j = scores.join(picked, KEY, "inner")
    g = j.groupBy("archetype", "week").agg(
        F.count(F.lit(1)).alias("members_sampled"), F.avg("engagement_score").alias("mean_score")
    )
    return g.join(F.broadcast(sizes), ["archetype"], "left")
