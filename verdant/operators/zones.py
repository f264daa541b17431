"""Health zones: feature vectors, standardization, k-means, silhouette, labels."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import DEFAULTS, HEALTH_WEIGHTS, MODEL_FEATURES, STRESS_CODES
from verdant.operators.stats import in_few_tasks, scalars

# Stress label of each health rank (1 = lowest score); other ranks are HEALTHY.
RANK_LABELS = {1: "STRESSED", 2: "MILD_STRESS"}


def feature_matrix(features: DataFrame, names=MODEL_FEATURES, out: str = "features") -> DataFrame:
    """Add ``out``: the model features in fixed order, NULL replaced by 0."""
    return features.withColumn(out, F.array(*[
        F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names]))


class Standardizer:
    """z-scores per vector position with the population deviation.

    A position whose deviation is below ``eps`` scales to 0.  MLlib's
    ``StandardScaler`` divides by the sample deviation instead, hence this
    small fit/transform pair; only 2 x d scalars reach the driver.
    """

    def __init__(self, size: int, eps: float = DEFAULTS.constant_eps):
        self.size, self.eps = size, eps
        self.mean: list[float] = []
        self.std: list[float] = []

    def fit(self, df: DataFrame, col: str = "features") -> "Standardizer":
        exprs = []
        for j in range(self.size):
            exprs += [F.avg(F.col(col)[j]), F.stddev_pop(F.col(col)[j])]
        vals = scalars(df, *exprs)
        self.mean = [vals[2 * j] for j in range(self.size)]
        self.std = [vals[2 * j + 1] for j in range(self.size)]
        return self

    def transform(self, df: DataFrame, col: str = "features", out: str = "z") -> DataFrame:
        parts = []
        for j in range(self.size):
            mu, sd = self.mean[j], self.std[j]
            if sd is None or sd < self.eps:
                parts.append(F.lit(0.0))
            else:
                parts.append((F.col(col)[j] - F.lit(mu)) / F.lit(sd))
        return df.withColumn(out, F.array(*parts))


class KMeansRestarts:
    """k-means with several seeds; the clustering of lowest cost wins (ties: the lower seed)."""

    def __init__(self, k: int = DEFAULTS.n_clusters, restarts: int = DEFAULTS.kmeans_restarts,
                 seed: int = DEFAULTS.seed, max_iter: int = DEFAULTS.kmeans_max_iter,
                 tol: float = 1e-4, parallelism: int = 8):
        self.k, self.restarts, self.seed, self.max_iter, self.tol = k, restarts, seed, max_iter, tol
        self.parallelism = parallelism
        self.centers: list[list[float]] = []
        self.cost: float | None = None

    def fit(self, points: DataFrame, col: str = "z") -> "KMeansRestarts":
        data = in_few_tasks(points.select(array_to_vector(col).alias("features")))

        def run(restart: int) -> tuple[float, int, list[list[float]]]:
            model = KMeans(k=self.k, seed=self.seed + restart, maxIter=self.max_iter,
                           tol=self.tol).fit(data)
            return (model.summary.trainingCost, restart,
                    [c.tolist() for c in model.clusterCenters()])

        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            self.cost, _, self.centers = min(pool.map(run, range(self.restarts)))
        data.unpersist()
        return self

    def assign(self, points: DataFrame, col: str = "z", out: str = "cluster") -> DataFrame:
        """Add ``out``: the index of the nearest centre (ties: the lower index)."""
        dists = []
        for c in self.centers:
            centre = F.array(*[F.lit(float(v)) for v in c])
            diff = F.zip_with(F.col(col), centre, lambda a, b: (a - b) * (a - b))
            dists.append(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
        best, best_d = F.lit(0), dists[0]
        for j in range(1, len(dists)):
            closer = dists[j] < best_d
            best = F.when(closer, F.lit(j)).otherwise(best)
            best_d = F.when(closer, dists[j]).otherwise(best_d)
        return points.withColumn(out, best.cast("int"))


def health_labels(points: DataFrame, cluster: str = "cluster", col: str = "z",
                  names=MODEL_FEATURES, weights: dict | None = None) -> DataFrame:
    """Score each cluster's centre and give every point its cluster's label.

    The centre is the mean of the standardized vectors; the score a weighted
    sum of its entries.  Clusters are ranked by ascending score (ties by the
    smaller id): rank 1 is STRESSED, rank 2 MILD_STRESS, the rest HEALTHY.
    The centre table has one row per cluster, so the ranking window and the
    broadcast back to the points are bounded by the number of clusters.
    """
    weights = weights or HEALTH_WEIGHTS
    idx = {n: i for i, n in enumerate(names)}
    centres = points.groupBy(cluster).agg(*[
        F.avg(F.col(col)[idx[n]]).alias(n) for n in weights])
    score = None
    for n, wt in weights.items():
        term = F.lit(float(wt)) * F.col(n)
        score = term if score is None else score + term
    rank = F.row_number().over(Window.orderBy("health_score", cluster))
    label = F.coalesce(F.element_at(F.create_map(*[x for kv in RANK_LABELS.items()
                                                    for x in (F.lit(kv[0]), F.lit(kv[1]))]),
                                    rank), F.lit("HEALTHY"))
    codes = F.create_map(*[x for kv in STRESS_CODES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    table = (centres.withColumn("health_score", score)
             .withColumn("stress_label", label)
             .withColumn("stress_label_code", F.element_at(codes, F.col("stress_label")))
             .select(cluster, "health_score", "stress_label", "stress_label_code"))
    return points.join(F.broadcast(table), cluster, "left")


#: Points of one block that are compared with as many of another at a time; the distances
#: between them fit a processor's cache.
TILE = 256
#: Squared distances below this share of the points' squared lengths are taken from differences.
NEAR = 1e-8


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``.

    One matrix product gives |a|^2 - 2ab + |b|^2.  That is inexact for points that nearly
    coincide, so these are subtracted.
    """
    a_size, b_size = np.square(a).sum(axis=1), np.square(b).sum(axis=1)
    squares = (np.column_stack([-2 * a, a_size, np.ones(len(a))])
               @ np.column_stack([b, np.ones(len(b)), b_size]).T)
    near = NEAR * (a_size.max() + b_size.max())
    if squares.min() < near:
        i, j = np.nonzero(squares < near)
        squares[i, j] = np.square(a[i] - b[j]).sum(axis=1)
    return np.sqrt(squares, out=squares)


def _distance_sums(a: np.ndarray, b: np.ndarray, in_a: np.ndarray,
                   in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the sum of its distances to the other side's members of each cluster.

    ``in_a`` and ``in_b`` have a column for each cluster, with 1 for its members.
    """
    of_a, of_b = np.zeros(in_a.shape), np.zeros(in_b.shape)
    for i in range(0, len(a), TILE):
        for j in range(0, len(b), TILE):
            p, q = slice(i, i + TILE), slice(j, j + TILE)
            distance = _distances(a[p], b[q])
            of_a[p] += distance @ in_b[q]
            of_b[q] += distance.T @ in_a[p]
    return of_a, of_b


def _block_count(n: int, block_size: int) -> int:
    """Blocks of at most about ``block_size`` points; up to a dozen if they stay worth a task."""
    return max(1, -(-n // block_size), min(12, n // 2048))


def site_silhouettes(points: DataFrame, id_col: str, cluster: str = "cluster", col: str = "z",
                     block_size: int = 32_768) -> DataFrame:
    """Euclidean silhouette ``s`` of every point, exactly, with ``pid`` and ``own`` cluster.

    For each point, the mean distance to the members of each cluster is
    needed, which takes every pair of points.  Points are cut into blocks of
    about ``block_size``; each task receives two blocks, computes the distances between
    them in NumPy, a tile at a time, and emits only sums for each point and cluster.  So
    a distance is computed once for both of its points, and no pair becomes a row.  ``id_col``
    must identify points uniquely.
    A point alone in its cluster has 0; with a single cluster, so has every point.
    """
    pts = points.select(F.col(id_col).cast("string").alias("pid"),
                        F.col(cluster).cast("long").alias("cluster"), F.col(col).alias("v"))
    pts = pts.persist()
    blocks = _block_count(pts.count(), block_size)
    block = F.pmod(F.xxhash64("pid"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = pts.select("*", block.alias("block"), other.alias("other")).select(
        "pid", "cluster", "v", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))

    def block_sums(both: pd.DataFrame) -> pd.DataFrame:
        names, code = np.unique(both["cluster"].to_numpy(), return_inverse=True)
        v, member = np.stack(both["v"].to_numpy()), np.eye(len(names))[code]
        low = (both["block"] == both["low"]).to_numpy()
        sums, sizes = np.zeros(member.shape), np.zeros(member.shape)
        if both["low"].iat[0] == both["high"].iat[0]:
            sums = _distance_sums(v, v, member, member)[0]
            sizes = member.sum(axis=0) - member
        else:
            sums[low], sums[~low] = _distance_sums(v[low], v[~low], member[low], member[~low])
            sizes[low], sizes[~low] = member[~low].sum(axis=0), member[low].sum(axis=0)
        return pd.concat([pd.DataFrame({"pid": both["pid"], "cluster": name, "s": sums[:, k],
                                        "c": sizes[:, k].astype(np.int64)})
                          for k, name in enumerate(names)], ignore_index=True)

    # With more partitions than pairs of blocks, few tasks get several pairs.
    sums = (pairs.repartition(blocks * (blocks + 1), "low", "high").groupBy("low", "high")
            .applyInPandas(block_sums, "pid string, cluster long, s double, c long"))
    mean = F.col("s") / F.col("c")
    own = F.col("cluster") == F.col("own")
    per = (sums.groupBy("pid", "cluster").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
           .join(pts.select("pid", F.col("cluster").alias("own")), "pid").groupBy("pid", "own")
           .agg(F.max(F.when(own & (F.col("c") > 0), mean)).alias("a"),
                F.min(F.when(~own, mean)).alias("b")))
    return per.select("pid", "own", F.coalesce(
        F.try_divide(F.col("b") - F.col("a"), F.when(F.col("a").isNotNull() & F.col("b").isNotNull(),
                                                     F.greatest("a", "b"))), F.lit(0.0)).alias("s"))


def silhouette(points: DataFrame, id_col: str, cluster: str = "cluster", col: str = "z",
               block_size: int = 32_768) -> DataFrame:
    """Mean silhouette over all points, with the numbers of points and clusters.

    The mean is NULL with fewer than two clusters, or with every point alone in its own.
    """
    scores = site_silhouettes(points, id_col, cluster, col, block_size)
    n, clusters = F.count(F.lit(1)), F.count_distinct("own")
    return scores.agg(F.when((clusters > 1) & (clusters < n), F.avg("s")).alias("silhouette"),
                      n.alias("n_sites"), clusters.alias("n_clusters"))


def squared_silhouettes(points: DataFrame, cluster: str = "cluster", col: str = "z") -> DataFrame:
    """Silhouette ``s`` of every point by squared distances, with its ``own`` cluster.

    The mean squared distance to a cluster follows from its size, its mean and its mean
    squared length, so one pass over the points is enough.  A point alone in its cluster
    has 0; with a single cluster, so has every point.
    """
    size = F.aggregate(col, F.lit(0.0), lambda total, v: total + v * v)
    width = len((points.select(col).first() or [[]])[0])
    # One row for each cluster.
    clusters = points.where(F.col(cluster).isNotNull()).groupBy(cluster).agg(
        F.count(F.lit(1)), F.avg(size), F.array(*[F.avg(F.col(col)[j]) for j in range(width)])).collect()
    within, apart = [], []
    for name, n, mean_size, mean in clusters:
        inner = F.aggregate(F.zip_with(col, F.array(*map(F.lit, mean)), lambda a, b: a * b),
                            F.lit(0.0), lambda total, v: total + v)
        distance = F.greatest(size - 2 * inner + mean_size, F.lit(0.0))
        own = F.col(cluster) == name
        within.append(F.when(own & F.lit(n > 1), distance * n / max(n - 1, 1)))
        apart.append(F.when(~own, distance))
    if len(clusters) < 2:
        return points.select(F.col(cluster).cast("long").alias("own"), F.lit(0.0).alias("s"))
    a, b = F.coalesce(*within), F.array_min(F.array(*apart))
    return points.select(F.col(cluster).cast("long").alias("own"), F.coalesce(
        F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)).alias("s"))


def zone_quality(points: DataFrame, id_col: str, cluster: str = "cluster", col: str = "z",
                 label: str = "stress_label", acceptable: float = 0.3) -> DataFrame:
    """Size and mean silhouette of every zone, and whether the overall mean is acceptable."""
    return _by_zone(points, site_silhouettes(points, id_col, cluster, col), cluster, label, acceptable)


def zone_separation(points: DataFrame, cluster: str = "cluster", col: str = "z",
                    label: str = "stress_label", acceptable: float = 0.3) -> DataFrame:
    """As :func:`zone_quality`, by squared distances and in time linear in the points."""
    return _by_zone(points, squared_silhouettes(points, cluster, col), cluster, label, acceptable)


def _by_zone(points: DataFrame, scores: DataFrame, cluster: str, label: str,
             acceptable: float) -> DataFrame:
    names = points.select(F.col(cluster).cast("long").alias("own"), label).distinct()
    zones = scores.groupBy("own").agg(F.count(F.lit(1)).alias("n_sites"), F.sum("s").alias("total"))
    overall = Window.partitionBy()          # over one row per zone
    sites = F.sum("n_sites").over(overall)
    clusters = F.count(F.lit(1)).over(overall)
    defined = (clusters > 1) & (clusters < sites)
    return (zones.select("own", "n_sites", F.when(defined, F.col("total") / F.col("n_sites")).alias("mean_s"),
                         F.when(defined, F.sum("total").over(overall) / sites).alias("silhouette"))
            .join(F.broadcast(names), "own")
            .select(label, "n_sites", "mean_s", "silhouette",
                    (F.col("silhouette") > acceptable).alias("acceptable")))


def encode_labels(df: DataFrame, col: str = "stress_label"):
    """Codes of the labels present in alphabetical order, and the fitted indexer.

    Returns (mapping DataFrame ``stress_label, code``, ``StringIndexerModel``);
    ``IndexToString`` with the model's labels decodes codes.
    """
    from pyspark.ml.feature import StringIndexer
    model = StringIndexer(inputCol=col, outputCol="code", stringOrderType="alphabetAsc",
                          handleInvalid="skip").fit(df)
    rows = [(lab, i) for i, lab in enumerate(model.labels)]
    mapping = df.sparkSession.createDataFrame(rows, f"{col} string, code int")
    return mapping, model


def class_weights(df: DataFrame, col: str = "stress_label") -> DataFrame:
    """Balanced weights N / (k n_c) per label; the class table has k rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    tot = Window.partitionBy()
    return counts.select(col, "n", (F.sum("n").over(tot).cast("double")
                                    / (F.count(F.lit(1)).over(tot) * F.col("n")))
                         .alias("weight"))
