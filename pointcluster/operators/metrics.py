"""Cluster-quality measures computed from assigned points.

All of these reduce the points to per-cluster aggregates in one pass (partial
aggregation map-side), and combine the few resulting rows afterwards. The
silhouette estimate compares a hash-chosen sample of points with a bounded,
hash-chosen reference set per cluster, so its cost does not grow with the
square of the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointcluster.functions.seeds import seed_fraction, seed_key


def davies_bouldin(spark: SparkSession, assigned: DataFrame, model, distance_col: str = "distance") -> DataFrame:
    """``clusters, db_index``: the mean over clusters of the worst
    ``(S_i + S_j) / d(c_i, c_j)``, ``S`` being the mean member distance.

    ``db_index`` is null with fewer than two non-empty clusters.
    """
    spread = {
        r["cluster_id"]: r["s"]
        for r in assigned.groupBy("cluster_id").agg(F.avg(distance_col).alias("s")).collect()
    }
    centers = {int(c): list(v) for c, v in model}
    ids = sorted(spread)
    if len(ids) < 2:
        return spark.createDataFrame([(len(ids), None)], "clusters INT, db_index DOUBLE")
    worst = []
    for i in ids:
        best = None
        for j in ids:
            if j == i:
                continue
            d = math.sqrt(sum((a - b) ** 2 for a, b in zip(centers[i], centers[j])))
            r = (spread[i] + spread[j]) / d if d > 0 else math.inf
            best = r if best is None or r > best else best
        worst.append(best)
    return spark.createDataFrame([(len(ids), sum(worst) / len(worst))], "clusters INT, db_index DOUBLE")


def simplified_silhouette(two_nearest: DataFrame) -> DataFrame:
    """Per cluster ``n`` and ``mean_s`` where ``s = (b - a) / max(a, b)`` from the
    nearest (``a``) and second-nearest (``b``) centre distances; ``s = 0`` with
    a single centre or when both distances are 0."""
    a, b = F.col("a"), F.col("b")
    s = F.when(b.isNull(), F.lit(0.0)).when(F.greatest(a, b) == 0.0, F.lit(0.0)).otherwise(
        (b - a) / F.greatest(a, b)
    )
    return two_nearest.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.avg(s).alias("mean_s"))


def approx_distinct_cells(assigned: DataFrame, cell: float = 0.001, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct ``cell``-sized grid cells per cluster."""
    ix = F.floor(F.col("x") / F.lit(cell))
    iy = F.floor(F.col("y") / F.lit(cell))
    return assigned.groupBy("cluster_id").agg(F.approx_count_distinct(F.xxhash64(ix, iy), rsd).alias("cells"))


def approx_quantiles(assigned: DataFrame, probs=(0.5, 0.9), accuracy: int = 10_000, value: str = "distance") -> DataFrame:
    """Exact count and Greenwald-Khanna quantile estimates per cluster (rank
    error ``1 / accuracy``); each estimate is one of the observed values."""
    q = F.percentile_approx(value, list(probs), accuracy)
    out = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select("cluster_id", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def exact_medians(counted: DataFrame, key: str, value: str, times: str, width: float) -> DataFrame:
    """``key, median`` of values that occur ``times`` each; an even number has the mean of the two middle ones.

    Values are counted in bins of ``width`` first. Only the bins that hold a middle value are
    sorted, so no task holds all distinct values of a key.
    """
    binned = counted.select(key, value, times, F.floor(F.col(value) / F.lit(width)).alias("_bin"))
    bins = binned.groupBy(key, "_bin").agg(F.sum(times).alias("_n"))
    upto = Window.partitionBy(key).orderBy("_bin")
    total = F.sum("_n").over(Window.partitionBy(key))
    bins = bins.select(key, "_bin", "_n", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), total.alias("_total"))
    # One middle place for an odd total, two for an even one, counted from 0.
    middle = F.array_distinct(F.array(F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2)))
    places = bins.select(key, "_bin", "_n", "_before", F.explode(middle).alias("_place"))
    places = places.where((F.col("_place") >= F.col("_before")) & (F.col("_place") < F.col("_before") + F.col("_n")))
    held = binned.join(places.select(key, "_bin", "_before", "_place"), [key, "_bin"])
    past = F.col("_before") + F.sum(times).over(Window.partitionBy(key, "_bin", "_place").orderBy(value))
    found = held.select(key, value, times, "_place", past.alias("_past"))
    found = found.where((F.col("_place") < F.col("_past")) & (F.col("_place") >= F.col("_past") - F.col(times)))
    return found.groupBy(key).agg(F.avg(value).alias("median"))


def silhouette_estimate(
    members: DataFrame,
    dims: Sequence[str] = ("x", "y"),
    id_col: str = "trip_id",
    sample_size: int = 20_000,
    reference_size: int = 4_000,
    reference_sets: int = 4,
    seed: int = 7,
) -> tuple[float | None, int]:
    """Estimate the mean silhouette of a clustering of distinct points.

    A hash-chosen sample of about ``sample_size`` points is split, again by
    hash, into ``reference_sets`` groups. Each group has its own reference
    set per cluster: the ``reference_size`` points of that cluster with the
    smallest hash under the group's seed (all of them when the cluster is
    smaller). All reference sets are picked in one scan and broadcast
    (bounded by groups x clusters x ``reference_size`` points). Each sampled
    point is scored with NumPy inside ``mapInPandas``: ``a`` and ``b`` are its
    mean distances to the references of its own and of the nearest other
    cluster. Independent reference sets keep one unlucky draw from biasing
    every point the same way. Returns ``(mean s, clusters)``.
    """
    from pointcluster.operators.kmeans import select_seeds_multi

    spark = members.sparkSession
    sizes = {r["cluster_id"]: r["n"] for r in members.groupBy("cluster_id").count().withColumnRenamed("count", "n").collect()}
    if not sizes:
        return None, 0
    total = sum(sizes.values())
    seeds = [f"{seed}r{g}" for g in range(reference_sets)]
    refs = select_seeds_multi(members, reference_size, id_col, list(dims), seeds, group_col="cluster_id")
    ref_ids = {(gi, c): {i for i, _ in v} for gi, s_ in enumerate(seeds) for c, v in refs[s_].items()}
    ref_pts = {(gi, c): np.array([p for _, p in v], dtype=float) for gi, s_ in enumerate(seeds) for c, v in refs[s_].items()}
    bc = spark.sparkContext.broadcast((ref_ids, ref_pts, sizes))
    frac = min(1.0, sample_size / max(total, 1))
    draw = seed_fraction(seed_key(f"{seed}s", F.col(id_col)))
    sample = members.filter(draw < F.lit(frac)).select(
        id_col, "cluster_id", *dims, F.floor(draw / F.lit(frac) * reference_sets).cast("int").alias("_set")
    )

    def _score_against(pdf, rs, ids, pts, n_by, groups, gpos, dims, id_col):
        """Silhouettes of ``pdf``'s points against reference set ``rs``.

        Defined inside the estimator so tasks receive it with the closure.
        """
        refs = [pts[(rs, g)] for g in groups]
        ref_counts = np.array([len(r) for r in refs], dtype=float)
        xy = pdf[list(dims)].to_numpy(dtype=float)
        own = pdf["cluster_id"].map(gpos).to_numpy()
        pid = pdf[id_col].to_numpy()
        sums = np.zeros((len(pdf), len(groups)))
        for lo in range(0, len(pdf), 512):
            chunk = xy[lo : lo + 512]
            for j, ref in enumerate(refs):
                d = np.sqrt(((chunk[:, None, :] - ref[None, :, :]) ** 2).sum(axis=2))
                sums[lo : lo + 512, j] = d.sum(axis=1)
        rows = np.arange(len(pdf))
        in_ref = np.zeros(len(pdf), dtype=bool)
        for j, g in enumerate(groups):
            mask = own == j
            if mask.any():
                chosen = ids[(rs, g)]
                in_ref[mask] = np.isin(pid[mask], np.fromiter(chosen, dtype=pid.dtype, count=len(chosen)))
        m_own = ref_counts[own] - in_ref
        a = np.where(m_own > 0, sums[rows, own] / np.maximum(m_own, 1), 0.0)
        with np.errstate(invalid="ignore", divide="ignore"):
            means = sums / ref_counts[None, :]
        means[rows, own] = np.inf
        b = means.min(axis=1) if len(groups) > 1 else np.full(len(pdf), np.inf)
        den = np.maximum(a, b)
        with np.errstate(invalid="ignore", divide="ignore"):
            sil = np.where(np.isfinite(b) & (den > 0), (b - a) / den, 0.0)
        alone = np.array([n_by[groups[j]] <= 1 for j in own])
        sil[alone] = 0.0
        return pd.DataFrame({"s": sil})

    def score(batches):
        ids, pts, n_by = bc.value
        groups = sorted(n_by)
        gpos = {g: i for i, g in enumerate(groups)}
        for pdf in batches:
            if pdf.empty:
                continue
            parts = []
            for rs, part in pdf.groupby("_set", sort=False):
                parts.append(_score_against(part, rs, ids, pts, n_by, groups, gpos, dims, id_col))
            yield pd.concat(parts, ignore_index=True)

    est = sample.mapInPandas(score, "s DOUBLE").agg(F.avg("s")).collect()[0][0]
    return est, len(sizes)

