"""Lloyd's k-means with the project's rules, as Spark jobs.

Rules (they differ from textbook k-means and from ``pyspark.ml``):

* Seeds are the ``k`` distinct ids with the smallest MD5 of ``'<seed>:<id>'``,
  numbered from 0 by ascending id.
* A round assigns every point to its nearest centre (ties go to the lowest
  number); each centre with members becomes their unweighted mean; centres
  without members vanish and the rest are renumbered from 0 in order.
* A centre *moved* when ``sqrt(sum(|new - old|)) > tol`` (``tol = 0.1``).
  Rounds repeat until no centre moved, or until ``max_iter``.
* The final membership is the last round's: points are not reassigned to the
  final means.

Execution plan. Points are cached once. Each round is a single scan of the
cache: a NumPy kernel assigns whole batches and sums them up per cluster, so
only ``k`` rows per task cross the shuffle and only ``k`` rows reach the driver. Lineage stays one scan deep in
every round. Several independent fits (restarts, a sweep over ``k``, one fit
per day) run side by side: every round scans the points once for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pointcluster.functions.geometry import distance_to, nearest_center
from pointcluster.functions.seeds import PREFIX_SPACE, seed_key, seed_prefix
from pointcluster.operators.assign import assign_nearest

DEFAULT_TOL = 0.1
# Centre count above which literal centres would make generated code too large.
MAX_PASS_CENTERS = 4096


# ---------------------------------------------------------------------------
# Points


def expand_vector(df: DataFrame, vector_col: str, dims: int, prefix: str = "_d") -> tuple[DataFrame, list[str]]:
    """Turn an array column into ``dims`` double columns ``_d0 .. _d{dims-1}``."""
    names = [f"{prefix}{i}" for i in range(dims)]
    cols = [F.col(vector_col).getItem(i).cast("double").alias(n) for i, n in enumerate(names)]
    return df.select("*", *cols), names


def _coords(dims: Sequence[str]) -> list[Column]:
    return [F.col(d) for d in dims]


# ---------------------------------------------------------------------------
# Seeding


def select_seeds(
    points: DataFrame,
    k: int,
    id_col: str,
    dims: Sequence[str],
    seed: int | str = 42,
    group_col: str | None = None,
    oversample: float = 6.0,
    order: str = "id",
) -> dict[Hashable, list[tuple[int, list[float]]]]:
    """The ``k`` distinct ids with the smallest MD5 of ``'<seed>:<id>'``, per group.

    Returns ``{group: [(id, center), ...]}`` (group ``None`` without
    ``group_col``) sorted by ascending id, the seed numbering, or by hash
    with ``order='key'``. A group with fewer than ``k`` distinct ids gets all
    of them. See :func:`select_seeds_multi`.
    """
    return select_seeds_multi(points, k, id_col, dims, [seed], group_col, oversample, order)[seed]


def select_seeds_multi(
    points: DataFrame,
    k: int,
    id_col: str,
    dims: Sequence[str],
    seeds: Sequence[int | str],
    group_col: str | None = None,
    oversample: float = 6.0,
    order: str = "id",
) -> dict[Hashable, dict[Hashable, list[tuple[int, list[float]]]]]:
    """Seed sets for several hash seeds at once: ``{seed: {group: [...]}}``.

    One scan serves every seed. Each row's hash under each seed is compared
    with a per-(seed, group) threshold sized to keep about
    ``k + oversample * sqrt(k)`` ids; only the few survivors are
    de-duplicated (map-side first, so a hot id with many rows costs nothing
    extra) and ranked. A (seed, group) whose survivors hold fewer than ``k``
    ids is retried with a threshold eight times larger, up to the whole
    group. The ``k`` smallest hashes of a seed are a prefix of its ``k + 1``
    smallest, so ``order='key'`` lets a sweep over ``k`` share one call.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if order not in ("id", "key"):
        raise ValueError("order must be 'id' or 'key'")
    seeds = list(seeds)
    base = points.select(
        (F.col(group_col) if group_col else F.lit(0)).alias("_g"),
        F.col(id_col).alias("_id"),
        *[F.col(d).alias(f"_c{i}") for i, d in enumerate(dims)],
    )
    counts = {r["_g"]: r["n"] for r in base.groupBy("_g").agg(F.count(F.lit(1)).alias("n")).collect()}
    # ids below the threshold are about Poisson(target): k plus a margin of
    # several standard deviations leaves too few only rarely (then: retry)
    target = k + oversample * math.sqrt(k) + 32
    frac = {(si, g): min(1.0, target / max(n, 1)) for si in range(len(seeds)) for g, n in counts.items()}
    found: dict[tuple, list] = {}
    pending = set(frac)
    spark = points.sparkSession
    keyed = base.select(
        "*",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(si).alias("_s"), seed_key(s, F.col("_id")).alias("_key"))
                    for si, s in enumerate(seeds)
                ]
            )
        ),
    )
    lim_schema = T.StructType(
        [
            T.StructField("_s", T.IntegerType()),
            T.StructField("_g", base.schema["_g"].dataType),
            T.StructField("_limit", T.LongType()),
        ]
    )
    while pending:
        limits = [(si, g, int(math.ceil(frac[(si, g)] * PREFIX_SPACE))) for si, g in pending]
        lim_df = spark.createDataFrame(limits, lim_schema)
        # the limit table has one row per pending (seed, group): a bounded broadcast
        cand = (
            keyed.join(F.broadcast(lim_df), ["_s", "_g"])
            .filter(seed_prefix(F.col("_key")) < F.col("_limit"))
            .groupBy("_s", "_g", "_id")
            .agg(
                F.min("_key").alias("_key"),
                F.min(F.struct(*[F.col(f"_c{i}") for i in range(len(dims))])).alias("_p"),
            )
        )
        ranked = cand.withColumn(
            "_r", F.row_number().over(Window.partitionBy("_s", "_g").orderBy("_key", "_id"))
        ).filter(F.col("_r") <= k)
        got: dict[tuple, list] = {}
        for r in ranked.collect():
            got.setdefault((r["_s"], r["_g"]), []).append((r["_key"], r["_id"], [float(v) for v in r["_p"]]))
        for key in list(pending):
            rows = got.get(key, [])
            if len(rows) >= k or frac[key] >= 1.0:
                rows.sort(key=(lambda t: (t[0], t[1])) if order == "key" else (lambda t: t[1]))
                found[key] = [(i, c) for _, i, c in rows]
                pending.discard(key)
            else:
                frac[key] = min(1.0, frac[key] * 8)
    out: dict[Hashable, dict[Hashable, list]] = {}
    for si, s in enumerate(seeds):
        per = {g: found.get((si, g), []) for g in counts}
        out[s] = {None: per.get(0, [])} if group_col is None else per
    return out


def first_seeds(ranked: Sequence[tuple[int, list[float]]], k: int) -> list[list[float]]:
    """Starting centres for ``k`` from a hash-ordered seed list: its first ``k``
    entries, numbered by ascending id."""
    return [c for _, c in sorted(ranked[:k], key=lambda t: t[0])]


# ---------------------------------------------------------------------------
# Fit state


@dataclass
class RoundRecord:
    """What one round did, in the numbering used for its assignment."""

    round: int
    assign_centers: list[list[float]]
    counts: dict[int, int]
    means: dict[int, list[float]]
    shifts: dict[int, float]
    moved: int
    sum_distance: float | None = None
    sse: float | None = None

    @property
    def clusters(self) -> int:
        return len(self.counts)


@dataclass
class FitState:
    """One independent fit: its key, its group of points and its progress."""

    key: Hashable
    centers: list[list[float]]
    group: Hashable = None
    rounds: int = 0
    done: bool = False
    converged: bool = False
    history: list[RoundRecord] = field(default_factory=list)

    # --- results, valid once ``done``
    @property
    def last(self) -> RoundRecord:
        return self.history[-1]

    @property
    def final_centers(self) -> list[list[float]]:
        rec = self.last
        return [rec.means[c] for c in sorted(rec.means)]

    @property
    def final_counts(self) -> list[int]:
        rec = self.last
        return [rec.counts[c] for c in sorted(rec.counts)]

    @property
    def renumber(self) -> dict[int, int]:
        """Assignment id of the last round -> final cluster id."""
        return {c: i for i, c in enumerate(sorted(self.last.counts))}

    @property
    def sum_distance(self) -> float | None:
        return self.last.sum_distance

    @property
    def sse(self) -> float | None:
        return self.last.sse


def _centers_list(centers: Sequence[Sequence[float]]) -> list[tuple[int, list[float]]]:
    return [(i, [float(v) for v in c]) for i, c in enumerate(centers)]


def _lookup(values: Sequence[float], idx: Column) -> Column:
    """``values[idx]`` for a 0-based int column, from a literal array."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), idx + 1)


def _job_struct(coords, fit_idx, assign, cost_pair):
    """Per-point struct for one fit: its cluster under ``assign`` and, when
    ``cost_pair = (C, M)`` is given, the distance to the mean ``M`` of its
    cluster under ``C``."""
    fields = [F.lit(fit_idx).alias("fit")]
    if assign is not None:
        fields.append(nearest_center(coords, _centers_list(assign)).getField("cluster_id").alias("cid"))
    else:
        fields.append(F.lit(None).cast("int").alias("cid"))
    if cost_pair is not None:
        prev_centers, prev_means = cost_pair
        pc = nearest_center(coords, _centers_list(prev_centers)).getField("cluster_id")
        dims = len(coords)
        mean_cols = [
            _lookup([m[i] if m is not None else float("nan") for m in prev_means], pc) for i in range(dims)
        ]
        fields.append(distance_to(coords, mean_cols).alias("pd"))
    else:
        fields.append(F.lit(None).cast("double").alias("pd"))
    return F.struct(*fields)


def _collect_stats(stats_df, ndims):
    out: dict[int, dict] = {}
    for r in stats_df.collect():
        out.setdefault(r["fit"], {})[r["cid"]] = (
            int(r["n"]),
            [float(r[f"s{i}"]) for i in range(ndims)],
            float(r["spd"] or 0.0),
            float(r["spd2"] or 0.0),
        )
    return out


def _numpy_round_pass(points, dims, group_col, jobs):
    """The round pass as an Arrow-batched NumPy kernel.

    Used when the fits hold many centres in total (a sweep over ``k``, one fit
    per day, many dimensions): inlined literals would then exceed the size
    limit of generated code. Centres travel in one broadcast, bounded by
    :data:`MAX_PASS_CENTERS`, or of one fit's size; each batch is reduced to one row per
    ``(fit, cluster)`` inside the task, so only those rows are shuffled.
    """
    import numpy as np
    import pandas as pd

    spark = points.sparkSession
    spec = []
    for fit_idx, group, assign, cost_pair in jobs:
        a = np.asarray(assign, dtype=float) if assign is not None else None
        cp = None
        if cost_pair is not None:
            c, m = cost_pair
            mm = np.array([mi if mi is not None else [np.nan] * len(dims) for mi in m], dtype=float)
            cp = (np.asarray(c, dtype=float), mm)
        spec.append((fit_idx, group, a, cp))
    bc = spark.sparkContext.broadcast(spec)
    nd = len(dims)
    cols = ["fit", "cid", "n"] + [f"s{i}" for i in range(nd)] + ["spd", "spd2"]
    schema = "fit INT, cid INT, n BIGINT, " + ", ".join(f"s{i} DOUBLE" for i in range(nd)) + ", spd DOUBLE, spd2 DOUBLE"

    def nearest(x, centers):
        best = np.zeros(len(x), dtype=np.int64)
        best_d = np.full(len(x), np.inf)
        for j in range(len(centers)):
            diff = x - centers[j]
            d = np.sqrt((diff * diff).sum(axis=1))
            better = d < best_d
            best[better] = j
            best_d[better] = d[better]
        return best

    def kernel(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x_all = pdf[list(dims)].to_numpy(dtype=float)
            where = pdf.groupby(group_col, sort=False).indices if group_col else None
            rows = []
            for fit_idx, group, a, cp in bc.value:
                if group_col is None:
                    x = x_all
                elif group in where:
                    x = x_all[where[group]]
                else:
                    continue
                cid = nearest(x, a) if a is not None else np.full(len(x), -1)
                pdv = None
                if cp is not None:
                    pc = nearest(x, cp[0])
                    diff = x - cp[1][pc]
                    pdv = np.sqrt((diff * diff).sum(axis=1))
                for c in np.unique(cid):
                    m = cid == c
                    sums = x[m].sum(axis=0)
                    spd = float(pdv[m].sum()) if pdv is not None else None
                    spd2 = float((pdv[m] * pdv[m]).sum()) if pdv is not None else None
                    rows.append((fit_idx, int(c) if c >= 0 else None, int(m.sum()), *map(float, sums), spd, spd2))
            yield pd.DataFrame(rows, columns=cols)

    keep = ([group_col] if group_col else []) + list(dims)
    src = points.select(*keep)
    if group_col is not None:
        src = src.filter(F.col(group_col).isin(list({g for _, g, _, _ in jobs})))
    parts = src.mapInPandas(kernel, schema)
    aggs = [F.sum("n").alias("n")] + [F.sum(f"s{i}").alias(f"s{i}") for i in range(nd)]
    aggs += [F.sum("spd").alias("spd"), F.sum("spd2").alias("spd2")]
    stats = _collect_stats(parts.groupBy("fit", "cid").agg(*aggs), nd)
    bc.unpersist()
    return stats


# Centre coordinates (centres x dimensions, over all fits of a round) above
# which the round runs as a NumPy kernel instead of inlined expressions.
LITERAL_COORDINATES = 48


def _round_pass(points, dims, group_col, jobs, numpy_kernel=False):
    """One scan over ``points`` computing every job's per-cluster sums.

    ``jobs`` is a list of ``(fit_idx, group, assign_centers, cost_pair)``.
    Returns ``{fit_idx: {cid: (n, sums, sum_pd, sum_pd2)}}``.
    """
    total = sum(len(a or []) + (len(cp[0]) if cp else 0) for _, _, a, cp in jobs)
    if total > MAX_PASS_CENTERS and len(jobs) > 1:
        # More fits than one broadcast should carry take further scans.
        half = len(jobs) // 2
        return _round_pass(points, dims, group_col, jobs[:half], numpy_kernel) | _round_pass(
            points, dims, group_col, jobs[half:], numpy_kernel
        )
    if numpy_kernel or total * len(dims) > LITERAL_COORDINATES:
        return _numpy_round_pass(points, dims, group_col, jobs)
    return _collect_stats(_round_sums(points, dims, group_col, jobs), len(dims))


def _round_sums(points, dims, group_col, jobs):
    """Every job's per-cluster sums in generated code, centres as literals."""
    coords = _coords(dims)
    by_group: dict[Hashable, list] = {}
    for fit_idx, group, assign, cost_pair in jobs:
        by_group.setdefault(group, []).append(_job_struct(coords, fit_idx, assign, cost_pair))
    src = points
    if group_col is None:
        arr = F.array(*by_group[None])
    else:
        groups = list(by_group)
        src = points.filter(F.col(group_col).isin(groups))
        arr = None
        for g in groups:
            cond = F.col(group_col) == F.lit(g)
            arr = F.when(cond, F.array(*by_group[g])) if arr is None else arr.when(cond, F.array(*by_group[g]))
    exploded = src.select(F.inline(arr), *[F.col(c) for c in src.columns])
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(d)).alias(f"s{i}") for i, d in enumerate(dims)]
    aggs += [F.sum("pd").alias("spd"), F.sum(F.col("pd") * F.col("pd")).alias("spd2")]
    return exploded.groupBy("fit", "cid").agg(*aggs)


def _shift(new: Sequence[float], old: Sequence[float]) -> float:
    return math.sqrt(sum(abs(a - b) for a, b in zip(new, old)))


def _apply_round(state: FitState, stats: dict, tol: float, max_iter: int | None) -> None:
    rnd = state.rounds + 1
    counts = {c: v[0] for c, v in stats.items() if c is not None}
    means = {c: [s / v[0] for s in v[1]] for c, v in stats.items() if c is not None}
    shifts = {c: _shift(means[c], state.centers[c]) for c in means}
    moved = sum(1 for s in shifts.values() if s > tol)
    rec = RoundRecord(rnd, [list(c) for c in state.centers], counts, means, shifts, moved)
    state.history.append(rec)
    state.rounds = rnd
    state.centers = [means[c] for c in sorted(means)]
    if not counts:
        raise ValueError(f"fit {state.key!r}: no points to cluster")
    if moved == 0:
        state.done, state.converged = True, True
    elif max_iter is not None and rnd >= max_iter:
        state.done = True


def _cost_pair(rec: RoundRecord):
    means = [rec.means.get(c) for c in range(len(rec.assign_centers))]
    return rec.assign_centers, means


def run_lloyd(
    points: DataFrame,
    dims: Sequence[str],
    fits: Sequence[FitState],
    tol: float = DEFAULT_TOL,
    max_iter: int | None = None,
    group_col: str | None = None,
    track_cost: bool = False,
    final_cost: bool = False,
    on_round=None,
    engine: str = "numpy",
) -> list[FitState]:
    """Run every fit in ``fits`` to completion, one shared scan per round.

    ``track_cost`` fills ``sum_distance``/``sse`` of every round (members to
    that round's means); the cost of round ``r`` is computed during the scan
    of round ``r + 1``, so it costs no extra pass except one after the last
    round. ``final_cost`` fills them for the last round only.
    ``on_round(states)`` is called after every round (used to persist state).
    ``engine`` picks how a round computes: ``'numpy'`` (Arrow-batched kernel,
    at every number of rows) or ``'codegen'`` (inlined centres, whole-stage
    generated code). ``max_iter`` stops fits that still move after so many
    rounds; None lets them run until no centre moves.
    """
    if max_iter is not None and max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    if engine not in ("codegen", "numpy"):
        raise ValueError("engine must be 'codegen' or 'numpy'")
    fits = list(fits)
    numpy_kernel = engine == "numpy"
    while True:
        active = [(i, f) for i, f in enumerate(fits) if not f.done]
        if not active:
            break
        jobs = []
        for i, f in active:
            cp = _cost_pair(f.history[-1]) if track_cost and f.history else None
            jobs.append((i, f.group, f.centers, cp))
        stats = _round_pass(points, dims, group_col, jobs, numpy_kernel)
        for i, f in active:
            st = stats.get(i, {})
            if track_cost and f.history:
                f.history[-1].sum_distance = sum(v[2] for v in st.values())
                f.history[-1].sse = sum(v[3] for v in st.values())
            _apply_round(f, st, tol, max_iter)
        if on_round is not None:
            on_round(fits)
    if track_cost or final_cost:
        jobs = [(i, f.group, None, _cost_pair(f.last)) for i, f in enumerate(fits)]
        stats = _round_pass(points, dims, group_col, jobs, numpy_kernel=numpy_kernel)
        for i, f in enumerate(fits):
            st = stats.get(i, {})
            f.last.sum_distance = sum(v[2] for v in st.values())
            f.last.sse = sum(v[3] for v in st.values())
    return fits


# ---------------------------------------------------------------------------
# Results as DataFrames


def members(points: DataFrame, dims: Sequence[str], state: FitState, with_center: bool = False) -> DataFrame:
    """Points plus ``cluster_id`` of their final cluster (last round's membership).

    With ``with_center`` also the final mean of that cluster as ``c0..``.
    No reassignment to the final means happens here.
    """
    renum = state.renumber
    mapping = [renum.get(c, -1) for c in range(len(state.last.assign_centers))]
    out = assign_nearest(points, _centers_list(state.last.assign_centers), dims, distance_col=None)
    out = out.withColumn("cluster_id", F.element_at(F.array(*[F.lit(m) for m in mapping]), F.col("cluster_id") + 1))
    if with_center:
        finals = state.final_centers
        for i in range(len(dims)):
            out = out.withColumn(f"c{i}", _lookup([c[i] for c in finals], F.col("cluster_id")))
    return out


def centers_frame(spark: SparkSession, state: FitState) -> DataFrame:
    """Final model as ``cluster_id INT, center ARRAY<DOUBLE>, n BIGINT``."""
    rows = [(i, c, n) for i, (c, n) in enumerate(zip(state.final_centers, state.final_counts))]
    schema = "cluster_id INT, center ARRAY<DOUBLE>, n BIGINT"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------------------
# One-call fit


@dataclass
class KMeansFit:
    """Outcome of :func:`kmeans_fit`."""

    state: FitState
    points: DataFrame
    dims: list[str]

    @property
    def centers(self) -> list[list[float]]:
        return self.state.final_centers

    @property
    def counts(self) -> list[int]:
        return self.state.final_counts

    @property
    def rounds(self) -> int:
        return self.state.rounds

    @property
    def converged(self) -> bool:
        return self.state.converged

    def members(self, with_center: bool = False) -> DataFrame:
        return members(self.points, self.dims, self.state, with_center)

    def centers_frame(self) -> DataFrame:
        return centers_frame(self.points.sparkSession, self.state)


def prepare_points(points: DataFrame, id_col: str, dims: Sequence[str], group_col: str | None = None) -> DataFrame:
    """Project to the fit's columns and cache once; every round re-reads this.

    When the input arrives in fewer partitions than the cluster has cores (a
    few large files, or a file written as one row group, is read by a single
    task), the narrow projection is spread round-robin first, once, so that
    every round runs on all cores. Round-robin is immune to hot ids, and
    Spark sorts before it so a recomputed task reproduces its rows. Inputs
    already split into enough partitions are cached as they are.
    """
    cols = ([group_col] if group_col else []) + [id_col, *dims]
    df = points.select(*cols)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def kmeans_fit(
    points: DataFrame,
    k: int,
    id_col: str,
    dims: Sequence[str],
    init: Sequence[Sequence[float]] | None = None,
    seed: int | str = 42,
    tol: float = DEFAULT_TOL,
    max_iter: int | None = None,
    track_cost: bool = False,
    final_cost: bool = False,
    on_round=None,
    resume: FitState | None = None,
    engine: str = "numpy",
) -> KMeansFit:
    """Fit k-means on ``points`` (columns ``id_col`` and ``dims``).

    ``init`` gives explicit starting centres; otherwise seeds come from
    :func:`select_seeds`. Raises on ``k < 1`` or when there is no point.
    ``resume`` continues a fit restored from saved round state.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    cached = points if points.is_cached else prepare_points(points, id_col, dims)
    if resume is not None:
        state = resume
    else:
        if init is None:
            seeds = select_seeds(cached, k, id_col, dims, seed=seed)[None]
            init = [c for _, c in seeds]
        if not init:
            raise ValueError("no points to cluster")
        state = FitState(key=0, centers=[[float(v) for v in c] for c in init])
    if not state.done:
        run_lloyd(
            cached,
            dims,
            [state],
            tol=tol,
            max_iter=max_iter,
            track_cost=track_cost,
            final_cost=final_cost,
            on_round=on_round,
            engine=engine,
        )
    elif final_cost or track_cost:
        run_lloyd(cached, dims, [state], tol=tol, max_iter=max_iter, final_cost=True)
    return KMeansFit(state, cached, list(dims))
