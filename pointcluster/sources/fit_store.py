"""Persistent state of a running fit, and the history of its rounds.

State: after each round a few rows (one per centre used in that round: the
centre, its new mean, its member count and shift) are added to the state
folder as one file. A stopped fit is rebuilt from the completed rounds and
continues with the next one, giving the same result as a fit that never
stopped. The first round of another fit replaces all rows.

History: every round's assignments (``point id, coordinates, cluster_id``) in a
Parquet table partitioned by ``round``. They follow from the centres saved, so
they are written after the fit, for all rounds in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.operators.assign import assign_rounds
from pointcluster.operators.kmeans import FitState, RoundRecord
from pointcluster.session import path_exists

STATE_SCHEMA = "fit STRING, round INT, cluster_id INT, center ARRAY<DOUBLE>, mean ARRAY<DOUBLE>, n BIGINT, shift DOUBLE"


def save_round(spark: SparkSession, state_path: str, rec: RoundRecord, fit: str = "") -> None:
    """Add a round of the fit named ``fit``; round 1 replaces what other fits left."""
    rows = []
    for c, center in enumerate(rec.assign_centers):
        rows.append(
            (
                fit,
                rec.round,
                c,
                [float(v) for v in center],
                rec.means.get(c),
                int(rec.counts.get(c, 0)),
                rec.shifts.get(c),
            )
        )
    df = spark.createDataFrame(rows, STATE_SCHEMA)
    df.coalesce(1).write.mode("overwrite" if rec.round == 1 else "append").parquet(state_path)


def state_saver(spark: SparkSession, state_path: str, fit: str = ""):
    """``on_round`` callback that saves the last round of a single fit."""

    def save(fits: Sequence[FitState]) -> None:
        save_round(spark, state_path, fits[0].last, fit)

    return save


def load_state(
    spark: SparkSession,
    state_path: str,
    init: Sequence[Sequence[float]],
    tol: float,
    max_iter: int | None,
    fit: str = "",
) -> FitState | None:
    """Rebuild the fit named ``fit`` from saved rounds 1..m, or None when nothing was saved.

    Raises when round 1 did not start from ``init`` (another fit's state).
    """
    if not path_exists(spark, state_path):
        return None
    df = spark.read.schema(STATE_SCHEMA).parquet(state_path).where(F.col("fit") == fit)
    by_round: dict[int, list] = {}
    for r in df.collect():
        by_round.setdefault(int(r["round"]), []).append(r)
    if not by_round:
        return None
    state = FitState(key=0, centers=[[float(v) for v in c] for c in init])
    r = 1
    while r in by_round:
        rows = sorted(by_round[r], key=lambda x: x["cluster_id"])
        centers = [[float(v) for v in x["center"]] for x in rows]
        if centers != state.centers:
            raise ValueError(f"{state_path}: round {r} did not start where this fit stands")
        counts = {x["cluster_id"]: int(x["n"]) for x in rows if x["n"]}
        means = {x["cluster_id"]: [float(v) for v in x["mean"]] for x in rows if x["n"]}
        shifts = {x["cluster_id"]: float(x["shift"]) for x in rows if x["n"]}
        moved = sum(1 for s in shifts.values() if s > tol)
        state.history.append(RoundRecord(r, centers, counts, means, shifts, moved))
        state.rounds = r
        state.centers = [means[c] for c in sorted(means)]
        if moved == 0:
            state.done, state.converged = True, True
            break
        if max_iter is not None and r >= max_iter:
            state.done = True
            break
        r += 1
    return state


def save_history(
    points: DataFrame, id_col: str, dims: Sequence[str], rounds: Sequence[RoundRecord], history_path: str, keep_others: bool = False
) -> None:
    """Write the assignments of ``rounds`` as partitions ``round=<r>``, all in one scan of ``points``.

    The whole history is replaced, or only these rounds with ``keep_others``.
    """
    named = points.select(F.col(id_col).alias("point_id"), *dims)
    (
        assign_rounds(named, dims, [(rec.round, rec.assign_centers) for rec in rounds])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy("round")
        .parquet(history_path)
    )


def load_history(spark: SparkSession, history_path: str) -> DataFrame:
    """All saved rounds: ``point_id``, coordinates, ``cluster_id``, ``round``."""
    return spark.read.parquet(history_path)

