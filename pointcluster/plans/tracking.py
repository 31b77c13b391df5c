"""Hot spots followed through successive clustering runs, so that a place keeps its number, letter and colour."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.labels import CLUSTER_LETTERS, UNMAPPED_LABEL
from pointcluster.operators.report import label_by_center
from pointcluster.plans.hotspot_report import read_result_file
from pointcluster.plans.results import result_records
from pointcluster.session import work_dir
from pointcluster.sources.csv import write_csv

Point = tuple[float, float]


class Spots:
    """Places known so far, each at the centre that it had last."""

    def __init__(self, reach: float):
        self.reach, self.places = reach, []
        self.near = defaultdict(set)

    def _cell(self, place: Point) -> tuple[int, int]:
        return math.floor(place[0] / self.reach), math.floor(place[1] / self.reach)

    def _put(self, spot: int, place: Point) -> None:
        if spot < len(self.places):
            self.near[self._cell(self.places[spot])].discard(spot)
            self.places[spot] = place
        else:
            self.places.append(place)
        self.near[self._cell(place)].add(spot)

    def follow(self, centers: list[Point]) -> list[int]:
        """The spot of each of a run's ``centers``: the closest pair first, and new spots for those left over."""
        pairs = []
        for i, (x, y) in enumerate(centers):
            column, row = self._cell((x, y))
            for spot in [s for c in range(column - 1, column + 2) for r in range(row - 1, row + 2) for s in self.near.get((c, r), ())]:
                dx, dy = x - self.places[spot][0], y - self.places[spot][1]
                distance = math.sqrt(dx * dx + dy * dy)
                if distance <= self.reach:
                    pairs.append((distance, i, spot))
        found: dict[int, int] = {}
        taken = set()
        for _, i, spot in sorted(pairs):
            if i not in found and spot not in taken:
                found[i] = spot
                taken.add(spot)
        known = len(self.places)
        for i in range(len(centers)):
            if i not in found:
                found[i], known = known, known + 1
        for i in sorted(found, key=found.get):
            self._put(found[i], centers[i])
        return [found[i] for i in range(len(centers))]


def follow_runs(centers: Iterable, reach: float) -> list[tuple]:
    """``run_id, cx, cy, spot, cluster_label, n`` of all ``centers``, which come by run and in file order."""
    runs = defaultdict(list)
    for center in centers:
        runs[center.run_id].append(center)
    spots, rows = Spots(reach), []
    for run_id, own in runs.items():
        for center, spot in zip(own, spots.follow([(c.cx, c.cy) for c in own])):
            letter = CLUSTER_LETTERS[spot] if spot < len(CLUSTER_LETTERS) else UNMAPPED_LABEL
            rows.append((run_id, center.cx, center.cy, spot, letter, center.n))
    return rows


def track_hotspots(records: DataFrame, labelled_dir: str, reach: float = 0.02) -> DataFrame:
    """Number the centres of all runs so that a place keeps its number from run to run.

    ``records`` are complete result lines: ``run_id``, ``place`` (anything that sorts in file
    order), ``cx, cy, x, y``. A centre takes the number of a spot within ``reach`` of it,
    the closest pair first. Every run's points are also written to ``labelled_dir``, in a
    folder of their own, as ``label,x,y`` lines. Only the centres come to the driver,
    ``k`` for each run.
    """
    found = records.groupBy("run_id", "cx", "cy").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
    rows = follow_runs(found.orderBy("run_id", "place").toLocalIterator(), reach)
    tracked = records.sparkSession.createDataFrame(
        rows, "run_id BIGINT, cx DOUBLE, cy DOUBLE, spot INT, cluster_label STRING, n BIGINT"
    )
    labelled = label_by_center(records, tracked, ["run_id", "cx", "cy"])
    write_csv(labelled, labelled_dir, ["cluster_label", "x", "y"], folders=["run_id"])
    return tracked


def track_result_folders(spark: SparkSession, folders: Mapping[int, str], labelled_dir: str, reach: float = 0.02) -> DataFrame:
    """The same for the folders that the clustering job wrote, by run number."""
    runs = [read_result_file(spark, path).withColumn("run_id", F.lit(run_id).cast("bigint")) for run_id, path in folders.items()]
    return track_hotspots(reduce(DataFrame.unionByName, runs), labelled_dir, reach)


def track_hotspots_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All earlier runs' centres, with the number and letter that each place keeps."""
    records = result_records(spark, data_dir).withColumnRenamed("line_no", "place")
    return track_hotspots(records, work_dir(spark, "tracked"))
