"""Hot spots across runs: against all pairs, and on files written by the clustering job."""

from __future__ import annotations

import math
import pathlib
import random

import pytest
from pointcluster.plans.results import result_records
from pointcluster.plans.tracking import Spots, track_hotspots_across_runs


def _follow(runs: list[list], reach: float) -> list[list[int]]:
    known, numbers = [], []
    for centers in runs:
        own = [None] * len(centers)
        while True:
            pairs = [
                (math.sqrt((c[0] - s[0]) * (c[0] - s[0]) + (c[1] - s[1]) * (c[1] - s[1])), i, j)
                for i, c in enumerate(centers) if own[i] is None
                for j, s in enumerate(known) if j not in own
            ]
            if not pairs or min(pairs)[0] > reach:
                break
            _, i, own[i] = min(pairs)
        for i, number in enumerate(own):
            if number is None:
                own[i] = len(known) + sum(n is not None and n >= len(known) for n in own)
        known += [None] * (max([len(known) - 1, *own]) + 1 - len(known))
        for number, center in zip(own, centers):
            known[number] = center
        numbers.append(own)
    return numbers


def test_spots_equal_all_pairs():
    rng = random.Random(5)
    for _ in range(60):
        runs = [list({(rng.randrange(-8, 8) / 4, rng.randrange(-8, 8) / 4): 0 for _ in range(rng.randrange(12))}) for _ in range(6)]
        spots = Spots(0.5)
        assert [spots.follow(run) for run in runs] == _follow(runs, 0.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_equal_all_pairs(spark, data_root, folder):
    path = str(data_root / folder)
    counts: dict = {}
    for r in result_records(spark, path).orderBy("run_id", "line_no").collect():
        own = counts.setdefault(r.run_id, {})
        own[r.cx, r.cy] = own.get((r.cx, r.cy), 0) + 1
    numbers = _follow([list(own) for own in counts.values()], 0.02)
    expected = {
        (run, *center, number, "ABCDEFGH"[min(number, 7)], n)
        for (run, own), spots in zip(counts.items(), numbers)
        for (center, n), number in zip(own.items(), spots)
    }
    found = [tuple(r) for r in track_hotspots_across_runs(spark, path).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert len({row[3] for row in found}) < len(found)
