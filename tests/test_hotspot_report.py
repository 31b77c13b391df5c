"""The hot-spot report and the clustering command against a plain fit over the same feed lines."""

from __future__ import annotations

import hashlib
import math
import pathlib
import re

import numpy as np
import pytest

from brute import lloyd
from pointcluster.__main__ import main
from pointcluster.plans.feed import feed_lines
from pointcluster.plans.flows import write_first_centers
from pointcluster.plans.hotspot_report import centers_in_file_order, publish_hotspot_report, read_result_file
from pointcluster.sources.fit_store import load_history

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _expected(lines: list, k: int) -> dict:
    points = {}
    for name, number, line in lines:
        fields = [field.strip() for field in line.split(",")]
        if number > 1 and len(fields) > 6 and NUMBER.fullmatch(fields[5]) and NUMBER.fullmatch(fields[6]):
            x, y = float(fields[5]), float(fields[6])
            if math.isfinite(x) and math.isfinite(y) and x and y:
                points[name, number] = (x, y)
    seeds = sorted(sorted(points, key=lambda i: hashlib.md5(f"42:{i[0]}:{i[1]}".encode()).hexdigest())[:k])
    xy = np.array(list(points.values()))
    means, counts, member, _, _, _ = lloyd(xy, np.array([points[i] for i in seeds]))
    found = {}
    for c, (center, n) in enumerate(zip(means, counts)):
        own = xy[np.asarray(member) == c]
        inside = (own[:, 0] >= -74.10) & (own[:, 0] <= -73.80) & (own[:, 1] >= 40.50) & (own[:, 1] <= 41.0)
        found["ABCDEFGH"[c]] = (*center, n, np.sqrt(((own - center) ** 2).sum(axis=1)).sum(), inside.sum())
    return found


def _same(report, expected: dict) -> None:
    found = {r.cluster_label: tuple(r)[1:] for r in report.collect()}
    assert found.keys() == expected.keys()
    for label, row in expected.items():
        np.testing.assert_allclose(found[label], row, rtol=1e-9)


def test_report_equals_a_plain_fit_and_replaces_the_last_one(spark, odd_dir, tmp_out):
    lines = feed_lines(spark, odd_dir)
    rows = [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()]
    _same(publish_hotspot_report(lines, tmp_out), _expected(rows, 8))
    assert all(line.endswith(b"\r") for part in pathlib.Path(tmp_out, "labelled").glob("part-*") for line in part.read_bytes().split(b"\n")[:-1])

    fewer = lines.where("line_no % 3 = 0")
    kept = [row for row in rows if row[1] % 3 == 0]
    expected = _expected(kept, 8)
    _same(publish_hotspot_report(fewer, tmp_out), expected)
    total = sum(row[2] for row in expected.values())
    assert read_result_file(spark, f"{tmp_out}/results").count() == total
    assert load_history(spark, f"{tmp_out}/work/history").where("round = 1").count() == total
    assert spark.read.parquet(f"{tmp_out}/quarantine").where("line_no % 3 <> 0").count() == 0
    assert spark.read.parquet(f"{tmp_out}/plot").agg({"n": "sum"}).first()[0] == sum(row[4] for row in expected.values())


def test_command_reads_and_writes_files(spark, tmp_out):
    folder = pathlib.Path(tmp_out)
    folder.mkdir(parents=True)
    (folder / "points.txt").write_text("1,1\n1,2,more\n9,9\n9,8\nno point\n")
    paths = [f"{tmp_out}/work", f"{tmp_out}/points.txt", f"{tmp_out}/results"]
    with pytest.raises(ValueError, match="not numeric"):
        main([*paths, "2"])
    write_first_centers(spark, [(9, 9), (1, 1)], paths[0])
    main([*paths, "2", "--skip-invalid"])
    centers = centers_in_file_order(read_result_file(spark, paths[2])).orderBy("place").collect()
    assert [(c.cx, c.cy, c.n, c.sum_distance) for c in centers] == [(9, 8.5, 2, 1), (1, 1.5, 2, 1)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main([paths[0], f"{tmp_out}/missing", paths[2], "2"])
