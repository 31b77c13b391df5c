"""Cluster a points file: ``spark-submit`` or ``python -m pointcluster WORK INPUT OUTPUT K``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pointcluster.plans.flows import cluster_command


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pointcluster", description="Group the points of a headerless x,y file into K clusters.")
    parser.add_argument("work", help="folder for state, history and model; a stopped run goes on from there")
    parser.add_argument("input", help="file or folder with lines that start with x,y")
    parser.add_argument("output", help="folder for cx,cy,x,y lines, replaced if it exists")
    parser.add_argument("k", type=int, help="number of clusters to begin with")
    parser.add_argument("--skip-invalid", action="store_true", help="leave out lines that are no points instead of failing")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("pointcluster").getOrCreate()
    on_invalid = "drop" if given.skip_invalid else "raise"
    result = cluster_command(spark, given.work, given.input, given.output, given.k, on_invalid)
    print(f"{len(result.fit.centers)} clusters after {result.fit.rounds} rounds")


if __name__ == "__main__":
    main()
