"""pointcluster: k-means clustering of large point tables on Spark.

Subpackages:

* ``functions`` - column expressions (validity, distances, parsing, seeds, colours)
* ``operators`` - DataFrame operators (preparation, assignment, statistics,
  the k-means engine, starts, feed parsing, reports, quality, metrics)
* ``sources`` - files and tables (CSV points, model store, fit state, upserts)
* ``plans`` - ready-made jobs over the project's tables, ``(spark, data_dir)``
* ``streaming`` - Structured Streaming jobs over arriving trips
"""

__version__ = "0.1.0"
