"""marquee: Spark-native analytics for a TV-series catalog.

The package cleans and joins the raw catalog dumps, profiles them, builds
clustering features, fits and evaluates k-means, and answers similar-show,
top-by-genre and multi-filter search queries.  Every operator is a function
from DataFrames to a DataFrame, so the work stays distributed from the
Parquet scan to the result.

Layout:

* ``sources``   -- declared schemas, table loading, CSV and Parquet I/O
* ``functions`` -- column expressions (key parsing, derived scores, display)
* ``operators`` -- reusable DataFrame operators (dedupe, labels, profiles,
  features, k-means, ranking, similarity)
* ``plans``     -- the catalog's jobs and queries, each ``(spark, path)``
* ``streaming`` -- Structured Streaming versions of the upsert and
  catalog-maintenance jobs
"""

__version__ = "0.1.0"
