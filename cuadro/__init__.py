"""cuadro: tabular analysis on Spark.

Ingest CSV lines and Parquet tables, profile and query them, clean missing
values and outliers, encode and scale features, train and evaluate models,
cluster rows and project them to two dimensions.  Every operator takes and
returns Spark DataFrames, so the same job runs on a laptop or a cluster.

Layout:

* ``cuadro.sources``   readers and writers (Parquet tables, raw CSV lines)
* ``cuadro.functions`` column expressions (seeded hashes, category maps, bands)
* ``cuadro.operators`` reusable operators (profiles, quantiles, encoders,
  metrics, clustering, neighbours, projections)
* ``cuadro.plans``     the analysis jobs over the migration, climate and music
  tables, one function per report
* ``cuadro.streaming`` incremental versions of the running reports
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
