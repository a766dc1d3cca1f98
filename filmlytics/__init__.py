"""Film-catalogue analytics and rating prediction on Apache Spark.

The package is organised by the kind of work a data team does with a film
catalogue:

* ``sources``   -- reading raw exports (Parquet, CSV, JSON lines) and storing tables.
* ``functions`` -- column expressions: text stripping, lenient number parsing, keywords.
* ``operators`` -- DataFrame -> DataFrame steps: cleaning, reports, text analytics,
  features, splits, request checks, evaluation and tuning-history queries.
* ``ml``        -- the fitted feature state, tree-ensemble training, tuning and scoring.
* ``plans``     -- whole jobs (load, analyse, retrain) and the named query catalogue.
* ``streaming`` -- Structured Streaming jobs over prediction requests.
"""

__version__ = "0.1.0"
