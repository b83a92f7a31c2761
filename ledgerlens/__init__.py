"""ledgerlens: screening annual company statements for misstatement on Spark.

The library joins annual statements, enforcement records and analyst forecasts into a
labelled firm-year panel, profiles and reports on that data, and prepares features to
train, tune, evaluate and apply classification, regression and clustering models that
flag likely misstatements.  Every step is a DataFrame operator or a Spark ML pipeline.

Subpackages:

* ``sources``   - declared table schemas, readers, writers and validating ingest jobs.
* ``functions`` - column expressions (labels, missing tests, date parts, hashes, scores).
* ``operators`` - DataFrame -> DataFrame building blocks (joins, profiles, features,
                  models, evaluation).
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``; each reads the input
                  tables from ``data_dir`` and returns a DataFrame.
* ``streaming`` - Structured Streaming jobs that keep tables current as data arrives.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
