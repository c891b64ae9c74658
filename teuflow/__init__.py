"""teuflow: container-shipment demand analytics and forecasting on Spark.

The package turns raw container-shipment records into weekly demand series,
derives lag, rolling, calendar and seasonal features, and fits and scores
forecasters for every series at once with DataFrames and MLlib.

Layout:

* ``sources``    -- reading and cleaning the input tables (Parquet or CSV).
* ``functions``  -- column expressions: container labels, commodity codes, dates.
* ``operators``  -- DataFrame-to-DataFrame building blocks (roll-ups, windows,
  statistics, transformers, metrics, models).
* ``plans``      -- end-to-end jobs over a data folder, one per report.
* ``streaming``  -- the incremental weekly demand job.
"""

SERIES_KEYS = ("container_type", "direction")

__all__ = ["SERIES_KEYS"]
