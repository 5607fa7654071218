"""Sales cleaning and per-product demand forecasting as Spark DataFrame jobs.

Sub-packages:

* ``functions`` -- column expressions (parsing, calendar labels, pack sizes, rounding).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (cleaning, panel, features,
  order history, requests, forecasts, evaluation, model).
* ``sources``   -- readers and writers for the raw tables, CSV, JDBC, JSON and models.
* ``plans``     -- end-to-end jobs and one function per named result, each taking
  ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming intake and incremental merge jobs.
"""

__version__ = "0.1.0"
