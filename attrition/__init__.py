"""Churn modelling and drift monitoring on Spark.

The package cleans labelled customer exports, makes exact stratified splits,
fits a leak-free scaler and one-hot encoder, trains gradient-boosted trees with
MLlib, computes exact evaluation metrics, gates and publishes models, scores
tables and streams, and watches scoring traffic for feature drift.

Layout:

* ``sources``   -- reading tables, CSV exports and streams; file positions.
* ``functions`` -- column expressions (parsing, binning, hashing, divergence).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- jobs that compose operators over a folder of tables.
* ``streaming`` -- Structured Streaming jobs over the request log.
"""

__version__ = "0.1.3"
