"""riskloom: transaction risk analytics on Spark.

Profiles and cleans payment tables, derives per-customer behavioural
features, trains and compares classifiers on imbalanced labels, scores
transactions in batch and with Structured Streaming, and monitors alerts,
model quality and drift. Every operator is a DataFrame-to-DataFrame
function or a ``pyspark.ml`` stage, so Catalyst plans the work.

Packages:

* ``riskloom.sources``   - declared schemas, validated reads, JSON request parsing, sinks
* ``riskloom.functions`` - column expressions (time parts, labels, distances, levels)
* ``riskloom.operators`` - cleaning, sequence features, reports, quantiles, encoding,
  sampling, models, evaluation and monitoring
* ``riskloom.plans``     - runnable jobs and queries taking ``(spark, data_dir)``
* ``riskloom.streaming`` - Structured Streaming ingest, features, scoring and alerts
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send riskloom functions used inside tasks (pandas functions) by value.

    Python workers then run them without riskloom being installed or on
    their path; only PySpark, pandas and NumPy are needed on the executors.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
