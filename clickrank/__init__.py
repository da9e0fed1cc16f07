"""clickrank: offline click-model re-ranking of recommendation candidates on Spark.

Jobs live in :mod:`clickrank.plans` (batch) and :mod:`clickrank.streaming`;
each is a function of ``(spark, data_dir, ...)`` returning a DataFrame. The
building blocks are in :mod:`clickrank.sources` (reads and decoding),
:mod:`clickrank.functions` (column expressions) and
:mod:`clickrank.operators` (joins, features, model, ranking, merges).
"""

__version__ = "0.1.0"
