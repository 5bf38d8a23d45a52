"""weekcast: hierarchical weekly sales forecasting on Spark.

Every operator takes and returns Spark DataFrames.  The hierarchy is
Total -> Store -> Store x Dept ("leaf"); series are keyed by path ids such as
``Total``, ``Total/1`` and ``Total/1/1_5``.
"""

__version__ = "0.1.0"
