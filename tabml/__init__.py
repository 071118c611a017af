"""tabml: the data work of a tabular churn-model lifecycle, as Spark jobs.

Typed ingest of raw extracts, keyed feature tables, encoders and imputers,
repeatable splits, MLlib training and search, batch scoring, per-segment
evaluation, Shapley explanations, registry event logs and promotion checks.
Every function takes and returns DataFrames; nothing collects a table.
"""

__version__ = "0.1.0"

# Functions shipped to Python workers (vectorised scorers, per-task explainers)
# are pickled by value, so workers need not have this package installed.
try:
    import sys as _sys

    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
