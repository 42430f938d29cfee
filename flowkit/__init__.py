"""flowkit: composable PySpark jobs for tables and streams.

Every public function takes and returns DataFrames (or a SparkSession and
paths) and leaves planning and execution to Spark: Catalyst pushes filters
and prunes columns, adaptive execution sizes shuffles, and the heavy work
stays inside JVM-side expressions.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value for Python workers.

    Callbacks handed to ``mapInPandas``, ``applyInPandas`` or RDD methods then
    run on executors that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
