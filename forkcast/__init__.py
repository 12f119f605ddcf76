"""forkcast: restaurant ratings analytics and recommendation on Spark.

Turns stored review pages and catalog records into a user-business rating
table, profiles and filters it, fits bias and matrix-factorization models,
evaluates and tunes them, and answers catalog searches and cold-start
recommendations for many visitors at once.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions and classes of ``forkcast`` are pickled by value into the
    tasks that use them, so executors need only PySpark itself.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
