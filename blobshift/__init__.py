"""blobshift: large files and object stores as Spark DataFrames.

Objects, byte ranges and part files are rows; listing, splitting, reading,
numbering, validating, reassembling, writing and verifying are DataFrame
operators. Transfers between an object store (``s3://``) and a cluster
filesystem (``hdfs://``) are pipelines of those operators, and the
operational reports (inventory, task log, multipart receipts, staging
health) are ordinary Spark jobs over the same tables.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks on executors
    run them without the package being installed there."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
