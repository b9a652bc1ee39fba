"""Load corpus tables from a data directory.

- ``documents``: ``doc_id``, ``text``, ``lang`` and any other columns.
- ``labels``: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, for a subset of the documents.
- ``benchmark``: the ``item_id`` and ``text`` of items that must be excluded from training data.
"""

from pyspark.sql import DataFrame, SparkSession


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
