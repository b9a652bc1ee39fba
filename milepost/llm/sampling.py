"""Size-limited stratified sampling of labelled rows for classifier training.

Rows are selected in hash order, so a sample does not depend on partitioning. Each label is downsampled during the
scan, so only about twice the limit is shuffled. Rows are deduplicated, and those with a null label are dropped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.batches import sanitized_text
from milepost.operators.joins import join_lookup

N_HASH_BUCKETS = 2**53


def sample_texts(examples: DataFrame, label_col: str, max_bytes: int) -> DataFrame:
    """Sample ``label_col`` and ``text``. Each label gets at least one row and at most ``max_bytes`` plus one text."""
    texts = examples.select(label_col, sanitized_text().alias("text"))
    return _sample(texts, F.octet_length("text") + 1, max_bytes)


def sample_ids(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample ``label_col`` and ``doc_id``. Each label gets between one and ``max_rows`` rows."""
    return _sample(labels.select(label_col, "doc_id"), F.lit(1), max_rows)


def _sample(df: DataFrame, row_size: Column, max_size: int) -> DataFrame:
    label_col, value_col = df.columns
    df = df.dropna(subset=label_col).withColumns(
        {
            "draw": F.pmod(F.xxhash64(value_col), N_HASH_BUCKETS) / N_HASH_BUCKETS,
            "size": row_size,
        }
    )
    rates = df.groupBy(label_col).agg(
        F.greatest(2 * max_size / F.sum("size"), F.min("draw")).alias("rate")
    )
    downsampled = (
        join_lookup(df, rates, [label_col], salt_by="draw")
        .filter("draw <= rate")
        .distinct()
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy(label_col).orderBy("draw", value_col)
    ) - F.col("size")
    return (
        downsampled.withColumn("taken", preceding_size)
        .filter(F.col("taken") < max_size)
        .select(label_col, value_col)
    )
