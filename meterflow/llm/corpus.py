"""Shared helpers for corpus tables, vocabulary files and column expressions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.skew import BROADCAST_BYTES_SETTING, get_broadcast_limit
from meterflow.sources.inputs import table_path


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file, under TOKENIZER_DIR by default. The file is read only on the driver."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def sanitize_text(column: str = "text") -> Column:
    """Return the column as non-null, valid UTF-8 text, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`. The split is reproducible in any engine; null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to `max_rows` of `total_rows` by hashing `key`. A pre-filter limits how many rows the tasks emit."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(total_rows, 1)))
    return (
        df.filter(hash_bucket < 2 * max_rows + 32)
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )


def validate_broadcast_size(spark: SparkSession, size: int, name: str) -> None:
    """Raise ValueError if a model's `size` in bytes exceeds the session's broadcast limit."""
    if size > get_broadcast_limit(spark):
        raise ValueError(
            f"{name} would take {size} bytes in every task. Raise {BROADCAST_BYTES_SETTING} to allow it."
        )
