"""Helpers for reading captures: gateway output stored in rotated text files, one payload per line.

A capture's files are stored under a ``site_id=<id>`` folder and ordered by the numbers in the rest of their paths,
so ``9.txt`` sorts before ``10.txt``. A ``number=<n>`` folder above the site folders assigns the same file number
across sites and is the primary sort key. A file must be complete when it becomes visible.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.skew import lookup

SPLIT_KEYS = ["file", "block"]


def extract_capture_lines(text_df: DataFrame) -> DataFrame:
    """Extract each `payload` with its `site_id`, `file` and `block` offset from a batch or streaming text source."""
    file_path = F.col("_metadata.file_path")
    return text_df.select(
        extract_site_id(file_path).alias("site_id"),
        F.make_valid_utf8("value").alias("payload"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        file_path.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def extract_partition_value(file_path: Column, name: str) -> Column:
    """Return the value of a path's innermost ``<name>=<value>`` partition folder, or null if there is none."""
    return F.nullif(F.regexp_extract(file_path, f"^.*/{name}=([^/]+)/", 1), F.lit(""))


def extract_site_id(file_path: Column) -> Column:
    return extract_partition_value(file_path, "site_id").try_cast("long")


def counted(lines_df: DataFrame) -> DataFrame:
    """Add a `row` ID. Call directly after the scan: tasks read each split sequentially, so its IDs are consecutive."""
    return lines_df.withColumn("row", F.monotonically_increasing_id())


def compute_split_sizes(
    lines_df: DataFrame, capture_keys: Mapping[str, Column]
) -> DataFrame:
    """Return one row per split of `counted` output, with its `lines` count and `lines_before` offset in its capture.

    The `capture_keys` identify a capture. They derive from `file`, so they are evaluated per split, not per line.
    """
    relative_path = F.regexp_replace("file", "^.*/site_id=[^/]*/", "")
    path_numbers = F.transform(
        F.regexp_extract_all(relative_path, F.lit("[0-9]+"), 0),
        lambda digits: F.lpad(digits, 40, "0"),
    )
    folder_number = extract_partition_value(
        F.regexp_extract("file", "^(.*/)site_id=", 1), "number"
    ).try_cast("long")
    capture_window = Window.partitionBy(*capture_keys).orderBy(
        folder_number, path_numbers, *SPLIT_KEYS
    )
    splits_df = lines_df.groupBy(*SPLIT_KEYS).agg(
        F.min("row").alias("first_row"), F.count("*").alias("lines")
    )
    return splits_df.withColumns(dict(capture_keys)).withColumn(
        "lines_before", F.sum("lines").over(capture_window) - F.col("lines")
    )


def with_line_numbers(
    lines_df: DataFrame, splits_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add a 1-based `line_no` and the `extra_cols` from `splits_df`, without sorting the lines.

    `splits_df` must be the materialized result of `compute_split_sizes` for exactly these lines.
    """
    joined_df = lookup(
        lines_df,
        splits_df.select(*SPLIT_KEYS, "first_row", "lines_before", *extra_cols),
        SPLIT_KEYS,
    )
    line_no = F.col("lines_before") + F.col("row") - F.col("first_row") + 1
    return joined_df.select(*lines_df.columns, *extra_cols, line_no.alias("line_no"))
