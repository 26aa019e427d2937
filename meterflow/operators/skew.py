"""Data skew detection and skew-aware joins.

A single campus or malfunctioning sensor can account for a third of a table. Plain aggregations handle this
through partial aggregation before the shuffle. Windows and joins do not, so operators that use them
first detect hot groups and distribute those across many tasks. Detection only affects the query plan:
every row is processed, and the result is the same regardless of which groups are classified as hot.

The same sample also estimates the total row count, which determines the number of shuffle partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

HOT_ROWS_SETTING = "spark.meterflow.hotGroupRows"
BROADCAST_BYTES_SETTING = "spark.meterflow.broadcastBytes"
TASK_ROWS_SETTING = "spark.meterflow.taskRows"

MIN_HOT_ROWS = 100_000
DEFAULT_TASK_ROWS = 500_000
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Sizes are estimated from a sample in which the smallest possible hot group has this many rows.
SAMPLED_ROWS_PER_HOT_GROUP = 200
# Caps the number of hot groups. Any group past the cap has less than 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 20_000
SEED = 7


def get_target_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_target_task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for a large stage."""
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or DEFAULT_TASK_ROWS)


def estimate_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the task count needed to stay within ``spark.meterflow.taskRows``, or None if Spark's default suffices.

    Spark coalesces shuffle partitions by compressed size, but readings are about 30 times larger in memory.
    """
    cores = spark.sparkContext.defaultParallelism
    required_tasks = row_count / get_target_task_rows(spark)
    if required_tasks <= min(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return None
    return cores * math.ceil(required_tasks / cores)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count` to limit partition size."""
    num_partitions = estimate_task_count(rows.sparkSession, row_count)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count a group must exceed before it can be considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, None) or MIN_HOT_ROWS)


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, SAMPLED_ROWS_PER_HOT_GROUP / get_hot_group_threshold(spark))


def sampled(rows: DataFrame) -> DataFrame:
    """Return the sample used to estimate group sizes."""
    return rows.sample(fraction=_get_sample_fraction(rows.sparkSession), seed=SEED)


@dataclass(frozen=True)
class HotGroups:
    """Groups that are too large for one task, identified by key hash. Falsy if there are none.

    A group is hot if it exceeds both `MIN_HOT_ROWS` and half the average rows per task. Setting
    ``spark.meterflow.hotGroupRows`` overrides this threshold. `all_rows` is the estimated total row count, or 0 if
    there are too few rows for any group to be hot.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    rows: float
    threshold: float
    all_rows: float = 0

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> HotGroups:
        """Detect hot groups by estimating group sizes in one scan of the key columns."""
        return cls.in_sample(sampled(rows), keys)

    @classmethod
    def in_sample(
        cls, sample: DataFrame, keys: Sequence[str], max_rows: float = math.inf
    ) -> HotGroups:
        """Detect hot groups in the output of `sampled`. `max_rows` caps the threshold derived from task size."""
        spark = sample.sparkSession
        threshold = get_hot_group_threshold(spark)
        largest_groups = (
            sample.select(F.xxhash64(*keys).alias("group"))
            .rollup("group")
            .agg((F.count("*") / _get_sample_fraction(spark)).alias("size"))
            .filter(F.col("size") > threshold)
            .orderBy(F.desc("size"))
            .limit(MAX_HOT_GROUPS + 1)
        )
        group_sizes = dict(largest_groups.collect())
        total_rows = group_sizes.pop(None, 0)
        if not spark.conf.get(HOT_ROWS_SETTING, None):
            threshold = max(
                threshold, min(total_rows / get_target_task_count(spark) / 2, max_rows)
            )
        hot_sizes = {
            key_hash: size for key_hash, size in group_sizes.items() if size > threshold
        }
        return cls(
            tuple(keys),
            tuple(hot_sizes),
            sum(hot_sizes.values()),
            threshold,
            total_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def holds_row(self) -> Column:
        """Whether a row belongs to one of the hot groups."""
        if not self:
            return F.lit(False)
        return F.expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )

    @property
    def parts(self) -> int:
        """Number of buckets to split the hot rows into, so that each is well below the threshold."""
        return max(2, round(4 * self.rows / self.threshold))


def colocated(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` so several aggregations share one shuffle, unless a hot group needs partial aggregation."""
    hot_groups = HotGroups.find(rows, keys)
    return rows if hot_groups else repartition_by_size(rows, keys, hot_groups.all_rows)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if the input would use fewer than half of them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Inner or left join to a table of any size with few rows per key, salting any hot keys.

    The salt is a hash of the row's content, so it is deterministic across task retries. Rows that
    share a hot key should therefore have a column that distinguishes them. The matching rows of
    `table` are replicated for each salt value.
    """
    hot_groups = HotGroups.find(rows, keys)
    if not hot_groups:
        return rows.join(table, list(keys), how)
    num_salts = F.when(hot_groups.holds_row, hot_groups.parts).otherwise(1)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a stored table, broadcasting it if its measured size allows and using `salted_join` otherwise."""
    if estimate_size_in_bytes(table) <= get_broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that the library will explicitly broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of `table` in one scan."""
    row_bytes = sum(
        (_field_bytes(field) for field in table.schema), F.lit(16).cast("long")
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 16
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    return F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)) + 16
