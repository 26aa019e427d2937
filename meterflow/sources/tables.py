"""File-based output tables with atomic, retry-safe writes.

Every write is an ordinary Spark write to a new subfolder, called a *load*, which is committed once its
``_SUCCESS`` marker exists. Nothing is overwritten, so readers never see a partial write, and a
failed run leaves the table unchanged. A load may have a tag, such as a micro-batch id, as an idempotency
key: writing the same tag again is a no-op. A table supports only one writer at a time.

To limit the number of folders a stream creates, consecutive appended loads are merged into one. A writer deletes
its own loads once they have been obsolete for two consecutive maintenance passes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from meterflow.sources.filesystem import (
    ManagedFolder,
    exists,
    make_file,
    make_folder,
    names_in,
)

LOAD_COLUMN = "load"
# Write modes: append to the table, replace the whole table, or replace only the partitions in the load.
APPEND = "append"
REPLACE = "replace"
REWRITE = "rewrite"
# Mode prefix for merged loads: "fold<N>" supersedes all preceding loads numbered N or higher.
LOAD_GROUP_COLUMN = "fold"
LOADS_PER_GROUP = 24
SUCCESS_MARKER = "_SUCCESS"
# For JSON and CSV: keep microseconds, write timestamps in UTC, and fail on records that do not match the schema.
TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}

_TAG_PATTERN = r"[A-Za-z0-9_-]+"
_LOAD_NAME_PATTERN = re.compile(
    rf"{LOAD_COLUMN}=(?P<number>\d+)\.(?P<mode>[a-z]+\d*)\.(?:(?P<tag>{_TAG_PATTERN})\.)?\w+"
)

# Receives a load's rows, read back before the commit, and raises if they are invalid.
Validator = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Load:
    folder: str
    number: int
    mode: str
    tag: str | None

    @property
    def first(self) -> int:
        """The number of the earliest load that this load covers."""
        if self.mode.startswith(LOAD_GROUP_COLUMN):
            return int(self.mode.removeprefix(LOAD_GROUP_COLUMN))
        return 1 if self.mode == REPLACE else self.number

    @property
    def span(self) -> int:
        return self.number - self.first + 1


class Table:
    """A table consisting of the latest `REPLACE` load and all loads appended since."""

    # Number of loads of similar span to merge at once. Keeps active loads and write amplification logarithmic.
    fold_every = LOADS_PER_GROUP

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._format = file_format
        self._options = dict(options or {})
        self._complete: dict[str, Load] = {}
        self._last_number = 0
        self._written: dict[str, ManagedFolder] = {}
        self._expiring: set[str] = set()

    def loads(self) -> list[Load]:
        """List committed loads, oldest first. Skips the marker check for loads already known to be committed."""
        matches = filter(
            None, map(_LOAD_NAME_PATTERN.fullmatch, names_in(self.spark, self.path))
        )
        self._complete = {
            match[0]: Load(match[0], int(match["number"]), match["mode"], match["tag"])
            for match in matches
            if match[0] in self._complete
            or exists(self.spark, f"{self.path}/{match[0]}/{SUCCESS_MARKER}")
        }
        self._last_number = max(
            (load.number for load in self._complete.values()), default=0
        )
        return list(self._complete.values())

    def has_load(self, tag: str | None) -> bool:
        return _find_load_by_tag(self.loads(), tag) is not None

    def highest_tag(self, prefix: str) -> int | None:
        """Return the largest numeric suffix among tags starting with `prefix`. Jobs use this to track progress."""
        tags = (
            load.tag
            for load in self.loads()
            if load.tag and load.tag.startswith(prefix)
        )
        return max((int(tag.removeprefix(prefix)) for tag in tags), default=None)

    def next_number(self) -> int:
        return max((load.number for load in self.loads()), default=0) + 1

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the load tagged `before`."""
        return self._scan(self._live_folders(before)).drop(LOAD_COLUMN)

    def append(
        self, df: DataFrame, tag: str | None = None, arranged: bool = False
    ) -> str:
        """Append `df` unless a load already has this tag. Return the name of the new or existing load.

        Set `arranged` to skip the shuffle when each task already covers only a few table partitions.
        """
        loads = self.loads()
        if existing_load := _find_load_by_tag(loads, tag):
            return existing_load.folder
        self._keep_up(loads)
        return self._write(df, APPEND, tag, (), None, arranged).name

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        if not self.has_load(tag):
            self._write(df, REPLACE, tag)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key is not yet in the table."""
        self.append(
            df.join(self.read(), list(key), "left_anti") if self.loads() else df
        )

    def obsolete_folders(self) -> list[str]:
        """List the folders that no reader or retry needs, for housekeeping to expire.

        Among loads whose tags differ only after the last '_', the latest is retained to record the job's progress.
        """
        loads = self.loads()
        latest_by_prefix = {
            load.tag.rpartition("_")[0]: load for load in loads if load.tag
        }
        retained = {
            load.folder for load in (*latest_by_prefix.values(), *loads[-1:])
        } | set(map(load_of, self._needed_folders()))
        return [
            f"{self.path}/{load.folder}"
            for load in loads
            if load.folder not in retained
        ]

    def _keep_up(self, loads: Sequence[Load]) -> None:
        """Run maintenance before an append, so a retry can always read the snapshot preceding the latest load."""
        has_merged = False
        while (
            len(run := self._foldable(loads)) == self.fold_every
            and run[0].span < 2 * run[-1].span
        ):
            self._write(self._folded(run), f"{LOAD_GROUP_COLUMN}{run[0].first}", None)
            loads, has_merged = self.loads(), True
        if has_merged:
            self._remove_own_obsolete()

    def _foldable(self, loads: Sequence[Load]) -> list[Load]:
        """Return the latest active loads that can be merged.

        Rewrites are excluded because they supersede earlier data, while a merged load only adds to it.
        """
        return [
            load
            for load in _get_active_loads(loads)[-self.fold_every :]
            if load.mode != REWRITE
        ]

    def _folded(self, run: Sequence[Load]) -> DataFrame:
        return self._scan([load.folder for load in run])

    def _remove_own_obsolete(self) -> None:
        obsolete = self._written.keys() & self.obsolete_folders()
        for location in obsolete & self._expiring:
            self._written.pop(location).remove()
        self._expiring = obsolete

    def _needed_folders(self) -> set[str]:
        latest_tag = next(
            (load.tag for load in reversed(self.loads()) if load.tag), None
        )
        return {*self._live_folders(), *self._live_folders(before=latest_tag)}

    def _live_loads(self, before: str | None = None) -> list[Load]:
        return _get_active_loads(self.loads(), before)

    def _live_folders(self, before: str | None = None) -> list[str]:
        return [load.folder for load in self._live_loads(before)]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, with each row's load name in `LOAD_COLUMN`."""
        schema = StructType(list(self.schema)).add(LOAD_COLUMN, "string")
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            )
            return self.spark.range(0).limit(0).selectExpr(*null_exprs)
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .options(basePath=self.path, **self._options)
        )
        return reader.load([f"{self.path}/{folder}" for folder in folders]).select(
            *schema.names
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        tag: str | None,
        partitions: Iterable[str] = (),
        validator: Validator | None = None,
        arranged: bool = False,
    ) -> ManagedFolder:
        """Write the next load, numbered after the last listing. Folders in `partitions` are created even if empty."""
        if tag is not None and not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"A tag may only hold letters, digits, '-' and '_', unlike {tag!r}."
            )
        df = df.selectExpr(
            *(
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )
        is_date_partitioned = any(
            self.schema[name].dataType == DateType() for name in self.partition_by
        )
        if mode.startswith(LOAD_GROUP_COLUMN) or (is_date_partitioned and not arranged):
            # Avoid writing one file per task per day: rebalancing coalesces small partitions and splits large ones.
            df = df.hint("rebalance", *self.partition_by)

        self._last_number += 1
        load_name = ".".join(
            filter(None, (f"{LOAD_COLUMN}={self._last_number:010d}", mode, tag))
        )
        folder = ManagedFolder(self.spark, self.path, f"{load_name}.")
        for partition in partitions:
            make_folder(self.spark, f"{folder.location}/{partition}")
        options = {
            **self._options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": validator is None,
        }
        df.write.options(**options).save(
            folder.location, self._format, mode="append", partitionBy=self.partition_by
        )
        if validator:
            validator(self._scan([folder.name]))
            make_file(self.spark, f"{folder.location}/{SUCCESS_MARKER}")
        self._written[folder.location] = folder
        return folder


def _find_load_by_tag(loads: Sequence[Load], tag: str | None) -> Load | None:
    return next((load for load in loads if tag is not None and load.tag == tag), None)


def _get_active_loads(loads: Sequence[Load], before: str | None = None) -> list[Load]:
    active_loads: list[Load] = []
    for load in loads:
        if before is not None and load.tag == before:
            break
        while active_loads and active_loads[-1].number >= load.first:
            active_loads.pop()
        active_loads.append(load)
    return active_loads


def load_of(folder: str) -> str:
    """Return the load folder containing `folder`. Both paths are relative to the table root."""
    return folder.partition("/")[0]


def validate_row_counts(expected_total: int, **counts: int) -> None:
    """Raise unless the row `counts` of a job's splits sum to `expected_total`."""
    if sum(counts.values()) != expected_total:
        raise RuntimeError(
            f"The row counts {counts} do not add up to {expected_total}."
        )
