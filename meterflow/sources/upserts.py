"""Merge-on-read tables with one row per key, whose loads contain only changed rows.

All versions of a key belong to the same *part*: one value of the last partition column, usually a day.
Only parts that span multiple loads are merged on read or rewritten during compaction, so the cost
of both scales with recent changes rather than with the full history.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from functools import cached_property
from itertools import chain, groupby, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.filesystem import ManagedFolder, matching
from meterflow.sources.tables import (
    APPEND,
    LOAD_COLUMN,
    REWRITE,
    Validator,
    Load,
    Table,
    load_of,
)

DELETED_COLUMN = "is_deleted"
APPENDS_PER_COMPACTION = 24


class MergeOnReadTable(Table, ABC):
    """A table whose keys are unique within each load. Subclasses define how to merge versions across loads."""

    # Compact automatically after this many appends, to bound the number of versions a reader must merge.
    # If None, the table only merges consecutive loads, like a plain `Table`.
    compact_every: int | None = APPENDS_PER_COMPACTION

    @abstractmethod
    def _merge(self, versions: DataFrame) -> DataFrame:
        """Merge rows from multiple loads, identified by `LOAD_COLUMN`, into one row per key."""

    def read(self, before: str | None = None) -> DataFrame:
        """Read one row per key. Filters on the key, and on partition columns derived from it, are pushed down."""
        return self._read_parts(self._live_parts(before).values())

    def compact(self) -> None:
        """Rewrite the parts that span multiple loads, so the table's files contain one row per key."""
        if fragmented_parts := list(
            filter(_spans_multiple_loads, self._live_parts().values())
        ):
            self._rewrite(fragmented_parts, F.lit(True))

    def obsolete_folders(self) -> list[str]:
        obsolete_loads = super().obsolete_folders()
        needed = self._needed_folders()
        retained = {
            load.folder
            for load in self.loads()
            if f"{self.path}/{load.folder}" not in obsolete_loads
        }
        superseded = [
            folder
            for folder in self._data_folders(retained)
            if folder not in needed and folder not in retained
        ]
        return obsolete_loads + [f"{self.path}/{folder}" for folder in superseded]

    def _keep_up(self, loads: Sequence[Load]) -> None:
        if not self.compact_every:
            super()._keep_up(loads)
        elif (
            len(list(takewhile(lambda load: load.mode == APPEND, reversed(loads))))
            >= self.compact_every
        ):
            self.compact()
            self._remove_own_obsolete()

    def _folded(self, run: Sequence[Load]) -> DataFrame:
        return self._merge(super()._folded(run))

    def _rewrite(
        self,
        parts: Collection[list[str]],
        predicate: Column,
        tag: str | None = None,
        validator: Validator | None = None,
    ) -> None:
        partitions = {folder.partition("/")[2] for folder in chain(*parts)}
        self._write(
            self._read_parts(parts).filter(predicate),
            REWRITE,
            tag,
            partitions,
            validator,
        )

    def _read_parts(self, parts: Collection[list[str]]) -> DataFrame:
        single_load_df = self._scan(
            [
                folder
                for part in parts
                if not _spans_multiple_loads(part)
                for folder in part
            ]
        ).drop(LOAD_COLUMN)
        folders_to_merge = list(chain(*filter(_spans_multiple_loads, parts)))
        return (
            single_load_df.unionByName(self._merge(self._scan(folders_to_merge)))
            if folders_to_merge
            else single_load_df
        )

    def _live_folders(self, before: str | None = None) -> list[str]:
        return list(chain(*self._live_parts(before).values()))

    def _live_parts(self, before: str | None = None) -> dict[str, list[str]]:
        """Map each part's name, such as ``day=2024-03-01``, to its active data folders."""
        mode_by_load = {load.folder: load.mode for load in self._live_loads(before)}
        parts: dict[str, list[str]] = {}
        for load, folders in groupby(self._data_folders(mode_by_load), load_of):
            updated_parts = {} if mode_by_load[load] == REWRITE else parts
            for folder in folders:
                updated_parts.setdefault(
                    folder.removeprefix(load).rpartition("/")[2], []
                ).append(folder)
            parts |= updated_parts
        return parts

    def _data_folders(self, loads: Collection[str]) -> list[str]:
        """List the leaf folders of the given loads, oldest load first."""
        partition_globs = [f"{name}=*" for name in self.partition_by]
        for removed_load in self._listed.keys() - self._complete.keys():
            del self._listed[removed_load]
        for load in set(loads) - self._listed.keys():
            self._listed[load] = matching(
                self.spark, self.path, "/".join([load, *partition_globs])
            )
        return [folder for load in sorted(loads) for folder in self._listed[load]]

    @cached_property
    def _listed(self) -> dict[str, list[str]]:
        """Cache of folder listings by load. Committed loads are immutable, so each is listed only once."""
        return {}


def _spans_multiple_loads(part: list[str]) -> bool:
    return load_of(part[0]) != load_of(part[-1])


class UpsertTable(MergeOnReadTable):
    """A table that keeps the latest row per key. Partition columns must be determined by the key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_every: int | None = APPENDS_PER_COMPACTION,
    ):
        super().__init__(
            spark, path, f"{schema}, {DELETED_COLUMN} boolean", partition_by
        )
        self.key = list(dict.fromkeys([*key, *partition_by]))
        self.compact_every = compact_every

    def upsert(
        self, df: DataFrame, tag: str | None = None, delete: DataFrame | None = None
    ) -> None:
        """Atomically upsert `df` and delete the keys in `delete`. Keys must be unique across both inputs."""
        changes = df.withColumn(DELETED_COLUMN, F.lit(False))
        if delete is not None:
            tombstones = delete.select(*self.key, F.lit(True).alias(DELETED_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(changes, tag)

    def _merge(self, versions: DataFrame) -> DataFrame:
        numbered_df = versions.withColumn(
            LOAD_COLUMN, F.substring_index(LOAD_COLUMN, ".", 1).cast("long")
        )
        value_columns = [name for name in self.schema.names if name not in self.key]
        return numbered_df.groupBy(*self.key).agg(
            *(F.max_by(name, LOAD_COLUMN).alias(name) for name in value_columns)
        )

    def _read_parts(self, parts: Collection[list[str]]) -> DataFrame:
        return (
            super()
            ._read_parts(parts)
            .filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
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
        flagged_df = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, F.lit(False))
        )
        return super()._write(flagged_df, mode, tag, partitions, validator, arranged)
