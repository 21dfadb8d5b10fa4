"""Parquet tables with idempotent writes, so restarted jobs neither duplicate nor lose rows.

A table is a folder of loads. Each load is written to a hidden staging folder and published by renaming it, so readers
never see a partial load. Loads that already exist are skipped. Like streaming checkpoints,
this requires a file system with atomic folder renames.

Compaction copies the loads into a *segment* and then starts a new *generation*: a folder for subsequent loads, with
a manifest listing the segments and the loads they contain. This is also a single rename. Nothing is overwritten, and a
table instance deletes only paths it wrote itself, and only on request.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    pmod,
    regexp_extract,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from billherald.session import (
    exists,
    list_paths,
    resolve_hadoop_path,
    read_text,
    get_size_bytes,
    write_text,
)

log = logging.getLogger(__name__)

LOAD_COLUMN, PART_COLUMN = "load_id", "state_part"

KEY_BUCKETS, RUN_BUCKETS = 64, 4096

# Target file size for compaction, and the number of loads that triggers automatic compaction.
FILE_BYTES, COMPACT_EVERY = 64 << 20, 12

_SEGMENT_COLUMN = "merged_segment"
_MANIFEST = "_manifest.json"

Change = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class _Generation(NamedTuple):
    """A generation's manifest: the compacted load IDs, and their segments with sizes in bytes, oldest first.

    ``moved_to`` records the location of rows from earlier loads that are not in any segment.
    """

    number: int
    loads: frozenset[str]
    segments: Mapping[str, int]
    moved_to: Mapping[str, str]


class LoadTable:
    """An append-only table. With a declared schema it reads as empty before its first load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._declared = self._schema = StructType.fromDDL(schema) if schema else None
        self._last_seen = _Generation(0, frozenset(), {}, {})
        self._own_paths: set[str] = set()
        self._row_counts: dict[tuple[frozenset[str], frozenset[str], Change], int] = {}

    def loads(self) -> list[str]:
        """Return all load IDs, including compacted ones, in lexicographic order."""
        return sorted([*self._generation().loads, *self.recent_loads()])

    def recent_loads(self) -> list[str]:
        """Return the IDs of loads written since the last compaction, in lexicographic order."""
        listing = list_paths(self.spark, f"{self._loads_folder()}/{LOAD_COLUMN}=*")
        return sorted(map(unquote, re.findall(rf"/{LOAD_COLUMN}=([\w.~%-]*)", listing)))

    def partitions(self, load_id: str) -> set[int]:
        """Return a load's non-empty partitions. Only for integer-partitioned tables that are never compacted."""
        listing = list_paths(
            self.spark, f"{self._folder(load_id)}/{self.partition_by}=*"
        )
        return set(map(int, re.findall(rf"/{self.partition_by}=(\d+)", listing)))

    def has(self, load_id: str) -> bool:
        """Return whether the given load has been published."""
        return load_id in self._generation().loads or exists(
            self.spark, self._folder(load_id)
        )

    def has_loads(self) -> bool:
        """Return whether any load has been published."""
        return bool(self._generation().loads or self.recent_loads())

    def lacking(self, load_ids: Iterable[str]) -> set[str]:
        """Return the IDs in ``load_ids`` that have not been published."""
        return set(load_ids).difference(self.recent_loads()) - self._generation().loads

    def append(self, load_id: str, rows: DataFrame) -> DataFrame:
        """Write rows as a load unless it already exists, and return the stored load."""
        if self._declared:
            rows = rows.to(self._declared)
        self._schema = rows.schema
        if not self.has(load_id):
            staging_path = self._new_draft()
            # Rebalancing gives small partitions one file each and splits large ones across tasks.
            output_df = (
                rows.hint("rebalance", self.partition_by) if self.partition_by else rows
            )
            output_df.write.parquet(staging_path, partitionBy=self.partition_by)
            self._publish_load(staging_path, load_id)
        return self.read([load_id])

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given loads."""
        return self.read_with_load_ids(loads).drop(LOAD_COLUMN)

    def read_with_load_ids(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read like :meth:`read`, but include the ``load_id`` column."""
        generation = self._generation()
        if loads is None:
            return self._read(generation.segments, self._all_recent())
        compacted_ids = generation.loads.intersection(loads)
        recent_folders = [
            self._folder(load_id) for load_id in loads if load_id not in compacted_ids
        ]
        if not compacted_ids:
            return self._read([], recent_folders)
        return self._read(generation.segments, recent_folders).filter(
            col(LOAD_COLUMN).isin(list(loads))
        )

    def count(self) -> int:
        """Count the rows that :meth:`read` returns."""
        return self._stored_count(self._generation().segments, self.recent_loads())

    def read_partitions(self, loads: Mapping[int, str]) -> DataFrame:
        """Read each partition from its load, given a mapping of partition number to load ID."""
        folders = [
            f"{self._folder(load_id)}/{self.partition_by}={number}"
            for number, load_id in loads.items()
        ]
        return self._read([], folders).drop(LOAD_COLUMN)

    def compact(self) -> None:
        """Compact the recent loads and any small trailing segments into files of about the target size.

        Load IDs are preserved, so each load can still be read individually. Larger segments are not rewritten.
        """
        if not self.recent_loads():
            return
        segments = self._generation().segments
        total_bytes = self._recent_bytes()
        segments_to_merge = []
        for name in reversed(segments):
            if segments[name] >= self._left_alone_from(total_bytes):
                break
            segments_to_merge.append(name)
            total_bytes += segments[name]
        self._merge(segments_to_merge, _identity)

    def rewrite(self, transform: Change) -> None:
        """Atomically rewrite the table with ``transform``, which must map rows one-to-one and keep all columns."""
        if self.has_loads():
            self._merge(list(self._generation().segments), transform)

    def retire(self, moved_to: Mapping[str, str]) -> None:
        """Atomically truncate the table and record where its rows were copied. Load IDs are preserved."""
        recent_ids = self.recent_loads()
        segment_name = self._new_segment()
        # Write an empty segment to preserve the schema.
        self.read_with_load_ids().limit(0).write.parquet(
            self._segment_folder(segment_name)
        )
        self._start_generation(recent_ids, {segment_name: 0}, moved_to)

    def moved_to(self) -> Mapping[str, str]:
        """Return the row locations recorded when the table last retired its loads."""
        return self._generation().moved_to

    def superseded(self) -> list[str]:
        """List the paths of loads, segments and manifests that still exist but are no longer read."""
        generation = self._generation()
        if not generation.number:
            return []
        patterns = (f"{LOAD_COLUMN}=*", "_generations/*/*", "_segments/*")
        listing = " ".join(
            list_paths(self.spark, f"{self.path}/{pattern}") for pattern in patterns
        )
        path_regex = rf"(?:_generations/\d+/)?(?:{LOAD_COLUMN}=[\w.~%-]*|{_MANIFEST})|_segments/\w+=\w+"
        return sorted(
            self._unused(
                {
                    f"{self.path}/{name}"
                    for name in re.findall(f"/({path_regex})", listing)
                }
            )
        )

    def remove_superseded(self) -> None:
        """Delete paths written by this instance and superseded by compaction. Invalidates DataFrames read earlier."""
        self._remove_own(self._unused(self._own_paths))

    def remove_own_loads(self, needed: Iterable[str]) -> None:
        """Delete loads written by this instance, except ``needed``. Only for tables that are never compacted."""
        self._remove_own(self._own_paths.difference(map(self._folder, needed)))

    def tidy_if_due(self) -> None:
        """Compact a stream's own table after ``COMPACT_EVERY`` loads, then delete the superseded paths it wrote."""
        if len(self.recent_loads()) >= COMPACT_EVERY:
            self.compact()
            self.remove_superseded()

    def _left_alone_from(self, merged_bytes: int) -> int:
        """Return the size threshold at which a segment is excluded from a compaction of ``merged_bytes``."""
        return FILE_BYTES

    def _arranged(self, rows: DataFrame, files: int) -> DataFrame:
        """Coalesce rows for a segment. Avoiding a shuffle keeps loads clustered and Parquet statistics selective."""
        return rows.coalesce(files)

    def _rows_to_keep(
        self, segments: Sequence[str], loads: Sequence[str], transform: Change
    ) -> int:
        """Return the row count a new segment must have to replace the given segments and recent loads."""
        return self._stored_count(segments, loads)

    def _stored_count(self, segments: Iterable[str], loads: Sequence[str]) -> int:
        return sum(self._count_once([name], []) for name in segments) + (
            self._count_once([], loads) if loads else 0
        )

    def _count_once(
        self, segments: Sequence[str], loads: Sequence[str], combine: Change = _identity
    ) -> int:
        """Memoize a row count. Segments and loads are immutable, so compaction checks and table counts can share it."""
        cache_key = (frozenset(segments), frozenset(loads), combine)
        if cache_key not in self._row_counts:
            df = self._read(segments, list(map(self._folder, loads)))
            self._row_counts[cache_key] = combine(df.drop(LOAD_COLUMN)).count()
        return self._row_counts[cache_key]

    def _merge(self, segments: Sequence[str], transform: Change) -> None:
        """Start a generation in which one new segment replaces the given segments and the recent loads."""
        old_gen = self._generation()
        recent_ids = self.recent_loads()
        name = self._new_segment()
        df = self._read(segments, self._all_recent())
        folder = self._segment_folder(name)
        n_files = (
            self._recent_bytes() + sum(map(old_gen.segments.get, segments))
        ) // FILE_BYTES + 1
        self._arranged(transform(df).select(*df.columns), n_files).write.parquet(
            folder, partitionBy=self.partition_by
        )
        if (expected := self._rows_to_keep(segments, recent_ids, transform)) != (
            found := self._count_once([name], [])
        ):
            raise OSError(
                f"Merging {self.path} gave {found} rows instead of {expected}; the table stays as it was"
            )
        retained = {
            segment: size
            for segment, size in old_gen.segments.items()
            if segment not in segments
        }
        self._start_generation(
            recent_ids,
            retained | {name: get_size_bytes(self.spark, folder)},
            old_gen.moved_to,
        )
        active_keys = {
            (frozenset([segment]), frozenset(), _identity)
            for segment in (*retained, name)
        }
        self._row_counts = {
            key: count for key, count in self._row_counts.items() if key in active_keys
        }

    def _start_generation(
        self,
        load_ids: list[str],
        segments: Mapping[str, int],
        moved_to: Mapping[str, str],
    ) -> None:
        if self.recent_loads() != load_ids:
            raise OSError(
                f"Another job wrote to {self.path} while it was merged; the table stays as it was"
            )
        old_gen = self._generation()
        new_gen = _Generation(
            old_gen.number + 1, old_gen.loads.union(load_ids), segments, moved_to
        )
        staging_path = self._new_draft()
        target = self._generation_folder(new_gen.number)
        manifest = {
            "loads": sorted(new_gen.loads),
            "segments": new_gen.segments,
            "moved_to": new_gen.moved_to,
        }
        write_text(self.spark, f"{staging_path}/{_MANIFEST}", json.dumps(manifest))
        self._publish(staging_path, target)
        self._last_seen = new_gen
        self._own_paths.add(f"{target}/{_MANIFEST}")

    def _new_segment(self) -> str:
        name = f"s{uuid.uuid4().hex}"
        self._own_paths.add(self._segment_folder(name))
        return name

    def _remove_own(self, paths: set[str]) -> None:
        for path in paths & self._own_paths:
            hadoop_path, fs = resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._own_paths.remove(path)

    def _unused(self, paths: set[str]) -> set[str]:
        active_paths = set(map(self._segment_folder, self._generation().segments))
        loads_folder = self._loads_folder()
        return {
            path
            for path in paths - active_paths
            if path.rpartition("/")[0] != loads_folder
        }

    def _read(self, segments: Iterable[str], load_folders: Sequence[str]) -> DataFrame:
        segment_folders = list(map(self._segment_folder, segments))
        paths_by_base = {
            f"{self.path}/_segments": segment_folders,
            self._loads_folder(): load_folders,
        }
        readers = [
            (self.spark.read.option("basePath", base), paths)
            for base, paths in paths_by_base.items()
            if paths
        ]
        if self._schema is None:
            if not readers:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            reader, paths = readers[-1]
            self._schema = (
                reader.parquet(*paths).drop(LOAD_COLUMN, _SEGMENT_COLUMN).schema
            )
        schema = StructType([*self._schema]).add(LOAD_COLUMN, "string")
        if not readers:
            return self.spark.range(0).select(
                inline(lit(None).cast(ArrayType(schema.toNullable())))
            )
        df, *other_dfs = (
            reader.schema(schema).parquet(*paths).drop(_SEGMENT_COLUMN)
            for reader, paths in readers
        )
        return df.unionByName(*other_dfs) if other_dfs else df

    def _generation(self) -> _Generation:
        """Return the latest generation. Numbers are consecutive, so one existence check detects a newer one."""
        if exists(self.spark, self._generation_folder(self._last_seen.number + 1)):
            listing = list_paths(self.spark, f"{self.path}/_generations/*")
            number = max(map(int, re.findall(r"/_generations/(\d+)", listing)))
            manifest = json.loads(
                read_text(self.spark, f"{self._generation_folder(number)}/{_MANIFEST}")
            )
            loads = frozenset(manifest["loads"])
            moved_to = manifest.get("moved_to", {})
            self._last_seen = _Generation(number, loads, manifest["segments"], moved_to)
        return self._last_seen

    def _generation_folder(self, number: int) -> str:
        return f"{self.path}/_generations/{number}" if number else self.path

    def _loads_folder(self) -> str:
        return self._generation_folder(self._generation().number)

    def _recent_bytes(self) -> int:
        return sum(
            get_size_bytes(self.spark, self._folder(load_id))
            for load_id in self.recent_loads()
        )

    def _all_recent(self) -> list[str]:
        return [self._loads_folder()] if self.recent_loads() else []

    def _folder(self, load_id: str) -> str:
        return f"{self._loads_folder()}/{LOAD_COLUMN}={quote(load_id, safe='')}"

    def _segment_folder(self, name: str) -> str:
        return f"{self.path}/_segments/{_SEGMENT_COLUMN}={name}"

    def _new_draft(self) -> str:
        return f"{self.path}/_drafts/{uuid.uuid4().hex}"

    def _publish_load(self, staging_path: str, load_id: str) -> None:
        self._publish(staging_path, folder := self._folder(load_id))
        self._own_paths.add(folder)

    def _publish(self, staging_path: str, folder: str) -> None:
        source, fs = resolve_hadoop_path(self.spark, staging_path)
        target, _ = resolve_hadoop_path(self.spark, folder)
        if fs.exists(target) or not (
            fs.mkdirs(target.getParent()) and fs.rename(source, target)
        ):
            raise OSError(f"Could not publish {folder}; is another job writing it?")
        log.info("Published %s", folder)


class FeedTable(LoadTable):
    """A streaming source table with a declared schema. Streams track loads by path, so loads are never moved.

    A full generation is *sealed* instead of compacted: later loads go to the next generation's folder. A stream that
    has consumed a sealed generation need not list it again. Threads in the same process may append concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._publishing = threading.RLock()

    def open_generation(self) -> int:
        """Return the number of the generation accepting new loads. All earlier generations are sealed."""
        return self._generation().number

    def stream(self, first_generation: int = 0) -> DataFrame:
        """Stream loads from ``first_generation`` onward as they are published."""
        folders = [
            f"_generations/{pattern}/"
            for pattern in _glob_patterns_from_number(first_generation)
        ]
        patterns = (
            f"{folder}{LOAD_COLUMN}=*"
            for folder in (folders if first_generation else ["", *folders])
        )
        return self.spark.readStream.schema(self._declared).parquet(
            f"{self.path}/{{{','.join(patterns)}}}"
        )

    def read_with_load_ids(self, loads: Sequence[str] | None = None) -> DataFrame:
        folders = list(map(self._folder, self.loads() if loads is None else loads))
        if not folders:
            return self._read([], [])
        encoded_load_id = regexp_extract(
            "_metadata.file_path", rf"/{LOAD_COLUMN}=([^/]*)/[^/]*$", 1
        )
        # The ID is URL-encoded twice: once in the folder name and again in the file URI.
        load_id = url_decode(url_decode(encoded_load_id))
        return (
            self.spark.read.schema(self._declared)
            .parquet(*folders)
            .withColumn(LOAD_COLUMN, load_id)
        )

    def count(self) -> int:
        return self.read().count()

    def compact(self) -> None:
        """Seal the open generation, if it has any loads."""
        with self._publishing:
            if recent_ids := self.recent_loads():
                generation_by_load = dict.fromkeys(
                    recent_ids, str(self.open_generation())
                )
                self._start_generation(
                    recent_ids, {}, {**self.moved_to(), **generation_by_load}
                )

    def rewrite(self, transform: Change) -> None:
        raise TypeError(f"Streams read {self.path}, so its rows cannot be replaced")

    def _unused(self, paths: set[str]) -> set[str]:
        return {
            path for path in super()._unused(paths) if path.endswith(f"/{_MANIFEST}")
        }

    def _folder(self, load_id: str) -> str:
        generation = self._generation()
        number = int(generation.moved_to.get(load_id, generation.number))
        return (
            f"{self._generation_folder(number)}/{LOAD_COLUMN}={quote(load_id, safe='')}"
        )

    def _publish_load(self, staging_path: str, load_id: str) -> None:
        with self._publishing:
            if len(self.recent_loads()) >= COMPACT_EVERY:
                self.compact()
            super()._publish_load(staging_path, load_id)


def _glob_patterns_from_number(first: int) -> list[str]:
    """Return glob patterns that together match all integers greater than or equal to ``first``."""
    digits = str(first)
    same_length_patterns = (
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * len(digits[index + 1 :])}"
        for index, digit in enumerate(digits)
        if digit != "9"
    )
    return [digits, *same_length_patterns, f"{'?' * len(digits)}?*"]


class TieredTable(LoadTable):
    """An upsert table with size-tiered compaction, for batches spread across the key space, such as accounts.

    ``combine`` reduces any mix of stored and new rows to the current state, and must give the same result however they
    are grouped. Compaction combines the recent loads with segments that are not much larger, so a row is rewritten
    only as often as its segment doubles, and a small batch never rewrites a large table. Segments are sorted by the
    ``key`` column, which enables Parquet data skipping for key lookups. Compacted load IDs are preserved, but rows can
    no longer be traced to their load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        combine: Change,
        schema: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.combine = combine

    def merge(self, load_id: str, rows: DataFrame) -> None:
        """Upsert rows by key. A load that was already merged is skipped."""
        self.append(load_id, self.combine(rows))

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the current state, or the state derived from only the given recent loads."""
        sources = (
            [*self._generation().segments, *self.recent_loads()]
            if loads is None
            else loads
        )
        df = super().read(loads)
        return df if len(sources) <= 1 else self.combine(df)

    def read_changes(self) -> DataFrame:
        """Read the stored rows without combining them, so callers can filter by key before the shuffle."""
        return super().read()

    def count(self) -> int:
        segments = list(self._generation().segments)
        loads = self.recent_loads()
        return (
            super().count()
            if len(segments) + len(loads) <= 1
            else self._count_once(segments, loads, self.combine)
        )

    def _left_alone_from(self, merged_bytes: int) -> int:
        return max(FILE_BYTES, 2 * merged_bytes)

    def _arranged(self, rows: DataFrame, files: int) -> DataFrame:
        combined_df = self.combine(rows.drop(LOAD_COLUMN)).to(self._schema.toNullable())
        return combined_df.repartitionByRange(files, self.key).sortWithinPartitions(
            self.key
        )

    def _rows_to_keep(
        self, segments: Sequence[str], loads: Sequence[str], transform: Change
    ) -> int:
        if transform is _identity:
            return self._count_once(segments, loads, self.combine)
        return self.combine(
            transform(self._read(segments, list(map(self._folder, loads)))).drop(
                LOAD_COLUMN
            )
        ).count()


def bucket_for_key(key: Column | str, buckets: int = KEY_BUCKETS) -> Column:
    """Hash a key to a :class:`KeyedTable` partition. Prefer a key with low cardinality per batch, such as run ID."""
    return pmod(xxhash64(key), lit(buckets)).cast("int")


class KeyedTable:
    """A single-writer, merge-on-read table for batches that touch few partitions, such as data keyed by run.

    ``combine`` reduces any mix of stored and new rows to the current state, and must give the same
    result however they are grouped into loads. A merge writes only its own combined changes, so its cost scales
    with the changes rather than the table size. Reads combine the snapshots with subsequent changes.

    ``partition`` is :func:`bucket_for_key` applied to part of the key. Every ``snapshot_every`` merges, only the
    changed partitions get a new snapshot. The change log is then truncated and each partition's snapshot ID is
    recorded, so old ones are never listed. Key lookups scan only the matching partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Change,
        schema: str | None = None,
        snapshot_every: int = 16,
        partition: Column | None = None,
    ):
        self.combine = combine
        self.snapshot_every = snapshot_every
        self._partition = lit(0) if partition is None else partition
        schema = schema and f"{schema}, {PART_COLUMN} int"
        self._changes = LoadTable(spark, f"{path}/changes", schema)
        self._snapshots = LoadTable(
            spark, f"{path}/snapshots", schema, partition_by=PART_COLUMN
        )

    def loads(self) -> list[str]:
        """Return the IDs of the merged loads, oldest first."""
        return [name.partition("_")[2] for name in self._changes.loads()]

    def merge(self, load_id: str, rows: DataFrame) -> None:
        """Upsert rows by key. A load that was already merged is skipped."""
        if load_id not in self.loads():
            # Sorting enables data skipping through Parquet statistics without a small file per partition.
            changes_df = (
                self.combine(rows)
                .withColumn(PART_COLUMN, self._partition)
                .sortWithinPartitions(PART_COLUMN)
            )
            self._changes.append(
                f"{_next_version(self._changes)}_{load_id}", changes_df
            )
            if len(self._changes.recent_loads()) >= self.snapshot_every:
                self.snapshot()

    def snapshot(self) -> None:
        """Snapshot the changed partitions, so readers no longer need the accumulated change log."""
        if change_ids := self._changes.recent_loads():
            snapshot_id = change_ids[-1]
            changed = self._partitions_of(self._changes.read(change_ids))
            current_df = self.combine(self._stored_rows(changed))
            self._snapshots.append(
                snapshot_id, current_df.withColumn(PART_COLUMN, self._partition)
            )
            unchanged = {
                part: load_id
                for part, load_id in self._current_snapshots().items()
                if part not in changed
            }
            snapshots = unchanged | dict.fromkeys(
                self._snapshots.partitions(snapshot_id), snapshot_id
            )
            self._changes.retire(
                {str(part): load_id for part, load_id in snapshots.items()}
            )

    def remove_superseded(self) -> None:
        """Delete paths written by this instance and superseded by snapshots. Invalidates DataFrames read earlier."""
        self._changes.remove_superseded()
        self._snapshots.remove_own_loads(needed=set(self._current_snapshots().values()))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current state, optionally filtered to the rows matching ``keys``."""
        if keys is None:
            df = self._stored_rows()
        else:
            df = self._stored_rows(self._partitions_of(keys)).join(
                keys, keys.columns, "left_semi"
            )
        n_sources = bool(self._current_snapshots()) + len(self._changes.recent_loads())
        return df if n_sources == 1 else self.combine(df)

    def _partitions_of(self, rows: DataFrame) -> set[int]:
        return {part for (part,) in rows.select(self._partition).distinct().collect()}

    def _stored_rows(self, partitions: set[int] | None = None) -> DataFrame:
        snapshots, change_ids = self._current_snapshots(), self._changes.recent_loads()
        df = (
            self._changes.read(change_ids)
            if change_ids
            else self._changes.read().limit(0)
        )
        if partitions is not None:
            df = df.filter(col(PART_COLUMN).isin(sorted(partitions)))
            snapshots = {
                part: load_id
                for part, load_id in snapshots.items()
                if part in partitions
            }
        if snapshots:
            df = df.unionByName(self._snapshots.read_partitions(snapshots))
        return df.drop(PART_COLUMN)

    def _current_snapshots(self) -> dict[int, str]:
        return {
            int(part): load_id for part, load_id in self._changes.moved_to().items()
        }


class DayTable:
    """A table partitioned by day, where each write overwrites a date range.

    The overwrite is atomic, and also clears any days in the range that have no new rows.
    """

    def __init__(self, spark: SparkSession, path: str, day_column: str):
        self.day_column = day_column
        self._spans = LoadTable(spark, path, partition_by=day_column)

    def replace(
        self, rows: DataFrame, first: date = date.min, last: date = date.max
    ) -> None:
        """Overwrite the partitions from ``first`` to ``last``, inclusive, with the rows in that range."""
        in_range_df = rows.filter(
            col(self.day_column).between(first.isoformat(), last.isoformat())
        )
        self._spans.append(f"{_next_version(self._spans)}_{first}_{last}", in_range_df)

    def read(self) -> DataFrame:
        """Read the latest version of each day. Overwritten partitions are pruned, not scanned."""
        df = self._spans.read_with_load_ids()
        earlier_ranges: list[tuple[str, str]] = []
        for load_id in self._spans.loads():
            _, first, last = load_id.split("_")
            if any(start <= last and first <= end for start, end in earlier_ranges):
                df = df.filter(
                    (col(LOAD_COLUMN) >= load_id)
                    | ~col(self.day_column).between(first, last)
                )
            earlier_ranges.append((first, last))
        return df.drop(LOAD_COLUMN)


def _next_version(table: LoadTable) -> str:
    """Return the next version prefix, zero-padded so it sorts after the table's existing load IDs."""
    latest_version = max(
        (int(load_id.partition("_")[0]) for load_id in table.loads()), default=0
    )
    return f"{latest_version + 1:010d}"
