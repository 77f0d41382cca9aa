"""Versioned Parquet tables that jobs can overwrite, append to or resume with atomic commits.

Each write goes to its own directory and becomes visible only once a numbered commit in ``_commits``
references it. The latest commit lists every part of the table, so access never requires listing its
history. Committed versions are not written again, which makes micro-batch replays idempotent.
Data files are never renamed, overwritten or deleted, so the guarantees also hold on object stores.
"""

import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    max_by,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from blocktime.operators.joins import broadcast_if_small, build_key_filter
from blocktime.session import TABLE_BUCKETS
from blocktime.sources import files

# Once a bucket has this many parts, its smaller parts are compacted into one.
MAX_PARTS = 16


class Part(NamedTuple):
    """The data files from one write to one bucket. ``folder`` is relative to the table path."""

    folder: str
    bucket: int
    size_in_bytes: int


class Commit(NamedTuple):
    """A table snapshot: all its ``parts``, oldest first, and those ``added`` by this version."""

    version: int
    parts: list[Part]
    added: list[Part]
    buckets: int
    schema: dict | None


def _group_by_bucket(parts: Sequence[Part]) -> list[list[Part]]:
    buckets = defaultdict(list)
    for part in parts:
        buckets[part.bucket].append(part)
    return list(buckets.values())


def _select_parts_to_compact(bucket: Sequence[Part]) -> Sequence[Part]:
    """Select the parts to compact once a bucket has reached ``MAX_PARTS``.

    The selection starts at the first part that is no larger than all later parts combined. A part
    is therefore only rewritten as it doubles in size, and small changes never rewrite a large part.
    """
    sizes = [part.size_in_bytes for part in bucket] if len(bucket) >= MAX_PARTS else []
    return next(
        (bucket[i:] for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), []
    )


class Table:
    """A single-writer table. If given a ``schema``, it reads as empty before the first write."""

    buckets = 1

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.exists(self.spark, self._commit_file(0))

    def has(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return version < self.next_version()

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return self._state().version + 1

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame that reads the written data."""
        parts = self._store(rows, partition_by)
        self._commit(self.next_version(), parts, parts, rows.schema)
        return self._scan(parts, self._state())

    def replace_with(self, write_fn: Callable[[str], None]) -> str:
        """Overwrite the table with files of any format, written to a new path by ``write_fn``."""
        parts = [Part(self._new_folder(), 0, 0)]
        write_fn(f"{self.path}/{parts[0].folder}")
        self._commit(self.next_version(), parts, parts, None)
        return f"{self.path}/{parts[0].folder}"

    def append(self, rows: DataFrame, version: int) -> None:
        """Append ``rows`` as ``version``, unless that version is already committed."""
        if self.has(version):
            return
        added = self._store(rows)
        self._commit(version, self._state().parts + added, added, rows.schema)
        snapshot = self._state()
        if to_compact := [
            part
            for bucket in _group_by_bucket(snapshot.parts)
            for part in _select_parts_to_compact(bucket)
        ]:
            parts = sorted({*snapshot.parts} - {*to_compact}) + self._store(
                self._merge(to_compact, snapshot)
            )
            self._commit(version, parts, added, rows.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of ``version``."""
        snapshot = self._state(version)
        return self._merge(snapshot.parts, snapshot)

    def added(self, version: int) -> DataFrame:
        """Read the rows added by ``version``."""
        snapshot = self._state(version)
        return self._scan(
            snapshot.added if snapshot.version == version else [], snapshot
        )

    def folders(self) -> list[str]:
        """List the data directories of the latest snapshot."""
        return [f"{self.path}/{part.folder}" for part in self._state().parts]

    def superseded_folders(self) -> list[str]:
        """List the directories used only by old snapshots, for a retention policy to delete.

        The previous version is retained because a replayed micro-batch starts from it.
        """
        latest = self._state()
        retained_parts = {
            *latest.parts,
            *latest.added,
            *self._state(latest.version - 1).parts,
        }
        all_parts = {part for commit in self._commits() for part in commit.parts}
        return [
            f"{self.path}/{part.folder}" for part in sorted(all_parts - retained_parts)
        ]

    def _commit_file(self, commit_id: int) -> str:
        return f"{self.path}/_commits/{commit_id:010d}.json"

    def _commit_count(self) -> int:
        """Count the commits by exponential search, relying on their ids being contiguous."""

        def is_missing(commit_id: int) -> bool:
            return not files.exists(self.spark, self._commit_file(commit_id))

        num_bits = len(
            list(takewhile(lambda bits: not is_missing(2**bits - 1), range(64)))
        )
        return bisect_left(
            range(2**num_bits - 1), True, lo=2**num_bits // 2, key=is_missing
        )

    def _commits(self) -> Iterator[Commit]:
        """Read the commits lazily, newest first."""
        for commit_id in reversed(range(self._commit_count())):
            entry = files.read_json(self.spark, self._commit_file(commit_id))
            part_lists = {
                name: [Part(*part) for part in entry[name]]
                for name in ("parts", "added")
            }
            yield Commit(**entry | part_lists)

    def _state(self, version: int | None = None) -> Commit:
        candidates = (
            commit
            for commit in self._commits()
            if version is None or commit.version <= version
        )
        return next(candidates, Commit(-1, [], [], 0, None))

    def _commit(
        self,
        version: int,
        parts: list[Part],
        added: list[Part],
        schema: StructType | None,
    ) -> None:
        commit = Commit(
            version, parts, added, self.buckets, schema and schema.jsonValue()
        )
        files.write_json(
            self.spark, self._commit_file(self._commit_count()), commit._asdict()
        )

    def _new_folder(self) -> str:
        return f"{self._commit_count():010d}-{uuid.uuid4().hex[:12]}"

    def _store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> list[Part]:
        folder = self._new_folder()
        rows.write.parquet(
            f"{self.path}/{folder}", partitionBy=list(partition_by) or None
        )
        return [Part(folder, 0, files.total_size(self.spark, f"{self.path}/{folder}"))]

    def _scan(self, parts: Sequence[Part], snapshot: Commit) -> DataFrame:
        schema = (
            StructType.fromJson(snapshot.schema) if snapshot.schema else self.schema
        )
        if schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{p.folder}" for p in parts]
        )

    def _merge(self, parts: Sequence[Part], snapshot: Commit) -> DataFrame:
        """Merge the given parts into one DataFrame."""
        return self._scan(parts, snapshot)


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key and last-write-wins semantics.

    Rows are hash-bucketed by key and sorted by key within each file. An upsert writes only the
    changed rows, which readers merge with the older ones. Buckets without a changed or requested
    key are neither read nor rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    @cached_property
    def buckets(self) -> int:
        """The number of buckets, which is fixed by the first write."""
        return self._state().buckets or TABLE_BUCKETS.of(self.spark)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows`` (at most one per key) as ``version``, unless it is already committed."""
        self.append(rows, version)

    def look_up(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows whose keys appear in ``keys_df``, optionally as of ``version``."""
        snapshot = self._state(version)
        if not snapshot.parts:
            return self._scan([], snapshot)
        bucket_ids = set(keys_df.agg(collect_set(self._bucket())).first()[0])
        parts = [part for part in snapshot.parts if part.bucket in bucket_ids]
        return self._latest(parts, snapshot, build_key_filter(keys_df, self.keys))

    def _bucket(self) -> Column:
        """Compute the bucket id, hashing keys as strings so that integer width does not matter."""
        return pmod(
            xxhash64(*[col(key).cast("string") for key in self.keys]), self.buckets
        )

    def _store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> list[Part]:
        if partition_by:
            raise ValueError("A keyed table is partitioned by its buckets alone.")
        folder = self._new_folder()
        bucketed_df = rows.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions("bucket", *self.keys)
        sorted_df.write.parquet(f"{self.path}/{folder}", partitionBy="bucket")
        return [
            Part(
                f"{folder}/bucket={bucket}", bucket, files.total_size(self.spark, path)
            )
            for path in files.glob_paths(self.spark, f"{self.path}/{folder}/bucket=*")
            for bucket in [int(path.rpartition("=")[2])]
        ]

    def _latest(
        self,
        parts: Sequence[Part],
        snapshot: Commit,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the latest row per key in ``parts``, applying ``key_filter`` first."""
        rows = self._scan(parts, snapshot)
        if len(_group_by_bucket(parts)) == len(parts):
            return key_filter(rows).select(*rows.columns)
        commit_id = regexp_extract(
            "_metadata.file_path", r"/(\d+)-\w+/bucket=\d+/[^/]+$", 1
        )
        latest_row = max_by(struct(*rows.columns), "_commit").alias("last")
        versioned_df = key_filter(rows.withColumn("_commit", commit_id.cast("bigint")))
        return versioned_df.groupBy(*self.keys).agg(latest_row).select("last.*")

    def _merge(self, parts: Sequence[Part], snapshot: Commit) -> DataFrame:
        """Merge the given parts, keeping the latest row per key.

        A bucket's oldest part holds most of its data, so it is only anti-joined against newer keys.
        """
        unchanged_parts = [
            bucket[0] for bucket in _group_by_bucket(parts) if len(bucket) == 1
        ]
        changed_buckets = [
            bucket for bucket in _group_by_bucket(parts) if len(bucket) > 1
        ]
        unchanged_df = self._scan(unchanged_parts, snapshot)
        if not changed_buckets:
            return unchanged_df
        delta_parts = [part for bucket in changed_buckets for part in bucket[1:]]
        delta_keys = broadcast_if_small(
            self._scan(delta_parts, snapshot).select(*self.keys)
        )
        base_df = self._scan([bucket[0] for bucket in changed_buckets], snapshot).join(
            delta_keys, self.keys, "anti"
        )
        return unchanged_df.unionByName(base_df).unionByName(
            self._latest(delta_parts, snapshot)
        )
