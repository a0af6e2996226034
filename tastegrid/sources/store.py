"""Versioned job output: Parquet tables that are committed together atomically.

Every write goes to a new subfolder. A commit then adds a small JSON manifest listing the folders of
each table, so readers never see partial results, an interrupted job can resume from its last
commit, and nothing is ever overwritten or deleted. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import Any, Self, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.operators.lookups import look_up
from tastegrid.runtime.files import HadoopFiles
from tastegrid.runtime.frames import create_small_dataframe
from tastegrid.runtime.scratch import new_scratch_path
from tastegrid.runtime.threads import run_concurrently

# Compact this many similarly sized deltas into one to limit the number of folders per table.
_COMPACTION_THRESHOLD = 8
_PARTITION_COLUMN = "partition"


class _Part(TypedDict):
    """A table's data folder, the number of writes compacted into it, and its partition count."""

    folder: str
    additions: int
    partitions: int


class _Table(TypedDict):
    """Table metadata, with parts oldest first. With a ``key``, later rows replace earlier ones."""

    schema: dict[str, Any]
    key: list[str]
    parts: list[_Part]


class Store:
    """The latest or a given version of the output at ``location``.

    Without a location, the store uses scratch space and does not outlive the application. Writes
    are visible through this instance immediately, and to other readers after ``commit``. ``facts``
    holds the metadata committed along with the tables.
    """

    def __init__(
        self, spark: SparkSession, location: str | None, version: int | None = None
    ):
        self.spark = spark
        self.location = location or new_scratch_path(spark)
        self._files = HadoopFiles(spark, self.location)
        self.version = self._latest_version() if version is None else version
        self.facts: dict[str, Any] = {}
        self._tables: dict[str, _Table] = {}
        self._added: dict[str, _Part] = {}
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._commit_path(self.version))
            )
            self.facts = manifest["facts"]
            self._tables = manifest["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, optionally filtered to the key values in ``matching``.

        ``matching`` must include the first key column. The filter is applied first, so looking up a
        few keys scans only their partitions and needs no shuffle.
        """
        table = self._tables[name]
        base, *deltas = table["parts"]
        scan = partial(
            self._scan, name, matching=matching, touched=self._touched(name, matching)
        )
        if not (table["key"] and deltas):
            return scan(table["parts"])
        # The base part is by far the largest, so anti-join it instead of aggregating it by key.
        unchanged = scan([base]).join(
            scan(deltas).select(table["key"]), table["key"], "left_anti"
        )
        return self._newest(name, deltas, scan).unionByName(unchanged)

    def read_added(self, name: str) -> DataFrame:
        """Return the rows from this instance's most recent write to a table."""
        return self._scan(name, [self._added[name]])

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if the table does not exist."""
        return (
            self.read(name)
            if name in self
            else create_small_dataframe(self.spark, [], schema)
        )

    def put(self, **tables: DataFrame) -> Self:
        """Replace the named tables."""
        run_concurrently(
            self.spark, [partial(self.put_keyed, *table) for table in tables.items()]
        )
        return self

    def put_keyed(
        self, name: str, df: DataFrame, key: Sequence[str] = (), partitions: int = 1
    ) -> Self:
        """Replace a table with ``df`` (one row per ``key``), hash-partitioned on ``key[0]``."""
        self._added[name] = part = self._write(name, df, key, partitions)
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "key": list(key),
            "parts": [part],
        }
        return self

    def append(self, name: str, df: DataFrame) -> Self:
        """Append ``df`` to a table."""
        return self.upsert(name, df, key=())

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> Self:
        """Upsert ``df``, which must have one row per ``key``, into a table.

        Only the new rows are written, so the cost scales with their count, not the table size.
        """
        if name not in self:
            return self.put_keyed(name, df, key)
        self._added[name] = self._write(name, df)
        self._tables[name]["parts"].append(self._added[name])
        self._tables[name]["key"] = list(key)
        self._rewrite_small_parts(name)
        return self

    def withdraw(self, name: str) -> Self:
        """Drop a table from the next version. It remains available in earlier versions."""
        self._tables.pop(name, None)
        return self

    def new_folder(self, name: str) -> str:
        """Return a unique path for the next version, relative to ``location``."""
        return f"{name}/v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, **facts: Any) -> Self:
        """Commit all pending writes as the next version, merging ``facts`` into the metadata."""
        merged = {**self.facts, **facts}
        manifest_json = json.dumps({"facts": merged, "tables": self._tables})
        self._files.create_atomically(
            self._commit_path(self.version + 1), manifest_json
        )
        self.version, self.facts = self.version + 1, merged
        return self

    def require_settings(self, **settings: Any) -> None:
        """Record a job's settings, or raise ``ValueError`` if they differ from the saved ones."""
        saved = self.facts.setdefault("settings", settings)
        if saved != settings:
            raise ValueError(
                f"{self.location} was started with {saved}, not {settings}"
            )

    def _write(
        self, name: str, df: DataFrame, key: Sequence[str] = (), partitions: int = 1
    ) -> _Part:
        folder, writer = self.new_folder(name), df.write
        if partitions > 1:
            hashed = df.withColumn(
                _PARTITION_COLUMN, _hash_partition(key[0], partitions)
            )
            writer = hashed.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            )
        writer.parquet(f"{self.location}/{folder}")
        return {"folder": folder, "additions": 1, "partitions": partitions}

    def _touched(self, name: str, matching: DataFrame | None) -> list[int] | None:
        """Return the partitions that may contain the keys in ``matching``, or ``None`` for all."""
        table = self._tables[name]
        partitions = table["parts"][0]["partitions"]
        if matching is None or partitions == 1:
            return None
        partition_ids = matching.select(
            _hash_partition(table["key"][0], partitions)
        ).distinct()
        return [partition_id for (partition_id,) in partition_ids.collect()]

    def _scan(
        self,
        name: str,
        parts: list[_Part],
        matching: DataFrame | None = None,
        touched: list[int] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])

        def load(*group: _Part) -> DataFrame:
            folders = [f"{self.location}/{part['folder']}" for part in group]
            if group[0]["partitions"] == 1:
                return self.spark.read.schema(schema).parquet(*folders)
            df = self.spark.read.schema(
                f"{schema.toDDL()}, {_PARTITION_COLUMN} int"
            ).parquet(*folders)
            return (
                df
                if touched is None
                else df.where(F.col(_PARTITION_COLUMN).isin(touched))
            )

        unpartitioned = [part for part in parts if part["partitions"] == 1]
        groups = [[part] for part in parts if part["partitions"] > 1] + [
            unpartitioned
        ] * bool(unpartitioned)
        df = reduce(
            DataFrame.union, (load(*group).select(schema.names) for group in groups)
        )
        if matching is None:
            return df
        if len(matching.columns) == 1 < len(self._tables[name]["key"]):
            return look_up(df, matching, *matching.columns, "left_semi").select(
                schema.names
            )
        return df.join(matching, matching.columns, "left_semi").select(schema.names)

    def _newest(
        self, name: str, parts: list[_Part], scan: Callable[[list[_Part]], DataFrame]
    ) -> DataFrame:
        key = self._tables[name]["key"]
        if not key or len(parts) == 1:
            return scan(parts)
        scans = (scan([part]) for part in parts)
        versioned_dfs = (
            df.select(*key, F.struct("*").alias("row"), F.lit(order).alias("order"))
            for order, df in enumerate(scans)
        )
        versions = reduce(DataFrame.union, versioned_dfs).groupBy(key)
        return versions.agg(F.max_by("row", "order").alias("row")).select("row.*")

    def _rewrite_small_parts(self, name: str) -> None:
        """Compact similarly sized deltas, and merge them into the base part if they outgrow it."""
        parts = self._tables[name]["parts"]
        key = self._tables[name]["key"]
        partitions = parts[0]["partitions"]
        while len(parts) > _COMPACTION_THRESHOLD:
            tail = parts[-_COMPACTION_THRESHOLD:]
            if tail[0]["additions"] != tail[-1]["additions"]:
                return
            compacted = self._newest(name, tail, partial(self._scan, name))
            parts[-len(tail) :] = [self._write(name, compacted, key, partitions)]
            parts[-1]["additions"] = sum(part["additions"] for part in tail)
            base_size, *delta_sizes = (
                self._files.size(f"{self.location}/{p['folder']}") for p in parts
            )
            if key and sum(delta_sizes) > base_size:
                parts[:] = [self._write(name, self.read(name), key, partitions)]

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, step = 0, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _hash_partition(column: str, partitions: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(partitions)).cast("int")
