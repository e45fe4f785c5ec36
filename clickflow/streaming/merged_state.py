"""Keyed stream state in a log of folders that are merged in levels.

Every batch adds one folder with its own rows.  When the newest ``fan_in`` folders have the
same level, they are merged into one folder of the next level, so the state before any batch
lies in a few folders however long the stream has run, and a row is rewritten only once per
level.  A manifest per batch names the folders that are live after it.

A batch reads the manifest of an earlier batch and writes folders that no earlier manifest
names.  A retried or redelivered batch therefore finds the same state, and replaces exactly
what its first attempt wrote.  Merged folders stay in storage; delete those that the oldest
manifest still needed does not name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_SCHEMA = "level int, first long, last long, mark long"


@dataclass(frozen=True)
class LiveFolder:
    """The merged rows of the batches ``first`` to ``last``."""

    level: int
    first: int
    last: int


@dataclass(frozen=True)
class Manifest:
    """The folders that hold the whole state after a batch, and the caller's mark for that batch."""

    folders: list[LiveFolder] = field(default_factory=list)
    mark: int | None = None


class MergedState:
    """State with one value per key: what batches wrote for the key, combined.

    ``combine`` is an aggregate that can be applied to its own results, such as ``F.sum`` for
    increments or ``F.max`` for totals that only grow.
    """

    def __init__(self, path: str, schema: StructType, keys: Sequence[str],
                 combine: Callable[[str], Column] = F.sum, fan_in: int = 4):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        (self.value,) = [f for f in schema.fields if f.name not in keys]
        self.combine = combine
        self.fan_in = fan_in
        self._manifests: dict[int, Manifest] = {}

    def manifest_before(self, spark: SparkSession, batch_id: int | None = None) -> Manifest:
        """The manifest of the last batch before ``batch_id`` (of all batches without one)."""
        known = [b for b in self._manifests if batch_id is not None and b < batch_id]
        if known:
            return self._manifests[max(known)]
        root = f"{self.path}/manifests"
        try:
            rows = spark.read.schema(f"{MANIFEST_SCHEMA}, batch long").parquet(root)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return Manifest()
            raise
        earlier = rows if batch_id is None else rows.where(F.col("batch") < batch_id)
        last = earlier.agg(F.max("batch")).first()[0]
        if last is None:
            return Manifest()
        live = sorted(earlier.where(F.col("batch") == last).collect(), key=lambda r: r.first)
        self._manifests[last] = Manifest([LiveFolder(r.level, r.first, r.last) for r in live], live[0].mark)
        return self._manifests[last]

    def _folder_path(self, folder: LiveFolder) -> str:
        return f"{self.path}/level-{folder.level}/{folder.first}-{folder.last}"

    def _combined(self, spark: SparkSession, folders: list[LiveFolder], where: Column | None = None) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*map(self._folder_path, folders))
        if where is not None:
            rows = rows.where(where)
        value = self.combine(self.value.name).cast(self.value.dataType).alias(self.value.name)
        return rows.groupBy(*self.keys).agg(value).select(*self.schema.names)

    def read_latest(self, spark: SparkSession, before: int | None = None, where: Column | None = None) -> DataFrame:
        """One row per key: its value after all batches, or after those below ``before``.

        ``where`` selects keys and reaches the Parquet scan.
        """
        return self._combined(spark, self.manifest_before(spark, before).folders, where)

    def write_batch(self, rows: DataFrame, batch_id: int, mark: int | None = None) -> None:
        """Add the rows of ``batch_id`` and merge folders that have become too many.

        ``mark`` is a number that later batches can read back, such as how far the source was read.
        """
        spark = rows.sparkSession
        live = [*self.manifest_before(spark, batch_id).folders, LiveFolder(0, batch_id, batch_id)]
        rows.select(*self.schema.names).write.mode("overwrite").parquet(self._folder_path(live[-1]))
        parts, merged = [live[-1]], live[-1]
        before = live[:-1]
        while len(before) >= self.fan_in - 1 and all(f.level == merged.level for f in before[1 - self.fan_in:]):
            parts = before[1 - self.fan_in:] + parts
            before = before[:1 - self.fan_in]
            merged = LiveFolder(merged.level + 1, parts[0].first, batch_id)
        if merged.level:
            (self._combined(spark, parts).sortWithinPartitions(*self.keys)
             .write.mode("overwrite").parquet(self._folder_path(merged)))
        manifest = Manifest([*before, merged], mark)
        (spark.createDataFrame([(*astuple(f), mark) for f in manifest.folders], MANIFEST_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/manifests/batch={batch_id}"))
        self._manifests = {batch_id: manifest} | {b: m for b, m in self._manifests.items() if b == batch_id - 1}
