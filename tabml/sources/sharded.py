"""A sharded Parquet table whose upsert cost scales with the size of the change rather than the table."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, pmod, struct

from tabml.schemas import Schema, to_ddl
from tabml.sources.filesystem import read_metadata, get_folder_size, write_note
from tabml.sources.tables import empty_table

IDS_PER_RANGE = 1 << 14

_SHARDS_PER_FOLDER = 64
# Partition value for files that may contain rows from any shard.
_MIXED = -1
# Number of salt values used to spread the write of a medium-sized partition across tasks.
_LANES = 16


def id_range_bucket(name: str, ids_per_run: int = IDS_PER_RANGE) -> Column:
    """Bucket ids into contiguous ranges, so that a batch of recent ids touches few shards."""
    return expr(f"{name} div {ids_per_run}")


@dataclass(frozen=True)
class ShardedTable:
    """A merge-on-read table stored as Parquet layers under `path`. For each `key`, newer layers supersede older ones.

    An upsert writes its rows once, as a new layer, and then commits a small state file, so an interrupted write leaves
    either the old or the new version. The newest layers are compacted into the new one once they reach half the size
    of the layer below. This keeps both the layer count and the write amplification logarithmic. Directories of
    compacted layers are reused. Concurrent writers are not supported.

    `run` is an integer bucket id derived from the key. Buckets are assigned to `shards` round-robin, and rows are
    clustered by shard, so that reads can prune the shards they do not need.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str]
    run: Column
    shards: int = 1 << 16

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._state()["version"]

    def note(self) -> Any:
        """Return the commit metadata from the latest `upsert` or `leave_note` call."""
        return self._state()["note"]

    def leave_note(self, note: Any) -> None:
        """Replace the commit metadata without changing any rows."""
        state = self._state()
        self._switch(state, state["layers"], note)

    def read(self, buckets_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the shards for the bucket ids in `buckets_df`.

        The result is only valid until the next upsert.
        """
        shards = None
        if buckets_df is not None:
            shards = [
                shard
                for (shard,) in buckets_df.select(self._shard(buckets_df[0]))
                .distinct()
                .collect()
            ]
        return (
            self._newest(self._state()["layers"], shards)
            .filter("not removed")
            .select(*self.schema)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the shards that `rows` map to."""
        return self.read(rows.select(self.run))

    def upsert(
        self,
        rows: DataFrame,
        removing: DataFrame | None = None,
        note: Any = None,
        regroup: bool = True,
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same key, and delete stored rows with a key in `removing`.

        Key matching is null-safe. `note` is a small JSON metadata value committed together with the rows.

        Disable `regroup` for a bulk load that is too wide to shuffle. Each task then writes its own rows sorted by
        shard, and shard pruning skips Parquet pages within those files instead of whole partitions.
        """
        state = self._state()
        delta = rows.select(*self.schema, lit(False).alias("removed"))
        if removing is not None:
            delta = delta.unionByName(
                removing.select(*self.key, lit(True).alias("removed")), True
            )
        retained_layers, layers_to_compact = _split_for_compaction(state["layers"])
        if layers_to_compact:
            existing = self._newest(layers_to_compact, None)
            delta = existing.join(
                delta.select(self._key()), struct(*self.key) == col("key"), "anti"
            ).union(delta)
        if not retained_layers:
            delta = delta.filter("not removed")

        slot = next(
            candidate for candidate in count() if candidate not in dict(state["layers"])
        )
        write_layer = self._write if regroup else self._write_in_place
        write_layer(delta, self._folder(slot))
        self._switch(
            state,
            [*retained_layers, (slot, get_folder_size(self.spark, self._folder(slot)))],
            note,
        )

    def _state(self) -> dict:
        """Load the newer of the two alternating state files. `layers` holds (slot, bytes) pairs, oldest first."""
        initial_state = {
            "version": 0,
            "shards": self.shards,
            "layers": [],
            "note": None,
        }
        states = (
            read_metadata(self.spark, f"{self.path}/_state-{index}.json")
            or initial_state
            for index in (0, 1)
        )
        state = max(states, key=lambda state: state["version"])
        if state["shards"] != self.shards:
            raise ValueError(
                f"{self.path} has {state['shards']} shards, not {self.shards}"
            )
        return state

    def _switch(self, state: dict, layers: list, note: Any) -> None:
        version = state["version"] + 1
        updates = {"version": version, "layers": layers, "note": note}
        write_note(
            self.spark, f"{self.path}/_state-{version % 2}.json", state | updates
        )

    def _folder(self, slot: int) -> str:
        return f"{self.path}/layer-{slot}"

    def _key(self) -> Column:
        return struct(*self.key).alias("key")

    def _shard(self, bucket: Column) -> Column:
        return pmod(coalesce(bucket, lit(0)), self.shards).cast("int").alias("shard")

    def _newest(self, layers: list, shards: Collection[int] | None) -> DataFrame:
        """Return each key's rows, or its `removed` tombstone, from the latest of `layers` that contains the key."""
        columns = {**self.schema, "removed": "boolean"}
        if not layers or shards is not None and not shards:
            return empty_table(self.spark, columns)
        reader = self.spark.read.schema(
            to_ddl({**columns, "shard": "int", "shards_from": "int"})
        )
        paths = (self._folder(slot) for slot, _ in layers)
        layer_dfs = (
            reader.parquet(path).withColumn("age", lit(-index))
            for index, path in enumerate(paths)
        )
        rows = reduce(DataFrame.union, layer_dfs)
        if shards:
            partitions = {shard - shard % _SHARDS_PER_FOLDER for shard in shards} | {
                _MIXED
            }
            rows = rows.filter(
                f"shards_from in ({_to_sql_list(partitions)}) and shard in ({_to_sql_list(shards)})"
            )
        # Skip the oldest layer: it holds most of the rows and cannot supersede any.
        newer_keys = (
            rows.filter("age < 0")
            .groupBy(self._key())
            .agg(F.min("age").alias("least_age"))
        )
        is_superseded = (struct(*self.key) == col("key")) & (
            col("least_age") < col("age")
        )
        return rows.join(newer_keys, is_superseded, "anti").select(*columns)

    def _write(self, rows: DataFrame, path: str) -> None:
        """Write a layer, rebalancing to coalesce small partitions and split those too large for one task."""
        salted_df = rows.select(
            "*", self._shard(self.run), pmod(F.hash(*self.key), _LANES).alias("lane")
        )
        layer_df = salted_df.withColumn(
            "shards_from", col("shard") - col("shard") % _SHARDS_PER_FOLDER
        )
        self._save(layer_df.hint("rebalance", "shards_from", "lane").drop("lane"), path)

    def _write_in_place(self, rows: DataFrame, path: str) -> None:
        # Avoid a literal partition value: the optimizer would drop it from the sort and the writer would sort again.
        mixed_partition = least("shard", lit(_MIXED))
        self._save(
            rows.select("*", self._shard(self.run)).withColumn(
                "shards_from", mixed_partition
            ),
            path,
        )

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.sortWithinPartitions(
            "shards_from", "shard", *self.key
        ).write.partitionBy("shards_from")
        writer.options(partitionOverwriteMode="static", compression="zstd").mode(
            "overwrite"
        ).parquet(path)


def _split_for_compaction(layers: list) -> tuple[list, list]:
    """Split `layers` into those to retain and the newest ones to compact, based on their relative sizes."""
    start = len(layers) - 1
    while start > 0 and layers[start - 1][1] <= 2 * sum(
        size for _, size in layers[start:]
    ):
        start -= 1
    return (layers[:start], layers[start:]) if start < len(layers) - 1 else (layers, [])


def _to_sql_list(values: Collection[int]) -> str:
    return ", ".join(map(str, values))
