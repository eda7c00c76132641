"""Layer tables (bronze, silver, gold) on shared storage.

Each write of a table goes to a fresh run folder under
``<root>/<layer>/<table>/``; the catalog table ``<prefix>_<layer>.<table>``
is then pointed at it. Readers of the table therefore see either the old
rows or all of the new ones, never a half-written table, and a stopped
refresh leaves the previous tables readable. ``stage`` and ``switch`` do the
two steps apart, for rows that must be checked in between. Old run folders are left in
place for readers that still hold them; retention is an operations policy.

A partitioned table is a view of a table of its own for each run folder, whose
partitions are registered before the view is pointed at it. ``switch_all`` changes
several tables together: it first records them, so that a run which stops in
between can be finished by the next one.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from aislewise.session import scratch_dir
from aislewise.sources.files import file_names, make_folder, make_marker, read_text, remove_own_folder, write_text

LAYERS = ("bronze", "silver", "gold")
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedRows:
    """Rows written for a layer table that readers of the table don't see yet."""

    layer: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...]
    location: str
    rows: int
    #: Partition columns that hold texts which ``_as_folder`` has changed.
    changed: tuple[str, ...] = ()


def _as_folder(value: Column) -> Column:
    """A text as partition value. Spark takes an empty one for NULL, so texts of
    nothing but quotes, none included, get one more."""
    return F.when(value.rlike('^"*$'), F.concat(value, F.lit('"'))).otherwise(value)


def _from_folder(schema: StructType, changed: Sequence[str]) -> list[str]:
    """SQL of all columns in order, with partition values as they were written.
    Other columns stay plain, so that the catalog itself can filter partitions."""
    return [f"CASE WHEN `{x}` RLIKE '^\"+$' THEN substring(`{x}`, 2) ELSE `{x}` END AS `{x}`" if x in changed else f"`{x}`" for x in schema.names]


@dataclass
class LayerStore:
    """Where the layer tables live and what they are called."""

    spark: SparkSession
    root: str
    prefix: str = "aislewise"
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    #: Run folders that this object wrote, by table, with those that it has switched away from.
    written: dict[str, list[str]] = field(default_factory=dict)

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def declare(self, layer: str, name: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create the layer's database and the typed table if absent (DDL
        only; rows arrive with the first write)."""
        db = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}'")
        if self.spark.catalog.tableExists(f"{db}.{name}"):
            return
        location = f"{self.root}/{layer}/{name}/declared"
        make_folder(self.spark, location)
        if partition_by:
            self._show(layer, name, schema, partition_by, location)
        else:
            self.spark.sql(self._ddl(layer, name, schema, partition_by, location))

    def _ddl(self, layer: str, name: str, schema: StructType, partition_by: Sequence[str], location: str) -> str:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        return f"CREATE TABLE IF NOT EXISTS {self.table(layer, name)} ({cols}) USING parquet{parts} LOCATION '{location}'"

    def _show(self, layer: str, name: str, schema: StructType, partition_by: Sequence[str], location: str,
              changed: Sequence[str] = ()) -> None:
        """Register a run folder's partitions as a table behind ``name``, then let
        the view of that name read it: one catalog change."""
        view, behind = self.table(layer, name), f"{name}__{location.rsplit('/', 1)[-1].removeprefix('run=').replace('-', '_')}"
        self.spark.sql(self._ddl(layer, behind, schema, partition_by, location))
        self.spark.sql(f"ALTER TABLE {self.table(layer, behind)} RECOVER PARTITIONS")
        query = f"SELECT {', '.join(_from_folder(schema, changed))} FROM {self.table(layer, behind)}"
        known = self.spark.catalog.tableExists(view)
        if known and self.spark.catalog.getTable(view).tableType != "VIEW":
            # A table of this name was partitioned in place before; only this once it is replaced in two steps.
            self.spark.sql(f"DROP TABLE {view}")
            known = False
        self.spark.sql(f"ALTER VIEW {view} AS {query}" if known else f"CREATE VIEW {view} AS {query}")

    def write(self, df: DataFrame, layer: str, name: str, schema: StructType,
              partition_by: Sequence[str] = ()) -> int:
        """Replace the table's rows with ``df`` and return the written row count."""
        staged = self.stage(df, layer, name, schema, partition_by)
        self.switch(staged)
        return staged.rows

    def stage(self, df: DataFrame, layer: str, name: str, schema: StructType,
              partition_by: Sequence[str] = ()) -> StagedRows:
        """Write ``df`` to a fresh run folder of the table.

        Columns are selected by name in the declared order, so a write never
        binds by position. The count is observed during the write itself.
        """
        self.declare(layer, name, schema, partition_by)
        write_id = f"{self.run_id}-{uuid.uuid4().hex[:8]}"
        location = f"{self.root}/{layer}/{name}/run={write_id}"
        observed = Observation(f"{layer}_{name}_{write_id}")
        texts = [x for x in partition_by if isinstance(schema[x].dataType, StringType)]
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        rows = rows.withColumns({x: _as_folder(F.col(x)) for x in texts})
        self.written.setdefault(self.table(layer, name), []).append(location)
        writer = rows.observe(observed, F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(x).rlike('^"+$')).alias(f"changed_{x}") for x in texts]).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        count, changed = int(observed.get["rows"]), tuple(x for x in texts if observed.get[f"changed_{x}"])
        log.info("%s: %d rows written", self.table(layer, name), count)
        return StagedRows(layer, name, schema, tuple(partition_by), location, count, changed)

    def read_staged(self, staged: StagedRows) -> DataFrame:
        rows = self.spark.read.schema(staged.schema).parquet(staged.location)
        return rows.selectExpr(*_from_folder(staged.schema, staged.changed))

    def switch(self, staged: StagedRows) -> None:
        """Point the table at its staged rows."""
        layer, name, schema, partition_by, location = (
            staged.layer, staged.name, staged.schema, staged.partition_by, staged.location
        )
        table = self.table(layer, name)
        if partition_by:
            self._show(layer, name, schema, partition_by, location, staged.changed)
            return
        if [(f.name, f.dataType) for f in self.spark.table(table).schema.fields] == [(f.name, f.dataType) for f in schema.fields]:
            # One catalog change: readers find the old rows or the new ones.
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(table)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(self._ddl(layer, name, schema, partition_by, location))

    def switch_all(self, tables: Sequence[StagedRows]) -> None:
        """Point several tables at their staged rows. They are recorded first: if the
        run stops before all are switched, ``finish_switches`` completes it."""
        self.finish_switches()
        record = json.dumps([asdict(x) | {"schema": x.schema.jsonValue()} for x in tables])
        write_text(self.spark, f"{self._records}/{len(file_names(self.spark, self._records)):08d}.json", record)
        self.finish_switches()

    @property
    def _records(self) -> str:
        return f"{self.root}/_switches"

    def finish_switches(self) -> None:
        """Complete what a stopped run recorded. Tables that are switched already
        stay as they are."""
        names = file_names(self.spark, self._records)
        for record in [x for x in names if x.endswith(".json") and f"{x}.done" not in names]:
            for entry in json.loads(read_text(self.spark, f"{self._records}/{record}")):
                entry |= {"schema": StructType.fromJson(entry["schema"]), "partition_by": tuple(entry["partition_by"]), "changed": tuple(entry["changed"])}
                self.switch(StagedRows(**entry))
            make_marker(self.spark, f"{self._records}/{record}.done")

    def remove_replaced(self, tables: Sequence[StagedRows]) -> list[str]:
        """Delete the earlier run folders of ``tables`` that this object wrote, so
        that nobody can read their rows any more. Returns the folders of earlier
        runs, which are left for the owner of the storage to delete."""
        left = []
        for table in tables:
            own = self.written.get(self.table(table.layer, table.name), [])
            for old in [x for x in own if x != table.location]:
                remove_own_folder(self.spark, old)
                own.remove(old)
            folder = f"{self.root}/{table.layer}/{table.name}"
            current = table.location.rsplit("/", 1)[-1]
            left += [f"{folder}/{x}" for x in file_names(self.spark, folder) if x not in (current, "declared")]
        return left

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))


def stored(df: DataFrame, layer: str, name: str, schema: StructType) -> DataFrame:
    """Store ``df`` as a layer table of its own under the session's shared
    folder and return the stored rows, in no particular order."""
    spark = df.sparkSession
    store = LayerStore(spark, scratch_dir(spark, name), prefix=f"{name}_{uuid.uuid4().hex[:8]}")
    store.write(df, layer, name, schema)
    return store.read(layer, name)
