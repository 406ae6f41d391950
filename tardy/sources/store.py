"""Layered table storage: bronze, silver and gold namespaces of parquet tables.

Tables live under one root folder on shared storage, ``<root>/<layer>/<table>``, and are also
registered in the session catalog as ``<prefix><layer>.<table>`` so SQL users and dashboards
can query them by name; a name that stands for a table elsewhere is left alone. Three write modes mirror what each layer needs:

* ``overwrite_keep_schema``: replace the rows, refusing a frame whose schema differs from the
  stored one (the old rows stay);
* ``replace``: replace rows and schema;
* ``append``: add rows, never touching existing ones (run records).

An overwrite writes a new version folder inside the table's folder, and readers take the newest version
that Spark marked complete. A write that fails therefore leaves the stored rows and schema as they were,
and a table may be rebuilt from its own rows. Older versions stay until the storage's clean-up.
"""

from __future__ import annotations

import hashlib
import logging
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")

# Bumped whenever a stored table's schema changes, so new code never meets tables it did not write.
LAYOUT_VERSION = "v3"


class SchemaMismatchError(ValueError):
    """A schema-keeping overwrite was given a frame with a different schema."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is missing (a bare local session), a folder under the session's warehouse
    directory is used and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lake_root(spark: SparkSession, data_dir: str, purpose: str = "lake") -> str:
    """A stable folder for the tables derived from one data folder."""
    absolute = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.md5(absolute.encode()).hexdigest()[:10]
    name = os.path.basename(absolute.rstrip("/")) or "data"
    return f"{shared_root(spark)}/tardy/{LAYOUT_VERSION}/{purpose}/{name}-{tag}"


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once, as a Parquet table in the shared folder.

    Compressed columns take a fraction of the space of a checkpoint, which keeps whole rows uncompressed. The
    tables stay until the storage's clean-up.
    """
    path = f"{shared_root(df.sparkSession)}/tardy/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, on any storage that Spark can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    """Names and types in order; parquet files do not keep nullability, so it is not compared."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


class LayerStore:
    """Read and write the layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", register: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.register = register

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def current(self, layer: str, table: str) -> str:
        """Folder of the newest complete version (the table's own folder if it has no versions)."""
        path = self.path(layer, table)
        return max((p.rpartition("/")[0] for p in found_paths(self.spark, f"{path}/v-*/_SUCCESS")), default=path)

    def name(self, layer: str, table: str) -> str:
        return f"{self.prefix}{layer}.{table}"

    def create_layers(self) -> None:
        """Create the bronze, silver and gold namespaces if they are missing."""
        if not self.register:
            return
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{layer} "
                f"LOCATION '{self.root}/{layer}'"
            )

    def exists(self, layer: str, table: str) -> bool:
        try:
            self.spark.read.parquet(self.current(layer, table)).schema
            return True
        except AnalysisException:
            return False

    def schema(self, layer: str, table: str) -> T.StructType | None:
        try:
            return self.spark.read.parquet(self.current(layer, table)).schema
        except AnalysisException:
            return None

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.current(layer, table))

    def _write(self, df: DataFrame, layer: str, table: str, mode: str) -> None:
        if mode == "overwrite":
            df.write.parquet(f"{self.path(layer, table)}/v-{time.time_ns():020d}")
        else:
            df.write.mode(mode).parquet(self.current(layer, table))
        self._register(layer, table)

    def _may_name(self, layer: str, table: str) -> bool:
        """Whether the catalog's name is free or already stands for this store's table."""
        name = self.name(layer, table)
        if not self.spark.catalog.tableExists(name):
            return True
        place = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        return any(f"{self.path(layer, table)}/" in f"{r.data_type}/" for r in place)

    def _register(self, layer: str, table: str) -> None:
        if not self.register:
            return
        name = self.name(layer, table)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{layer}")
        if not self._may_name(layer, table):
            logging.getLogger(__name__).warning("%s is another table; read this one from %s or give the store a prefix", name, self.root)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} USING parquet LOCATION '{self.current(layer, table)}'"
        )

    def overwrite_keep_schema(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace the rows; a frame whose schema differs from the stored table fails."""
        stored = self.schema(layer, table)
        if stored is not None and not _same_schema(stored, df.schema):
            raise SchemaMismatchError(
                f"{self.name(layer, table)} keeps its schema {stored.simpleString()}; "
                f"refusing {df.schema.simpleString()}"
            )
        self._write(df, layer, table, "overwrite")

    def replace(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace the rows and the schema."""
        self._write(df, layer, table, "overwrite")

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        """Add rows; existing rows are never rewritten."""
        stored = self.schema(layer, table)
        if stored is not None and not _same_schema(stored, df.schema):
            raise SchemaMismatchError(
                f"cannot append {df.schema.simpleString()} to {self.name(layer, table)}"
            )
        self._write(df, layer, table, "append")
