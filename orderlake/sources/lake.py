"""Lake tables on Parquet: append tables and versioned snapshots.

Without a transaction log, a table that a job reads cannot be overwritten in place (Spark would
delete the files it is reading). Snapshot tables therefore keep each state in its own folder
``<table>/v<NNNNNNNN>``; a state becomes visible only after its write job has committed (the
``_SUCCESS`` marker exists), so a failed or killed write never replaces a good state and a
reader always sees a complete one. Append tables are plain partitioned Parquet folders.

Row counts of writes are taken with ``Observation`` on the write itself, never by re-running
the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "v"
COMMIT_MARKER = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def _version_dir(table_path: str, version: int) -> str:
    return f"{table_path}/{VERSION_PREFIX}{version:08d}"


def write_counted(df: DataFrame, writer_fn) -> int:
    """Run ``writer_fn(observed_df)`` and return the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer_fn(observed)
    return int(obs.get["rows"])


class Lake:
    """A folder of layered tables: ``<root>/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # Append tables -------------------------------------------------------------------------

    def partition_path(self, layer: str, table: str, values: dict) -> str:
        """The folder of one partition. Rows written there, without the columns of ``values``, are part of
        the table. A partitioned write would first sort them all by columns that are the same in each."""
        return "/".join([self.path(layer, table), *(f"{name}={value}" for name, value in values.items())])

    def append(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None,
               max_records_per_file: int | None = None) -> int:
        """Append rows (optionally partitioned); returns the number of rows written."""
        target = self.path(layer, table)

        def _write(frame: DataFrame) -> None:
            writer = frame.write.mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            if max_records_per_file:
                writer = writer.option("maxRecordsPerFile", max_records_per_file)
            writer.parquet(target)

        return write_counted(df, _write)

    def has_table(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    def read(self, layer: str, table: str, merge_schema: bool = False) -> DataFrame:
        """Read an append table; ``merge_schema`` unions columns added by later appends."""
        return (self.spark.read.option("mergeSchema", str(merge_schema).lower())
                .parquet(self.path(layer, table)))

    # Versioned snapshot tables ---------------------------------------------------------------

    def _versions(self, table_path: str) -> list[int]:
        return [int(name[1:]) for name in list_children(self.spark, table_path)
                if name.startswith(VERSION_PREFIX) and name[1:].isdigit()]

    def current_version(self, layer: str, table: str) -> int | None:
        """The newest committed version: one listing, then marker checks from the newest down."""
        table_path = self.path(layer, table)
        candidates = sorted(self._versions(table_path), reverse=True)
        for version in candidates:
            if path_exists(self.spark, f"{_version_dir(table_path, version)}/{COMMIT_MARKER}"):
                return version
        return None

    def snapshot_path(self, layer: str, table: str) -> str | None:
        """The folder of the newest committed state, or ``None`` before the first write."""
        version = self.current_version(layer, table)
        return None if version is None else _version_dir(self.path(layer, table), version)

    def superseded_paths(self, layer: str, table: str) -> list[str]:
        """Folders of all states before the newest committed one. Nothing reads them any more."""
        current = self.current_version(layer, table)
        table_path = self.path(layer, table)
        return [_version_dir(table_path, v) for v in self._versions(table_path) if current is not None and v < current]

    def read_snapshot(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The newest committed state of a snapshot table, or ``None`` before the first write.

        Partitioned tables need a ``schema``: an empty one holds no file to take it from.
        """
        path = self.snapshot_path(layer, table)
        if path is None:
            return None
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def write_snapshot(self, df: DataFrame, layer: str, table: str,
                       partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next state of the table; returns the number of rows written.

        ``df`` may read the table's current state: the new state goes to a new folder, and only
        its commit marker makes it current.
        """
        table_path = self.path(layer, table)
        # Past the newest folder, committed or not: an abandoned write is never reused.
        target = _version_dir(table_path, max(self._versions(table_path), default=0) + 1)

        def _write(frame: DataFrame) -> None:
            writer = frame.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(target)

        return write_counted(df, _write)
