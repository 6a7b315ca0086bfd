"""Named Parquet tables in a folder, and a store for tables the jobs write.

Input tables live in one folder as ``<name>.parquet``. Tables that jobs
write live in a :class:`TableStore`, a folder on shared storage that later
runs open again.

Replacing a table writes its rows once, to a new version folder, and then
adds an empty marker file that makes this version the current one. A write
that fails or is refused leaves no marker, so readers stay with the version
before, and a job may replace a table that it reads. A store that replaces a
table many times, as streams do, removes the versions it wrote itself once
``KEEP_VERSIONS`` newer ones exist. Versions of other runs are never deleted
here; their clean-up belongs to the storage's retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewise.session import new_run_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


INPUT_TABLES = [
    "shipment_lines", "shipment_feed", "city_weather", "weather_pulls",
    "geocode_responses", "history_responses", "open_orders",
]


def register_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> list[str]:
    """Register the input tables found in ``folder`` as temporary views for SQL.

    Returns the names registered; tables absent from the folder are skipped.
    """
    registered = []
    for name in names or INPUT_TABLES:
        path = table_path(folder, name)
        if path_exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            registered.append(name)
    return registered


def is_absent(error: AnalysisException) -> bool:
    """True when a read failed because the path does not exist or holds no data files."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a Parquet table; an unreadable one raises its error."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if is_absent(error):
            return False
        raise


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, through which shared storage is listed and marked."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())


def _names_in(spark: SparkSession, folder: str) -> list[str]:
    path, files = _hadoop_path(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


class LoadRefused(RuntimeError):
    """New rows were refused; the stored table is unchanged."""


_VERSIONS, _CURRENT = ".versions", ".current"
# Newer versions that leave whoever still reads an old one time to finish.
KEEP_VERSIONS = 20
_REFUSED = "a row breaks the declared limits of the table"


class TableStore:
    """Tables written by jobs, each in a folder of its own below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "TableStore":
        """A store in a fresh folder below the session's storage root."""
        return cls(spark, new_run_folder(spark, job))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """The stored table, or an empty one with ``schema`` when none is stored yet."""
        return self.read(name) if self.exists(name) else self.spark.createDataFrame([], schema)

    def path(self, name: str) -> str:
        """Where ``name`` is stored: its current version, or its own folder if it was never replaced."""
        versions = f"{self.root}/{name}{_VERSIONS}"
        marked = [file for file in _names_in(self.spark, versions) if file.endswith(_CURRENT)]
        return f"{versions}/{max(marked).removesuffix(_CURRENT)}" if marked else f"{self.root}/{name}"

    def new_version(self, name: str) -> str:
        """A path for the next version of ``name``, which :meth:`publish` makes current."""
        versions = f"{self.root}/{name}{_VERSIONS}"
        numbers = [int(file.split("-")[0]) for file in _names_in(self.spark, versions) if file.endswith(_CURRENT)]
        return f"{versions}/{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex}"

    def publish(self, version: str) -> None:
        """Make the fully written ``version`` the current one."""
        marker, files = _hadoop_path(self.spark, version + _CURRENT)
        files.create(marker, False).close()

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def register_views(self) -> list[str]:
        """Register every stored table as a temporary view for SQL; returns their names."""
        found = {name.removesuffix(_VERSIONS) for name in _names_in(self.spark, self.root)}
        names = sorted(name for name in found if name.isidentifier() and not name.startswith("_") and self.exists(name))
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                reject_column: str | None = None) -> DataFrame:
        """Replace table ``name`` with the rows of ``df`` and return the stored table.

        With ``reject_column`` (a boolean column of ``df``, not stored), the
        first row flagged by it stops the write and refuses the load
        (:class:`LoadRefused`); the stored table stays as it was.
        """
        if reject_column is not None:
            first = next(column for column in df.columns if column != reject_column)
            refuse = F.when(F.col(reject_column), F.raise_error(F.lit(_REFUSED)))
            df = df.withColumn(first, refuse.otherwise(F.col(first))).drop(reject_column)
        version = self.new_version(name)
        try:
            self._write(df, version, "errorifexists", partition_by)
        except PySparkException as error:
            if reject_column is not None and _REFUSED in str(error):
                raise LoadRefused(f"{name}: {_REFUSED}") from error
            raise
        self.publish(version)
        self._written.setdefault(name, []).append(version)
        self._remove_old_versions(name)
        return self.spark.read.parquet(version)

    def _remove_old_versions(self, name: str) -> None:
        """Remove what this store wrote for ``name`` before its last ``KEEP_VERSIONS`` versions."""
        while len(self._written[name]) > KEEP_VERSIONS:
            version = self._written[name].pop(0)
            for path in (version + _CURRENT, version):  # without its marker it is no version any more
                old, files = _hadoop_path(self.spark, path)
                files.delete(old, True)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        self._write(df, self.path(name), "append", partition_by)

    @staticmethod
    def _write(df: DataFrame, path: str, mode: str, partition_by: list[str] | None) -> None:
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
