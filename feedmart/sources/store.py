"""Where tables live and how they are replaced.

Tables are kept under a lake root, one folder per layer and table.  Every
write goes to a fresh folder inside it.  A small numbered file then names the
folders that the table consists of, and the highest number counts.  So a write
that stops part way leaves the table as it was, earlier versions stay readable
until their owner removes them, and a table can change in some parts only.
The root comes from ``spark.feedmart.lake`` when set, otherwise from
the cluster's shared ``spark.checkpoint.dir``.  Only a local session with
neither setting gets a private temporary folder; a cluster session without a
shared folder is an error, because a machine-local folder would lose data
when an executor is lost.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

LAKE_CONF = "spark.feedmart.lake"
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
# Vendor lines take few bytes in Parquet and many in memory, so what one task reads is kept small enough to sort there.
SORTED_BYTES = 32 * 2**20
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": SORTED_BYTES}  # a task reads whole row groups


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def session_with(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    """A session like the given one but for some settings."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or key == LAKE_CONF:
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def sorting_session(spark: SparkSession) -> SparkSession:
    """A session whose tasks read so little of a table that they can sort it without spilling."""
    usual = int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    return session_with(spark, {SPLIT_CONF: min(usual, SORTED_BYTES)})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a private one only for a local session without one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="feedmart-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold tables."""
    root = spark.conf.get(LAKE_CONF, None)
    if not root:
        root = f"{checkpoint_root(spark)}/feedmart-lake"
        spark.conf.set(LAKE_CONF, root)
    return root.rstrip("/")


def table_root(spark: SparkSession, layer: str, name: str) -> str:
    """Folder that holds all that belongs to a table."""
    return f"{lake_root(spark)}/{layer}/{name}"


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    """Folder of the rows of a table that is stored in one piece."""
    version = stored_version(spark, layer, name)
    return next(iter(version.parts.values())) if version and len(version.parts) == 1 else table_root(spark, layer, name)


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/feedmart-scratch/{purpose}-{uuid.uuid4().hex}"


def stored_list(df: DataFrame, purpose: str) -> DataFrame:
    """A list, such as file names, as read back from a scratch folder.

    Spark then knows its size before it plans a join, and a small list does not make it move the other table.
    """
    folder = scratch_location(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class TableVersion:
    """What a table consists of: a folder for each named part, the file format and the schema."""

    parts: dict[str, str]
    schema: str | None = None
    fmt: str = "parquet"

    def read(self, spark: SparkSession, only: set[str] | None = None) -> DataFrame:
        """The rows of all parts, or of some."""
        folders = [folder for part, folder in self.parts.items() if only is None or part in only]
        schema = self.schema and T.StructType.fromJson(json.loads(self.schema))
        if not folders:
            return spark.createDataFrame([], schema)
        reader = spark.read.format(self.fmt)
        return (reader.schema(schema) if schema else reader).load(folders)


def _file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def write_numbered(spark: SparkSession, root: str, content: dict) -> int:
    """Add the next numbered record to those of a folder, whole or not at all; returns its number."""
    number = max(version_numbers(spark, f"{root}/_versions"), default=0) + 1
    files, draft = _file_system(spark, f"{root}/_drafts/{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    _, target = _file_system(spark, f"{root}/_versions/{number}")
    files.mkdirs(target.getParent())
    if not files.rename(draft, target):
        raise RuntimeError(f"another run has just replaced {root}")
    return number


def read_numbered(spark: SparkSession, root: str, number: int | None = None) -> dict | None:
    """A numbered record of a folder, by default the newest; None if there is none yet."""
    if number is None:
        if not (numbers := version_numbers(spark, f"{root}/_versions")):
            return None
        number = numbers[-1]
    files, path = _file_system(spark, f"{root}/_versions/{number}")
    stream = files.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def stored_version(spark: SparkSession, layer: str, name: str, number: int | None = None) -> TableVersion | None:
    """The current version of a table, or an earlier one by its number; None for a table never stored."""
    found = read_numbered(spark, table_root(spark, layer, name), number)
    return TableVersion(**found) if found else None


def store_version(spark: SparkSession, layer: str, name: str, version: TableVersion) -> int:
    """Make a version the current one, also for the names under which the table is published; returns its number."""
    number = write_numbered(spark, table_root(spark, layer, name), asdict(version))
    for table in published_names(spark, layer, name):
        _point_name(spark, table, version)
    return number


def published_names(spark: SparkSession, layer: str, name: str) -> list[str]:
    files, folder = _file_system(spark, f"{table_root(spark, layer, name)}/_names")
    found = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return [table for table in found if not table.startswith(".")]


def publish_table(spark: SparkSession, layer: str, name: str, table: str) -> None:
    """Let the catalog's ``table`` (database and name) stand for a stored table, now and after every replacement."""
    files, marker = _file_system(spark, f"{table_root(spark, layer, name)}/_names/{table}")
    files.create(marker).close()
    _point_name(spark, table, stored_version(spark, layer, name))


def _point_name(spark: SparkSession, table: str, version: TableVersion) -> None:
    """Point a name at the folders of a version; no data is copied and none is removed."""
    database, name = table.split(".", 1)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    quoted = f"`{database}`.`{name}`"
    existing = {row["tableName"]: row for row in spark.sql(f"SHOW TABLES IN `{database}`").collect()}
    if name in existing:
        is_view = spark.catalog.getTable(quoted).tableType == "VIEW"
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {quoted}")
    if len(version.parts) == 1:
        spark.catalog.createTable(quoted, next(iter(version.parts.values())), version.fmt)
    else:  # a catalog table has one folder, so parts are put together by a view
        rows = " UNION ALL ".join(f"SELECT * FROM {version.fmt}.`{folder}`" for folder in version.parts.values())
        spark.sql(f"CREATE VIEW {quoted} AS {rows}")


def write_part(df: DataFrame, spark: SparkSession, layer: str, name: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write rows to a fresh folder of a table, which does not belong to it until a version names it."""
    folder = f"{table_root(spark, layer, name)}/rows-{uuid.uuid4().hex}"
    writer = df.write.format(fmt).options(**PARQUET_OPTIONS if fmt == "parquet" else {})
    (writer.partitionBy(*partition_by) if partition_by else writer).save(folder)
    return folder


def write_parts(df: DataFrame, spark: SparkSession, layer: str, name: str, by: Column) -> dict[str, str]:
    """As ``write_part``, with a folder for each value of ``by``; returns the folders by value."""
    # Adaptive execution merges small parts' partitions and splits large ones.
    folder = write_part(df.withColumn("_part", by).hint("rebalance", "_part"), spark, layer, name, ["_part"])
    files, path = _file_system(spark, folder)
    found = [status.getPath().getName() for status in files.listStatus(path) if status.isDirectory()]
    return {value.removeprefix("_part="): f"{folder}/{value}" for value in found}


def replace_table(
    df: DataFrame, spark: SparkSession, layer: str, name: str, partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Replace a table whole and return it as read back from storage.

    A rerun writes the same rows again, so a refresh that stopped part way is
    repaired by running it again from the start.
    """
    if partition_by:
        # Rebalance by the partition columns: adaptive execution merges small
        # partitions and splits skewed ones, so each folder gets few, well-sized files.
        df = df.hint("rebalance", *partition_by)
    schema = None if partition_by else df.schema.json()
    version = TableVersion({"all": write_part(df, spark, layer, name, partition_by, fmt)}, schema, fmt)
    store_version(spark, layer, name, version)
    return version.read(spark)


def read_stored(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """A stored table as its current version has it."""
    if (version := stored_version(spark, layer, name)) is None:
        raise FileNotFoundError(f"{layer} {name} has never been stored")
    return version.read(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def version_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions in a folder, complete or not, in ascending order."""
    files, hadoop_path = _file_system(spark, path)
    found = files.listStatus(hadoop_path) if files.exists(hadoop_path) else []
    return sorted(int(name) for status in found if (name := status.getPath().getName()).isdigit())
