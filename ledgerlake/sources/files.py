"""Scans of landed extracts: CSV, multi-line JSON and Parquet.

Every reader can attach the row's stored position (file path and row
index inside the file) as one hidden struct column. Recipes that promise
"the first raw row of a key in stored order" order by it, which is exact
and deterministic however the scan is split into tasks, and costs nothing
when the recipe does not use it: Catalyst prunes the metadata read.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

POSITION = "_stored_position"


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header row; types are inferred unless a schema is given.

    Inference costs an extra pass over the files, so production loads
    should pass the schema they expect.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def json_multiline_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON documents that span lines, such as one array of records.

    A multi-line document cannot be split, so parallelism comes from the
    number of files.
    """
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parquet_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def extract_scan(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None) -> DataFrame:
    """Read one landed extract (a path, or several of one format), choosing the reader from the suffix."""
    suffix = posixpath.splitext((path if isinstance(path, str) else path[0]).rstrip("/"))[1].lower()
    if suffix == ".csv":
        return csv_scan(spark, path, schema)
    if suffix == ".json":
        return json_multiline_scan(spark, path, schema)
    return parquet_scan(spark, path)


def with_stored_position(df: DataFrame) -> DataFrame:
    """Attach the stored position of each row of a file scan.

    The position is ``struct(file_path, row_index)``; ordering by it gives
    the files' own row order, file by file. Only Parquet scans expose a
    row index, other file sources fall back to the scan's monotonically
    increasing id, which follows file order within one scan.
    """
    try:
        pos = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
        return df.withColumn(POSITION, pos)
    except Exception:
        return df.withColumn(
            POSITION,
            F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")),
        )


def stored_order(df: DataFrame) -> Column:
    """The ordering column for "first in stored order" on ``df``.

    Uses the attached position when present; otherwise the id Spark gives
    rows as they leave the source, which follows input order for a scan or
    a local collection, but not after a shuffle.
    """
    if POSITION in df.columns:
        return F.col(POSITION)
    return F.monotonically_increasing_id()


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(POSITION) if POSITION in df.columns else df


class LandingTables:
    """The raw tables of one landing folder.

    An extract is every file or folder of part files called ``<name>`` or
    ``<name>_<anything>`` with the suffix .parquet, .csv or .json; all parts
    have one format. Loads and streams find them the same way.

    Each access builds a fresh lazy scan with the stored position attached;
    nothing is read until an action runs.
    """

    NAMES = (
        "accounts_raw",
        "branches_raw",
        "customers_raw",
        "transactions_raw",
        "loans_raw",
        "credits_raw",
        "file_listings",
        "landed_archives",
    )

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir.rstrip("/")

    def _landed(self, name: str, suffix: str) -> list[str]:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.landing_dir}/{name}{{,_*}}{suffix}")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(status.getPath().toString() for status in files.globStatus(pattern) or ())

    def suffix(self, name: str) -> str:
        """The format in which the extract landed; Parquet if nothing is there yet."""
        return next((s for s in (".parquet", ".csv", ".json") if self._landed(name, s)), ".parquet")

    def pattern(self, name: str) -> str:
        """A path pattern for the extract's files, present and to come."""
        return f"{self.landing_dir}/{name}{{,_*}}{self.suffix(name)}"

    def paths(self, name: str) -> list[str]:
        """The extract's files and folders in order of name."""
        return self._landed(name, self.suffix(name)) or [f"{self.landing_dir}/{name}.parquet"]

    def read(self, name: str, position: bool = True) -> DataFrame:
        df = extract_scan(self.spark, self.paths(name))
        return with_stored_position(df) if position else df

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts_raw")

    @property
    def branches(self) -> DataFrame:
        return self.read("branches_raw")

    @property
    def customers(self) -> DataFrame:
        return self.read("customers_raw")

    @property
    def transactions(self) -> DataFrame:
        return self.read("transactions_raw")

    @property
    def loans(self) -> DataFrame:
        return self.read("loans_raw")

    @property
    def credits(self) -> DataFrame:
        return self.read("credits_raw")

    @property
    def file_listings(self) -> DataFrame:
        return self.read("file_listings", position=False)

    @property
    def landed_archives(self) -> DataFrame:
        return self.read("landed_archives", position=False)
