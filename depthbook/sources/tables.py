"""Readers of the landed and stored tables, always with their fixed schemas.

A path that holds no files yet reads as an empty table with the right columns,
so a job can start on an empty store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depthbook import schemas
from depthbook.session import use_utc


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; a missing path gives no rows."""
    use_utc(spark)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def table_path(tables_dir: str, name: str) -> str:
    """Location of the named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# File formats the landed snapshots may come in.
BOOK_FORMATS = ("parquet", "json")
# Column that holds the text of JSON lines that are no books.
DAMAGED = "damaged"
BOOKS_OR_DAMAGED = T.StructType(schemas.BOOK_SNAPSHOTS.fields + [T.StructField(DAMAGED, T.StringType())])


def read_books(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed book snapshots for any number of symbols, from Parquet or JSON
    lines, as a table or a stream, always with the fixed books schema.

    JSON times are read as ISO instants. JSON books also have :data:`DAMAGED`,
    the text of a line that cannot be read as a book, else null; such a row has
    the time its file landed where it has no ``received_at``. A missing path
    gives no rows, and a stream goes on when it appears.
    """
    if format not in BOOK_FORMATS:
        raise ValueError(f"format must be one of {BOOK_FORMATS}, got {format!r}")
    use_utc(spark)
    if streaming:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if format == "parquet":
            return reader.schema(schemas.BOOK_SNAPSHOTS).parquet(file_glob(path))
        return _with_landing_time(reader.schema(BOOKS_OR_DAMAGED).option("columnNameOfCorruptRecord", DAMAGED).json(file_glob(path)))
    if format == "parquet":
        return read_book_snapshots(spark, path)
    try:
        return _with_landing_time(spark.read.schema(BOOKS_OR_DAMAGED).option("columnNameOfCorruptRecord", DAMAGED).json(path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], BOOKS_OR_DAMAGED)
        raise


def _with_landing_time(books: DataFrame) -> DataFrame:
    landed = F.when(F.col(DAMAGED).isNotNull(), F.coalesce("received_at", "_metadata.file_modification_time")).otherwise(F.col("received_at"))
    return books.withColumn("received_at", landed)


def read_book_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Landed book snapshots: every row as landed, replays included."""
    return read_parquet(spark, path, schemas.BOOK_SNAPSHOTS)


def read_book_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON feed messages as the second feed handler lands them."""
    return read_parquet(spark, path, schemas.BOOK_MESSAGES)


def read_tick_log(spark: SparkSession, path: str) -> DataFrame:
    """Stored ticks of the legacy writer, levels as JSON text."""
    return read_parquet(spark, path, schemas.TICK_LOG)


def read_minute_rollups(spark: SparkSession, path: str) -> DataFrame:
    """Stored minute rollups, with their row id."""
    return read_parquet(spark, path, schemas.MINUTE_ROLLUPS)


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Live-feed subscriptions."""
    return read_parquet(spark, path, schemas.SUBSCRIPTIONS)


def file_glob(path: str) -> str:
    """A glob that matches exactly the entry at ``path``; a glob stays as it is.

    The file stream source lists a directory or a glob; wrapping the last name
    in braces lets it pick up a single landed file as well, and start before the
    entry exists.
    """
    if any(sign in path for sign in "*?[{"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None, partitioned: bool = False
) -> DataFrame:
    """Files under ``path`` (a folder or a glob) read as a stream with ``schema``.

    With ``partitioned``, the folder is a table whose partition columns are in ``schema``.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if partitioned:
        reader = reader.option("basePath", path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_glob(path))


def read_books_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed snapshot files read as a stream with the fixed books schema."""
    return read_stream(spark, path, schemas.BOOK_SNAPSHOTS, max_files_per_trigger)


def read_tick_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored legacy ticks read as a stream of files."""
    return read_stream(spark, path, schemas.TICK_LOG, max_files_per_trigger)
