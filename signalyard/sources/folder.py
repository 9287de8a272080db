"""Input tables stored as plain Parquet, with one file or directory per table."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from signalyard import schemas
from signalyard.filesystem import Folder

INPUT_TABLES = {
    "spans": schemas.SPANS,
    "log_records": schemas.LOG_RECORDS,
    "metric_points": schemas.METRIC_POINTS,
    "trace_exports": schemas.JSON_EXPORTS,
    "log_exports": schemas.JSON_EXPORTS,
    "metric_exports": schemas.JSON_EXPORTS,
    "proto_exports": schemas.PROTOBUF_EXPORTS,
    "log_file_lines": schemas.LOG_FILE_LINES,
    "api_requests": schemas.API_REQUESTS,
}


class TableFolder(Mapping[str, DataFrame]):
    """Read tables by name from ``<location>/<name>.parquet`` using their declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(INPUT_TABLES[name]))
        return reader.parquet(f"{self.location}/{name}.parquet")

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_TABLES)

    def __len__(self) -> int:
        return len(INPUT_TABLES)

    def stream(self, name: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream a table as new files arrive. The table doesn't have to exist yet.

        Each micro-batch reads whole files, oldest first, up to ``max_batch_bytes``, and always
        includes at least one file.
        """
        if not Folder(self.spark, self.location).exists(""):
            raise FileNotFoundError(self.location)
        reader = self.spark.readStream.schema(schemas.to_ddl(INPUT_TABLES[name]))
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # Use a glob so the path can match either a single file or a directory.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")
