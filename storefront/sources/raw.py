"""Read raw tables from a data directory.

Each table is stored as ``<name>.parquet``, either a single file or a directory of files. A
warehouse populated by the load jobs can also be used as a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from storefront.sources.files import path_exists
from storefront.sources.schemas import RAW_TABLES
from storefront.sources.warehouse import Warehouse

# Micro-batch size limit per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 2 * 2**30


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    path = raw_path(data_dir, name)
    if (
        not path_exists(spark, path)
        and (table := Warehouse(spark, data_dir).table(name)).exists
    ):
        return table.read()
    return spark.read.schema(RAW_TABLES[name]).parquet(path)


def stream_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw Parquet table as a file stream, including existing files."""
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(RAW_TABLES[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file source requires a directory or a glob; a glob also matches single-file tables.
    return reader.parquet(raw_path(data_dir, f"{{{name}}}"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with clones of the given raw Parquet tables."""
    warehouse = Warehouse.scratch(spark)
    for name in table_names:
        warehouse.table(name).clone_from(raw_path(data_dir, name), RAW_TABLES[name])
    return warehouse
