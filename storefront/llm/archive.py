"""A content-addressed archive of WARC records.

An archive is a directory containing two Parquet tables::

    payloads/   deduplicated payloads, keyed by SHA-256 ``address``
    headers/    each record's exact header bytes and payload address

Joining the two reconstructs the records byte for byte. Addresses are verified on both write and
read: writes check for hash collisions by comparing bytes, and reads rehash every payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    endswith,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from storefront.llm.steps import store
from storefront.llm.warc import BLANK_LINE, split_record
from storefront.operators.skew import skew_aware_join
from storefront.sources.files import path_exists
from storefront.sources.scratch import scratch_scope


def _content_address(payload: Column) -> Column:
    """Return the payload's SHA-256 digest, or null if the payload is empty.

    Empty payloads, which all revisit records have, do not need to be stored.
    """
    return when(length(payload) > 0, unhex(sha2(payload, 256)))


class Archive:
    """A WARC archive stored in a directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._payloads_path = f"{location}/payloads"
        self._headers_path = f"{location}/headers"

    def write(self, records: DataFrame) -> "Archive":
        """Archive the binary column ``record``, storing all other columns with its header.

        Duplicate and null records are preserved, and empty input produces an empty archive.
        Raises if a record lacks the WARC terminator or the directory already contains an
        archive. Headers are written last, so a readable archive is always complete.
        """
        if path_exists(self._spark, self._payloads_path):
            raise FileExistsError(self._payloads_path)
        record = col("record")
        header, payload = split_record(record)
        is_unterminated = ~endswith(record, lit(BLANK_LINE.encode()))
        header = when(
            is_unterminated, raise_error("A WARC record is not closed")
        ).otherwise(header)
        # Nest the input columns in a struct to avoid name collisions with the archive's columns.
        row = struct("*").withField("record", header).alias("row")
        parts = records.select(row, payload.alias("payload"))
        with scratch_scope(self._spark):
            parts = store(parts.withColumn("address", _content_address(col("payload"))))
            distinct = (
                parts.filter("address IS NOT NULL")
                .select("address", "payload")
                .distinct()
            )
            payloads = store(distinct, self._payloads_path)
            if payloads.groupBy("address").count().filter("count > 1").count():
                raise ValueError("Different payloads have the same SHA-256 digest")
            store(parts.drop("payload"), self._headers_path)
        return self

    def payloads(self) -> DataFrame:
        """Return each stored ``payload`` with its ``address``."""
        return self._spark.read.parquet(self._payloads_path)

    def records(self) -> DataFrame:
        """Reconstruct the archived rows. A missing or corrupt payload raises an error."""
        headers = self._spark.read.parquet(self._headers_path)
        address = col("address")
        payload = col("payload")
        header_only = headers.filter(address.isNull()).withColumn("payload", lit(b""))
        with_address = headers.filter(address.isNotNull())
        joined = skew_aware_join(
            with_address, self.payloads(), ["address"], "left"
        ).unionByName(header_only)
        error_message = concat(lit("A payload is missing or damaged: "), F.hex(address))
        is_intact = _content_address(payload).eqNullSafe(address)
        verified_payload = when(is_intact, payload).otherwise(
            raise_error(error_message)
        )
        record = concat("row.record", verified_payload, lit(BLANK_LINE.encode()))
        return joined.select(
            col("row").withField("record", record).alias("row")
        ).select("row.*")
