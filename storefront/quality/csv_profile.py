"""Profile CSV files before loading: infer column types and detect header drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    split,
    when,
    zeroifnull,
)

from storefront.functions.csv_fields import parse_header, split_record, unquote
from storefront.functions.text import SPACE_PATTERN, strip_whitespace
from storefront.operators.skew import is_broadcastable
from storefront.sources.csv_files import is_header, read_csv_records, with_dataset
from storefront.sources.schemas import DATASETS
from storefront.sources.scratch import materialize

DEFAULT_RECORD_LIMIT = 5_000

# Records up to this record number form the initial sample, which is profiled first.
_INITIAL_SAMPLE_RECORDS = 100

# Composite key identifying a column within a file.
_COLUMN_KEY = ["file_path", "index"]

# Tokens treated as null (case-insensitive).
NULL_TOKENS = ("", "null", "none", "na", "n/a", "nan")

# Each type's bitmask includes those of the types that widen to it, so a column's type is the
# bitwise OR of its values' types. Any other combination means mixed types and resolves to string.
TYPE_BITS = {
    "null": 0b000000,
    "boolean": 0b000001,
    "integer": 0b000010,
    "float": 0b000110,
    "date": 0b001000,
    "datetime": 0b011000,
    "string": 0b100000,
}

_PADDING = f"{SPACE_PATTERN}*+"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?"
_YEAR = r"(?!0000)\d{4}"
_PART = r"\d{1,2}+"

# Regex patterns for the values of each type.
_NULL = f"(?i:{'|'.join(NULL_TOKENS)})"
_BOOLEAN = "(?i:true|false)"
_INTEGER = rf"[+-]?{_DIGITS}"
_FLOAT = rf"[+-]?(?i:{_DECIMAL}|inf|infinity)"
_DASHED_DATE = f"{_YEAR}-{_PART}-{_PART}"
_SLASHED_DATE = f"({_PART})/({_PART})/({_YEAR})"
_DATETIME = rf"{_DASHED_DATE}[ T]{_PART}:{_PART}:{_PART}(?:\.\d{{1,6}}+)?"


def _infer_value_type_bits(text: Column) -> Column:
    """Return the bitmask of a value's narrowest type, ignoring surrounding whitespace."""

    def matches(*patterns: str) -> Column:
        return text.rlike(rf"^{_PADDING}(?:{'|'.join(patterns)}){_PADDING}\z")

    def is_valid_ts(value: Column) -> Column:
        return strip_whitespace(value).try_cast("timestamp_ntz").isNotNull()

    day_first = regexp_replace(text, _SLASHED_DATE, "$3-$2-$1")
    month_first = regexp_replace(text, _SLASHED_DATE, "$3-$1-$2")
    is_slashed_date = matches(_SLASHED_DATE) & (
        is_valid_ts(day_first) | is_valid_ts(month_first)
    )
    return (
        when(matches(_INTEGER), TYPE_BITS["integer"])
        .when(matches(_FLOAT), TYPE_BITS["float"])
        .when(matches(_NULL), TYPE_BITS["null"])
        .when(matches(_BOOLEAN), TYPE_BITS["boolean"])
        .when(matches(_DATETIME) & is_valid_ts(text), TYPE_BITS["datetime"])
        .when(
            matches(_DASHED_DATE) & is_valid_ts(text) | is_slashed_date,
            TYPE_BITS["date"],
        )
        .otherwise(TYPE_BITS["string"])
    )


def _infer_column_type_bits(records: DataFrame) -> DataFrame:
    """Return the combined type bitmask (``bits``) for each column of each file.

    A column with a string in the initial sample always resolves to string, so its remaining values
    are skipped, provided the sample results are small enough to broadcast.
    """
    in_sample = col("record_no") <= _INITIAL_SAMPLE_RECORDS
    combined_bits = bit_or("bits").alias("bits")
    sample_types = materialize(
        _classify_fields(_explode_fields(records.filter(in_sample)))
        .groupBy(_COLUMN_KEY)
        .agg(combined_bits)
    )
    remaining = _explode_fields(records.filter(~in_sample))
    if is_broadcastable(sample_types):
        string_columns = sample_types.filter(col("bits") >= TYPE_BITS["string"])
        remaining = remaining.join(broadcast(string_columns), _COLUMN_KEY, "left_anti")
    return (
        _classify_fields(remaining)
        .union(sample_types)
        .groupBy(_COLUMN_KEY)
        .agg(combined_bits)
    )


def _explode_fields(records: DataFrame) -> DataFrame:
    fields = posexplode(split_record("record_text")).alias("index", "field")
    return records.select("file_path", fields)


def _classify_fields(fields: DataFrame) -> DataFrame:
    unquoted = fields.withColumn("text", unquote(col("field")))
    return unquoted.select(
        *_COLUMN_KEY, _infer_value_type_bits(col("text")).alias("bits")
    )


def profile_records(
    records: DataFrame, record_limit: int = DEFAULT_RECORD_LIMIT
) -> DataFrame:
    """Infer the type of each column in each CSV file's header.

    ``record_limit`` is the number of records to profile per file, or 0 for no limit.
    Missing fields count as null, and fields beyond the header are ignored.
    """
    records = records.filter(col("file_path").endswith(".csv"))
    columns = records.filter(is_header()).select(
        "file_path",
        posexplode(parse_header("record_text")).alias("index", "column_name"),
    )
    data_records = records.filter(~is_header())
    if record_limit:
        data_records = data_records.filter(col("record_no") <= record_limit + 1)
    type_names = map_from_arrays(lit(list(TYPE_BITS.values())), lit(list(TYPE_BITS)))
    return columns.join(
        _infer_column_type_bits(data_records), _COLUMN_KEY, "left"
    ).select(
        "file_path",
        (col("index") + 1).alias("column_position"),
        "column_name",
        coalesce(type_names[zeroifnull("bits")], lit("string")).alias("inferred_type"),
    )


def profile_folder(
    spark: SparkSession,
    folder: str,
    recursive: bool = False,
    record_limit: int = DEFAULT_RECORD_LIMIT,
) -> DataFrame:
    """Profile a folder's CSV files, regardless of schema, sorted by file and column position.

    ``records_skipped`` is the number of records in each file beyond ``record_limit``.
    """
    records = read_csv_records(spark, folder, recursive)
    exceeds_limit = (col("record_no") > record_limit + 1) & lit(record_limit > 0)
    text = when(~exceeds_limit, col("record_text")).alias("record_text")
    records = materialize(records.select("file_path", "record_no", text))
    skipped = records.groupBy("file_path").agg(
        count_if(exceeds_limit).alias("records_skipped")
    )
    profile = profile_records(records, record_limit).join(skipped, "file_path")
    return profile.orderBy("file_path", "column_position")


def detect_header_drift(records: DataFrame) -> DataFrame:
    """Return header fields that differ from the schema, matching by position as the load does."""
    expected_names = coalesce(
        *(
            when(col("dataset") == dataset, split(lit(",".join(schema.names)), ","))
            for dataset, schema in DATASETS.items()
        )
    )
    name_pairs = arrays_zip(
        expected_names.alias("expected_name"),
        parse_header("record_text").alias("found_name"),
    )
    expected = col("names.expected_name")
    found = col("names.found_name")
    drift = (
        when(expected.isNull(), "extra")
        .when(found.isNull(), "missing")
        .when(lower(strip_whitespace(found)) != expected, "renamed")
    )
    return (
        with_dataset(records.filter(is_header()))
        .select("file_path", "dataset", posexplode(name_pairs).alias("index", "names"))
        .select(
            "file_path",
            (col("index") + 1).alias("column_position"),
            "dataset",
            expected,
            found,
            drift.alias("drift"),
        )
        .filter(col("drift").isNotNull())
    )
