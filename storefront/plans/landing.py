"""Load CSV exports into typed landing tables and quarantine invalid records.

Fields are mapped to schema columns by position, regardless of the header. Records with malformed
quoting, the wrong field count or an unparseable number are rejected without failing the load.
"""

import json
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    get,
    lit,
    substring_index,
    transform,
    when,
)

from storefront.functions import csv_fields
from storefront.operators.projection import select_with_pushdown_barrier
from storefront.plans.parallel import run_concurrently
from storefront.sources.csv_files import is_header, read_export_records, with_dataset
from storefront.sources.schemas import DATASETS, INTEGER, TEXT, landing_table
from storefront.sources.scratch import materialize
from storefront.sources.warehouse import Warehouse

CSV_QUARANTINE = "csv_quarantine"


def _declared_layout() -> Column:
    """Return a record's expected field count (``width``) and ordered numeric columns (``numbers``)."""
    layouts = {
        dataset: {
            "width": len(schema),
            "numbers": [
                {
                    "position": position,
                    "name": column.name,
                    "whole": column.dataType == INTEGER,
                }
                for position, column in enumerate(schema)
                if column.dataType != TEXT
            ],
        }
        for dataset, schema in DATASETS.items()
    }
    # Spark constant-folds this map, so all datasets are validated in a single pass.
    number_schema = "struct<position int, name string, whole boolean>"
    layouts_schema = f"map<string, struct<width int, numbers array<{number_schema}>>>"
    return from_json(lit(json.dumps(layouts)), layouts_schema)[col("dataset")]


def _needs_field_validation() -> Column:
    """Flag the few records that fail the fast schema check and need per-field validation."""
    schema_matches = (
        when(
            col("dataset") == dataset,
            csv_fields.matches_schema_fast("record_text", schema),
        )
        for dataset, schema in DATASETS.items()
    )
    return ~coalesce(*schema_matches)


def _is_invalid_number(column: Column) -> Column:
    """Check whether the field for an entry in ``numbers`` is neither null nor a valid number."""
    field = get("doubtful_fields", column["position"])
    is_parseable = when(column["whole"], csv_fields.is_integer_field(field)).otherwise(
        csv_fields.is_decimal_field(field)
    )
    return ~is_parseable & ~csv_fields.is_null_field(field)


def validate_records(
    records: DataFrame, datasets: Iterable[str] = DATASETS, require_id: bool = False
) -> DataFrame:
    """Return the given datasets' records, each with its ``dataset`` and validation result.

    Invalid records have a ``reason``: 'field_count', 'bad_number' (with the ``column_name`` of the
    first unparseable number) or, if ``require_id`` is set, 'missing_id'. If the input has a
    ``broken_quote`` column, the reason can also be 'broken_quote'.
    """
    has_bad_quote = (
        col("broken_quote") if "broken_quote" in records.columns else lit(False)
    )
    layout = _declared_layout()
    field_count_matches = array_size("doubtful_fields") == layout["width"]
    first_invalid_column = get(F.filter(layout["numbers"], _is_invalid_number), 0)[
        "name"
    ]
    reason = (
        when(is_header(), None)
        .when(has_bad_quote, "broken_quote")
        .when(~field_count_matches, "field_count")
        .when(col("column_name").isNotNull(), "bad_number")
    )
    if require_id:
        id_field = substring_index("record_text", ",", 1)
        reason = reason.when(csv_fields.is_null_field(id_field), "missing_id")
    fields_to_validate = when(
        _needs_field_validation(), csv_fields.split_record("record_text")
    )
    return (
        select_with_pushdown_barrier(
            with_dataset(records, datasets),
            "*",
            fields_to_validate.alias("doubtful_fields"),
        )
        .withColumn("column_name", when(field_count_matches, first_invalid_column))
        .withColumn("reason", reason)
        .drop("doubtful_fields")
    )


def is_accepted() -> Column:
    """Check whether a record is a data row that passed validation."""
    return ~is_header() & col("reason").isNull()


def cast_accepted_records(
    checked: DataFrame, dataset: str, *extra_columns: str
) -> DataFrame:
    """Parse a dataset's accepted records and cast them to its schema."""
    values = transform(csv_fields.split_record("record_text"), csv_fields.field_value)
    cast_exprs = (
        f"CAST(texts[{position}] AS {column.dataType.simpleString()}) AS {column.name}"
        for position, column in enumerate(DATASETS[dataset])
    )
    accepted = checked.filter((col("dataset") == dataset) & is_accepted())
    return accepted.withColumn("texts", values).selectExpr(*cast_exprs, *extra_columns)


def get_rejected_records(checked: DataFrame) -> DataFrame:
    """Return rejected records with the source location, reason and raw text needed to fix them."""
    return checked.filter(col("reason").isNotNull()).select(
        "file_path", "record_no", "dataset", "reason", "column_name", "record_text"
    )


def build_file_report(checked: DataFrame) -> DataFrame:
    """Count each file's parsed, loaded and rejected records, and the nulls in those loaded."""
    null_count = csv_fields.count_null_fields("record_text")
    return checked.groupBy("file_path", "dataset").agg(
        count_if(~is_header()).alias("rows_parsed"),
        count_if(is_accepted()).alias("rows_loaded"),
        count("reason").alias("rows_rejected"),
        F.sum(when(is_accepted(), null_count).otherwise(0)).alias("null_fields"),
    )


def quarantine(
    checked: DataFrame, warehouse: Warehouse, datasets: Iterable[str] = DATASETS
) -> DataFrame:
    """Replace the given datasets' quarantined records and return the full quarantine table."""
    table = warehouse.table(CSV_QUARANTINE)
    rejected = get_rejected_records(checked)
    other_dataset_rows = table.read_or_empty(rejected).filter(
        ~col("dataset").isin(*datasets)
    )
    table.overwrite(rejected.unionByName(other_dataset_rows))
    return table.read()


def quarantine_rejected_records(checked: DataFrame, warehouse: Warehouse) -> None:
    """Replace quarantined records only for the files in ``checked``."""
    file_paths = checked.select("file_path").distinct()
    table = warehouse.table(CSV_QUARANTINE)
    table.upsert(get_rejected_records(checked), ["file_path"], deleted_keys=file_paths)


def load_records(
    records: DataFrame, warehouse: Warehouse, datasets: Iterable[str] = DATASETS
) -> DataFrame:
    """Overwrite the datasets' landing tables and quarantined records; return the file report."""
    datasets = list(datasets)
    validated = materialize(validate_records(records, datasets), partition_by="dataset")

    def write_landing_table(dataset: str) -> None:
        warehouse.table(landing_table(dataset)).overwrite(
            cast_accepted_records(validated, dataset)
        )

    writes = [partial(write_landing_table, dataset) for dataset in datasets]
    run_concurrently(
        warehouse.spark, [*writes, partial(quarantine, validated, warehouse, datasets)]
    )
    return build_file_report(validated)


def load_csv_folder(
    folder: str, warehouse: Warehouse, datasets: Iterable[str] = DATASETS
) -> DataFrame:
    """Run ``load_records`` on the files under ``<folder>/raw/``."""
    datasets = list(datasets)
    return load_records(
        read_export_records(warehouse.spark, folder, datasets), warehouse, datasets
    )
