"""Schema definitions for all inputs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
FLOAT = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# CSV export schemas, in file column order. Timestamps land as strings and are parsed in staging.
DATASETS = {
    "distribution_centers": _build_schema(
        id=INTEGER, name=TEXT, latitude=FLOAT, longitude=FLOAT
    ),
    "events": _build_schema(
        id=INTEGER,
        user_id=FLOAT,
        sequence_number=INTEGER,
        session_id=TEXT,
        created_at=TEXT,
        ip_address=TEXT,
        city=TEXT,
        state=TEXT,
        postal_code=TEXT,
        browser=TEXT,
        traffic_source=TEXT,
        uri=TEXT,
        event_type=TEXT,
    ),
    "inventory_items": _build_schema(
        id=INTEGER,
        product_id=INTEGER,
        created_at=TEXT,
        sold_at=TEXT,
        cost=FLOAT,
        product_category=TEXT,
        product_name=TEXT,
        product_brand=TEXT,
        product_retail_price=FLOAT,
        product_department=TEXT,
        product_sku=TEXT,
        product_distribution_center_id=INTEGER,
    ),
    "order_items": _build_schema(
        id=INTEGER,
        order_id=INTEGER,
        user_id=INTEGER,
        product_id=INTEGER,
        inventory_item_id=INTEGER,
        status=TEXT,
        created_at=TEXT,
        shipped_at=TEXT,
        delivered_at=TEXT,
        returned_at=TEXT,
        sale_price=FLOAT,
    ),
    "orders": _build_schema(
        order_id=INTEGER,
        user_id=INTEGER,
        status=TEXT,
        gender=TEXT,
        created_at=TEXT,
        returned_at=TEXT,
        shipped_at=TEXT,
        delivered_at=TEXT,
        num_of_item=INTEGER,
    ),
    "products": _build_schema(
        id=INTEGER,
        cost=FLOAT,
        category=TEXT,
        name=TEXT,
        brand=TEXT,
        retail_price=FLOAT,
        department=TEXT,
        sku=TEXT,
        distribution_center_id=INTEGER,
    ),
    "users": _build_schema(
        id=INTEGER,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        age=INTEGER,
        gender=TEXT,
        state=TEXT,
        street_address=TEXT,
        postal_code=TEXT,
        city=TEXT,
        country=TEXT,
        latitude=FLOAT,
        longitude=FLOAT,
        traffic_source=TEXT,
        created_at=TEXT,
    ),
}

RAW_CLICKSTREAM = "raw_clickstream"

# Composite key that identifies a clickstream line, and therefore its event.
LINE_KEY = ("metadata_filename", "metadata_file_row_number")


def landing_table(dataset: str) -> str:
    """Return the landing table name for a CSV dataset."""
    return f"raw_{dataset}"


RAW_TABLES = {
    **{landing_table(dataset): schema for dataset, schema in DATASETS.items()},
    RAW_CLICKSTREAM: _build_schema(
        event_data=TEXT,
        metadata_filename=TEXT,
        metadata_file_row_number=INTEGER,
        ingested_at=TIME,
    ),
    "click_files": _build_schema(file_name=TEXT, arrived_at=TIME, body=TEXT),
    "csv_records": _build_schema(file_path=TEXT, record_no=INTEGER, record_text=TEXT),
    "csv_files": _build_schema(file_path=TEXT, body=TEXT),
}

# Audit record written for each file that the click load processes.
LOAD_HISTORY_SCHEMA = _build_schema(
    file_name=TEXT,
    arrived_at=TIME,
    file_bytes=INTEGER,
    rows_parsed=INTEGER,
    rows_loaded=INTEGER,
    error_count=INTEGER,
    first_error_row=INTEGER,
    load_status=TEXT,
    loaded_at=TIME,
)
