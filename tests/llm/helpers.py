"""Synthetic corpora and brute-force reference implementations shared by the operator tests."""

import random
from itertools import product

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from storefront.specs import load_sql_spec
from tests.helpers import assert_same_rows, make_df, collect_rows

SYLLABLES = ["ka", "lo", "mi", "tén", "ru", "sa", "ve", "dor"]
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    rank row_hash row key count anchor start length extents fingerprint component first copy cell
    draw tokens weight probability score held_out token symbols node copies links address payload
    original item_id coverage best part ids _salt
""".split()

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c "]


def generate_text(num_words, seed):
    """Generate a deterministic text of ``num_words`` synthetic words."""
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def with_clashing_columns(df):
    """Add columns that collide with internal names; operators must ignore and preserve them."""
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    """Create a multi-partition DataFrame with clashing columns from (doc_id, text) pairs."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def read_stored_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def find_connected_components(nodes, edges):
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql_spec(df, spec_name, data_dir):
    """Assert that the columns and rows of ``df`` match the named SQL spec run on ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        cursor = connection.execute(load_sql_spec(spec_name))
        assert df.columns == [column[0] for column in cursor.description]
        assert_same_rows(collect_rows(df), cursor.fetchall())
