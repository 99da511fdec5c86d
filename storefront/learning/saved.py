"""Persist fitted models in a warehouse for scoring in later runs."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql.functions import lit

from storefront.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, train_fn: Callable[[str], None]) -> str:
    """Save a model to a new path via ``train_fn``, register it as ``name`` and return the path."""
    model_dir = f"{name}/model-{uuid4().hex}"
    train_fn(f"{warehouse.location}/{model_dir}")
    one_row = warehouse.spark.range(1, numPartitions=1)
    warehouse.store(name, one_row.select(lit(model_dir).alias("folder")))
    return f"{warehouse.location}/{model_dir}"


def get_latest_model_path(warehouse: Warehouse, name: str) -> str:
    """Return the path of the latest model saved under ``name``."""
    return f"{warehouse.location}/{warehouse.read(name).first().folder}"
