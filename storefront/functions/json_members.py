"""Set a top-level JSON field to null while preserving the rest of the text verbatim."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from storefront.functions import ColumnOrName

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a JSON string literal or structural character.
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{},:]')


def with_null_member(json_object: ColumnOrName, key: str) -> Column:
    """Set the top-level ``key`` to null, if present. The input must be a valid JSON object."""

    def nullify_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [text and _blank(text, key) for text in batch.to_pylist()], pa.string()
        )

    return arrow_udf(nullify_batch, "string")(make_valid_utf8(json_object))


def _blank(text: str, key: str) -> str:
    chunks = []
    chunk_start = 0
    depth = 0
    prev_token = ""
    for token in _TOKEN.finditer(text):
        if depth == 1 and token[0] == ":" and json.loads(prev_token) == key:
            chunks.append(f"{text[chunk_start : token.end()]} null")
            chunk_start = None
        elif depth == 1 and token[0] in ",}" and chunk_start is None:
            chunk_start = token.start()
        depth += (token[0] in "{[") - (token[0] in "}]")
        prev_token = token[0]
    return "".join([*chunks, text[chunk_start:]])
