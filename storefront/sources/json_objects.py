"""Parse click files containing multiline JSON objects, regardless of indentation.

One or more consecutive lines that form exactly one JSON object become one record. Any other line
becomes its own record, which the load will quarantine, and parsing resumes on the next line. Blank
lines between records are skipped. Each file is read by a single task.
"""

import json
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from storefront.sources.click_files import (
    FILE_COLUMNS,
    FILE_LINES_SCHEMA,
    ROW_NUMBER,
    to_whole_files,
    read_listed_files,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_WHITESPACE = " \t\r"
_TYPICAL_OBJECT_LINES = 16


def split_objects(files_df: DataFrame) -> DataFrame:
    """Split the output of ``deduplicate_files`` into one ``FILE_LINES_SCHEMA`` row per record."""
    return files_df.select(*FILE_COLUMNS, "body").mapInArrow(
        _split_files, FILE_LINES_SCHEMA
    )


def read_listed_objects(listed: DataFrame, folder: str) -> DataFrame:
    """Read files like ``read_listed_lines``, but with one row per record instead of per line."""
    return split_objects(
        to_whole_files(read_listed_files(listed, folder, whole=True), folder)
    )


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=str, parse_constant=_reject_non_nan_constant)
    for batch in filter(len, batches):
        rows = []
        for file_index, body in enumerate(batch["body"].cast(pa.binary()).to_pylist()):
            records = _iter_records(body.decode(errors="replace").split("\n"), decoder)
            rows += [(file_index, *record) for record in enumerate(records, 1)] or [
                (file_index, None, None)
            ]
        file_indices, row_numbers, texts = zip(*rows)
        columns = [pa.array(row_numbers, pa.int64()), pa.array(texts, pa.string())]
        columns = batch.select(FILE_COLUMNS).take(list(file_indices)).columns + columns
        yield pa.record_batch(columns, [*FILE_COLUMNS, ROW_NUMBER, "event_data"])


def _reject_non_nan_constant(constant: str) -> None:
    if constant != "NaN":
        raise ValueError(constant)


def _iter_records(lines: list[str], decoder: json.JSONDecoder) -> Iterator[str]:
    start = 0
    while start < len(lines):
        line_count = _count_object_lines(lines, start, decoder) or 1
        if lines[start].strip():
            yield "\n".join(lines[start : start + line_count])
        start += line_count


def _count_object_lines(lines: list[str], start: int, decoder: json.JSONDecoder) -> int:
    """Return how many lines from ``start`` form exactly one JSON object, or 0 if none do."""
    lookahead = _TYPICAL_OBJECT_LINES
    while lines[start].lstrip(_JSON_WHITESPACE).startswith("{"):
        text = (
            "\n".join(lines[start : start + lookahead]).lstrip(_JSON_WHITESPACE) + "\n"
        )
        try:
            _, end = decoder.raw_decode(text)
        except (ValueError, RecursionError) as error:
            # JSON tokens never span lines, so reading more can only fix an error at end of input.
            if getattr(error, "pos", 0) < len(text) or start + lookahead >= len(lines):
                break
            lookahead *= 2
        else:
            trailing_text = text[end : text.index("\n", end)]
            return (
                0
                if trailing_text.strip(_JSON_WHITESPACE)
                else text.count("\n", 0, end) + 1
            )
    return 0
