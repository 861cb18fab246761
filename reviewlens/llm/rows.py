"""Row-by-row streaming over Arrow batches with bounded output batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 8 << 20


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of ``batches``; only one row at a time becomes Python objects."""
    for batch in batches:
        columns = batch.columns
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in columns)


def write_rows(rows: Iterable[tuple], fields: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    """Collect rows into batches of about ``BATCH_BYTES``, so that long values never pile up."""
    schema = pa.schema(fields)
    pending: list[tuple] = []
    size = 0
    for row in rows:
        pending.append(row)
        size += 16 * len(row) + sum(len(value) for value in row if isinstance(value, (str, bytes, list)))
        if size >= BATCH_BYTES:
            yield _batch(pending, schema)
            pending, size = [], 0
    if pending:
        yield _batch(pending, schema)


def keep_texts(docs: DataFrame, keep: Callable[[str | None], bool]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes ``keep``, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([keep(text.as_py()) for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )
