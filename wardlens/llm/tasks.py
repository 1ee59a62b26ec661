"""Running small Python functions on the executors, over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# A function sees at most this much at once, or a single row, so its arrays stay small and in the cache.
ROWS_AT_ONCE, BYTES_AT_ONCE = 1024, 2**19


def _split_batch(batch: pa.StructArray) -> Iterator[list[pa.Array]]:
    if len(batch) > ROWS_AT_ONCE or len(batch) > 1 and batch.nbytes > BYTES_AT_ONCE:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch.flatten()


def vectorize_row_function(function: Callable[..., Any]) -> Callable[..., list]:
    """A function of one row's Python values as a function of Arrow arrays."""
    return lambda *columns: list(
        map(function, *(column.to_pylist() for column in columns))
    )


def batch_column_with_setup(
    prepare: Callable[[], Callable[..., Sequence]],
    returns: str,
    *arguments: Column | str,
) -> Column:
    """Like ``batch_column``, for a function that each task first has to build by calling ``prepare``."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or prepare()
            for columns in _split_batch(batch):
                yield pa.array(function(*columns), arrow_kind)

    return F.arrow_udf(compute, kind)(F.struct(*arguments))


def batch_column(
    function: Callable[..., Sequence], returns: str, *arguments: Column | str
) -> Column:
    """A column of type ``returns``. ``function`` takes an Arrow array per argument and gives a value per row."""
    return batch_column_with_setup(lambda: function, returns, *arguments)


def rowwise_column(
    function: Callable[..., Any], returns: str, *arguments: Column | str
) -> Column:
    """A column of type ``returns`` that holds ``function`` of each row's arguments."""
    return batch_column(vectorize_row_function(function), returns, *arguments)


def flat_map_rows(
    rows: DataFrame, function: Callable[..., Sequence], returns: str
) -> DataFrame:
    """Replace rows by any number of others. ``function`` takes and gives one array per column."""
    schema = to_arrow_schema(DataType.fromDDL(returns))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _split_batch(batch.to_struct_array()):
                yield pa.record_batch(list(function(*columns)), schema=schema)

    return rows.mapInArrow(expand, returns)
