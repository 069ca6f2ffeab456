"""Apply vectorized functions to DataFrame text columns in cache-sized Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 256 * 1024
_ROW_BYTES = 64
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Result column holding the index of the input row that produced each output row.
SOURCE_ROW = "source_row"


def map_texts(
    df: DataFrame,
    func: Callable[..., Mapping[str, Sequence]],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    inputs: Sequence[str] = ("text",),
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``schema`` columns computed by ``func``.

    ``func`` receives one list per ``inputs`` column, with null strings replaced by empty strings.
    It returns either one value per input row in each column, or any number of rows with their
    ``SOURCE_ROW`` indices. A computed column replaces a ``keep`` column of the same name. No
    shuffle is required.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(computed_schema))
    passthrough_cols = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    output_cols = [*passthrough_cols, *computed_schema.names]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = func(*[values(batch[name]) for name in inputs])
            passthrough_arrays = batch.select(passthrough_cols).columns
            if SOURCE_ROW in result:
                source_indices = pa.array(result[SOURCE_ROW], pa.int64())
                passthrough_arrays = [
                    column.take(source_indices) for column in passthrough_arrays
                ]
            computed_arrays = [
                pa.array(result[field.name], field.type) for field in arrow_fields
            ]
            if len(computed_arrays[0]):
                yield pa.record_batch(
                    [*passthrough_arrays, *computed_arrays], names=output_cols
                )

    projected_df = df.select(*dict.fromkeys([*passthrough_cols, *inputs]))
    output_schema = StructType(
        [projected_df.schema[name] for name in passthrough_cols]
        + computed_schema.fields
    )
    return map_slices(projected_df, process_batches, output_schema, inputs)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    inputs: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting each partition with ``slice_batches``.

    Spark holds several off-heap copies of each batch, so the maximum batch size is lowered from
    64 MB to a few slices unless the session already configures it.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, 16 * SLICE_BYTES)
    return df.mapInArrow(lambda batches: func(slice_batches(batches, inputs)), schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column_names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the given string columns hold at most ``SLICE_BYTES`` plus one row.

    Texts are never split, so task memory scales with the longest text, not the partition size.
    """
    for batch in batches:
        row_sizes = np.full(len(batch), _ROW_BYTES)
        for column in filter(_is_string_column, batch.select(column_names).columns):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES
        for start, end in pairwise(
            np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)


def values(column: pa.Array) -> list:
    """Convert a column to a list. Null strings become empty and invalid UTF-8 becomes U+FFFD."""
    if not _is_string_column(column):
        return column.to_pylist()
    encoded = column.cast(pa.large_binary()).to_pylist()
    return [raw.decode(errors="replace") if raw else "" for raw in encoded]


def records_to_columns(records: Sequence[tuple], *column_names: str) -> dict[str, list]:
    """Transpose records into named columns. Empty input produces an empty list per column."""
    return {
        name: [record[index] for record in records]
        for index, name in enumerate(column_names)
    }


def _is_string_column(column: pa.Array) -> bool:
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)
