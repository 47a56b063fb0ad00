"""Apply vectorised functions to documents in Arrow chunks of bounded byte size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from haulbook.llm.arrays import as_arrow, sizes_to_offsets, find_run_bounds

CHUNK_BYTES = 2**20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64


def byte_ranges(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split texts into consecutive slices of about ``target_bytes``, exceeding the target by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    return map(
        slice,
        *(
            bounds.tolist()
            for bounds in find_run_bounds(sizes_to_offsets(sizes)[:-1] // target_bytes)
        ),
    )


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from NumPy arrays, Arrow arrays or lists, cast by position to the types in ``schema``."""
    arrays = [
        as_arrow(values).cast(field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk to any number of rows of ``schema``. Chunks are sized by the bytes in column ``text``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in byte_ranges(batch[text], chunk_bytes):
                yield build_record_batch(func(batch[chunk_slice]), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    added_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns that ``func`` computes from each chunk of texts, without a shuffle.

    ``added_ddl`` declares the new columns, which replace input columns of the same name. The remaining columns are
    passed through by position, so arbitrary and duplicate column names are supported.
    """
    added_schema = StructType.fromDDL(added_ddl)
    base_df = docs.drop(*added_schema.names)
    positional_df = base_df.toDF(
        *(f"_{index}" for index in range(len(base_df.columns)))
    )
    text_col = positional_df.columns[
        [name.lower() for name in base_df.columns].index("text")
    ]
    schema = StructType(
        [
            StructField(field.name, field.dataType)
            for field in (*positional_df.schema, *added_schema)
        ]
    )
    annotated_df = map_chunks(
        positional_df,
        lambda chunk: [*chunk.columns, *func(chunk[text_col])],
        schema,
        text_col,
        chunk_bytes,
    )
    return annotated_df.toDF(*base_df.columns, *added_schema.names)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. Broadcasts use plain pickle, which stores classes by reference."""

    def __init__(self, wrapped: object):
        self._pickled = cloudpickle.dumps(wrapped)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
