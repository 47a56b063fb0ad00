"""Executor-side decoding of uploaded files."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from haulbook.schemas import STRING, schema_of
from haulbook.session import use_small_arrow_batches

_BATCH_BYTES = 8 * 2**20
# Each buffered result carries kilobytes of Arrow and Python object overhead, however small the file.
_FILES_PER_BATCH = 128
_ITEMS_PER_ARROW_CHUNK = 1024


def decode_files(
    uploads: DataFrame,
    decode: Callable[[bytes], Sequence[Iterable]],
    **item_types: DataType,
) -> DataFrame:
    """Replace ``file_bytes`` with one array column per entry in ``item_types``, plus ``read_error``.

    ``decode`` returns one iterable per array column. Items are converted to Arrow incrementally, and a batch is
    emitted once it reaches a few megabytes or about a hundred files.

    A corrupt file can make a decoder raise any exception. Such a file gets null arrays and the error message, and
    processing continues. Only ``MemoryError`` fails the task, since it does not indicate a corrupt file.
    """
    use_small_arrow_batches(uploads.sparkSession)
    arrow_types = {name: to_arrow_type(dtype) for name, dtype in item_types.items()}

    def try_decode(content: bytes) -> tuple[list[pa.ChunkedArray], str | None]:
        try:
            return (
                list(map(_to_chunked_array, decode(content), arrow_types.values())),
                None,
            )
        except MemoryError:
            raise
        except Exception as error:
            return [
                _to_chunked_array((), dtype) for dtype in arrow_types.values()
            ], f"{type(error).__name__}: {error}"

    def get_result_size(result: tuple[list[pa.ChunkedArray], str | None]) -> int:
        return sum(items.get_total_buffer_size() for items in result[0])

    def decode_batches(batches):
        for batch, results in in_bounded_batches(
            batches, "file_bytes", try_decode, get_result_size
        ):
            arrays_per_file, errors = zip(*results)
            errors = pa.array(errors, pa.string())
            for (name, dtype), column in zip(
                arrow_types.items(), zip(*arrays_per_file)
            ):
                items = pa.chunked_array(
                    [chunk for items in column for chunk in items.chunks], dtype
                ).combine_chunks()
                offsets = list(accumulate(map(len, column), initial=0))
                batch = batch.append_column(
                    name,
                    pa.ListArray.from_arrays(offsets, items, mask=errors.is_valid()),
                )
            yield batch.append_column("read_error", errors)

    decoded_schema = schema_of(
        **{name: ArrayType(dtype) for name, dtype in item_types.items()},
        read_error=STRING,
    )
    return uploads.mapInArrow(
        decode_batches,
        StructType([*uploads.drop("file_bytes").schema, *decoded_schema]),
    )


def in_bounded_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    func: Callable[[Any], Any],
    size_of: Callable[[Any], int],
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Apply ``func`` to each value of ``column``. Yields size-bounded (batch, results) pairs, dropping ``column``."""
    for batch in batches:
        results, buffered_bytes = [], 0
        for rows_processed, value in enumerate(batch[column], 1):
            results.append(func(value.as_py()))
            buffered_bytes += size_of(results[-1])
            if (
                buffered_bytes >= _BATCH_BYTES
                or len(results) >= _FILES_PER_BATCH
                or rows_processed == len(batch)
            ):
                yield batch[
                    rows_processed - len(results) : rows_processed
                ].drop_columns([column]), results
                results, buffered_bytes = [], 0


def _to_chunked_array(items: Iterable, kind: pa.DataType) -> pa.ChunkedArray:
    return pa.chunked_array(
        [pa.array(chunk, kind) for chunk in batched(items, _ITEMS_PER_ARROW_CHUNK)],
        kind,
    )
