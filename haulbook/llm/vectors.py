"""Deduplicated, int8-quantized vectors that serve as graph nodes and are fetched per processing block."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.arrays import explode_indices
from haulbook.settings import ConfigurableLimit
from haulbook.storage import materialize_with_count

# Maximum bytes of point data fetched per processing block. Does not affect results.
MAX_BLOCK_BYTES = ConfigurableLimit("spark.haulbook.llm.maxBlockBytes", 256 * 2**20)

_MAX_QUANTIZED_VALUE = 127
_POINT_OVERHEAD_BYTES = 16

# Clipping scales to these bounds keeps products of quantized vectors within the float32 range.
_SCALE_RANGE = 1e-35, 1e30


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and its hash, ``node``, for rows with an id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_embeddings = embeddings.where(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long"), "embedding", F.xxhash64("embedding").alias("node")
    )


@dataclass(frozen=True)
class Points:
    """A materialized table of ``node``, ``code`` and ``scale``. The int8 code times the scale approximates a vector."""

    table: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Points":
        """Quantize and deduplicate the output of :func:`select_valid_vectors`, zero-padding shorter vectors."""
        dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1

        def quantize(batches):
            for batch in batches:
                values = np.zeros((len(batch), dimensions))
                values[
                    explode_indices(batch["embedding"].value_lengths().to_numpy())
                ] = (batch["embedding"].flatten().to_numpy())
                max_abs = np.abs(values).max(axis=1, keepdims=True)
                codes = np.rint(values / max_abs * _MAX_QUANTIZED_VALUE).astype(np.int8)
                scales = (
                    (max_abs[:, 0] / _MAX_QUANTIZED_VALUE)
                    .clip(*_SCALE_RANGE)
                    .astype(np.float32)
                )
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "code": list(map(bytes, codes)),
                        "scale": scales,
                    }
                )

        quantized = vectors.select("node", "embedding").mapInArrow(
            quantize, "node long, code binary, scale float"
        )
        return cls(
            *materialize_with_count(quantized.dropDuplicates(["node"]), "points"),
            dimensions
        )

    def blocks_for(self, n_items: int, fetches_per_item: int) -> int:
        """Return the number of blocks needed to use every core and keep each block within ``MAX_BLOCK_BYTES``."""
        spark = self.table.sparkSession
        max_block_points = (
            MAX_BLOCK_BYTES.of(spark) // (self.dimensions + _POINT_OVERHEAD_BYTES) + 1
        )
        min_blocks = (
            n_items * fetches_per_item // max_block_points + 1
            if self.count > max_block_points
            else 1
        )
        return max(min_blocks, spark.sparkContext.defaultParallelism)


class FetchedPoints:
    """The points fetched for one block, stored as NumPy arrays."""

    def __init__(self, table: pa.Table):
        self.nodes = table["node"].to_numpy()
        self.scales = table["scale"].to_numpy()
        codes = table["code"].combine_chunks()
        codes = codes.cast(pa.binary(len(codes[0].as_py())))
        values = np.frombuffer(
            codes.buffers()[1],
            np.int8,
            (codes.offset + len(codes)) * codes.type.byte_width,
        )
        self._codes = values.reshape(-1, codes.type.byte_width)[codes.offset :]
        self._index = pd.Index(self.nodes)

    def rows_of(self, nodes: np.ndarray) -> np.ndarray:
        return self._index.get_indexer(nodes)

    def codes(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the quantized vectors at the given rows as float32.

        The values are integers, so inner products are exact for up to 1,040 dimensions, regardless of summation order.
        """
        return self._codes.take(row_indices, axis=0).astype(np.float32)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and the flattened values of a list column."""
    return pc.list_value_length(column).to_numpy(), pc.list_flatten(column).to_numpy(
        zero_copy_only=False
    )
