"""NumPy helpers for ragged arrays: many short lists stored in one flat array.

An offsets array has one more entry than there are lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its position in that list, given the list sizes."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of equal rows."""
    offsets = np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))
    return offsets[:-1], offsets[1:]


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by the half-open ranges, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize ``values``, returning each value's code and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(values)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(values))
    return codes, indices


def build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields
) -> pa.ListArray:
    """Build ``num_lists`` Arrow lists of structs from flat field arrays sorted by parent list index."""
    structs = pa.StructArray.from_arrays(
        [as_arrow(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(parent_indices, minlength=num_lists)), structs
    )


def flatten_struct_lists(
    lists: pa.ListArray, *field_names: str
) -> tuple[np.ndarray, ...]:
    """Invert :func:`build_struct_lists`: return parent indices, then the named fields. Null lists count as empty."""
    parent_indices, _ = explode_indices(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    structs = lists.flatten()
    return parent_indices, *(
        structs.field(name).to_numpy(zero_copy_only=False) for name in field_names
    )


def as_arrow(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
