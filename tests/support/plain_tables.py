"""Read and group tables as lists of dictionaries for the pure-Python reference implementations."""

from collections import defaultdict
from functools import cache
from operator import itemgetter

import pyarrow.parquet as pq


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def newest(rows, key_columns, order_by):
    return {
        key: max(group, key=itemgetter(*order_by))
        for key, group in group_by(rows, *key_columns).items()
    }
