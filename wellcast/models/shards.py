"""Partition training rows into shards of bounded size and sum arrays across those shards.

A row's unique key determines its shard and its position within it. Feature values therefore cannot
cause skew, a lost shard is recomputed exactly, and models do not depend on the input partitioning.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

MAX_SHARD_ROWS = 250_000

# Small tables are still split into up to this many shards, to keep several cores busy.
SPARE_SHARDS = 8

# Maximum number of partial results summed by any one task or by the driver.
FAN_IN = 64

_PARTIAL = "shard int, arrays binary"

_ALIGNMENT = 16


def count_shards(n_rows: int, min_shard_rows: int) -> int:
    """Return the number of shards, given the minimum row count that justifies a separate task."""
    return max(
        math.ceil(n_rows / MAX_SHARD_ROWS),
        min(n_rows // min_shard_rows, SPARE_SHARDS),
        2,
    )


def repartition_into_shards(rows: DataFrame, key: str, n_shards: int) -> DataFrame:
    return rows.repartition(n_shards, key).sortWithinPartitions(key)


def sum_over_shards(
    shards_df: DataFrame,
    n_shards: int,
    map_fn: Callable[[int, pa.Table], Sequence[np.ndarray]],
) -> list[np.ndarray]:
    """Sum the arrays that ``map_fn(shard_id, rows)`` returns for each non-empty shard.

    Uses tree aggregation in shard order, so the result is bitwise reproducible.
    """

    def map_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            shard_id = TaskContext.get().partitionId()
            arrays = map_fn(shard_id, pa.Table.from_batches(shard_batches))
            yield from _build_partial_table(shard_id, arrays).to_batches()

    def sum_group(group: pa.Table) -> pa.Table:
        total = _sum_partials(group.sort_by("shard")["arrays"].to_pylist())
        return _build_partial_table(group["parent"][0].as_py(), total)

    partials_df = shards_df.mapInArrow(map_shard, _PARTIAL)
    while n_shards > FAN_IN:
        with_parent_df = partials_df.withColumn("parent", floor(col("shard") / FAN_IN))
        partials_df = with_parent_df.groupBy("parent").applyInArrow(sum_group, _PARTIAL)
        n_shards = math.ceil(n_shards / FAN_IN)
    return _sum_partials(row.arrays for row in sorted(partials_df.collect()))


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays for a binary column: a JSON header of dtypes and shapes, then their bytes."""
    arrays = [np.asarray(array) for array in arrays]
    header = json.dumps([(array.dtype.str, array.shape) for array in arrays])
    parts = [f"{header}\n".encode(), *[array.tobytes() for array in arrays]]
    return b"".join(
        chunk for part in parts for chunk in (part, bytes(-len(part) % _ALIGNMENT))
    )


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize packed arrays as read-only views. Also reads older models' NumPy archives."""
    if packed.startswith(b"PK"):
        return list(np.load(io.BytesIO(packed)).values())
    end, arrays = packed.index(b"\n") + 1, []
    for dtype, shape in json.loads(packed[:end]):
        start = end + -end % _ALIGNMENT
        arrays.append(
            np.frombuffer(packed, dtype, math.prod(shape), start).reshape(shape)
        )
        end = start + arrays[-1].nbytes
    return arrays


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_dense(numbers: np.ndarray, codes: np.ndarray, n_features: int) -> np.ndarray:
    """Build dense vectors of numeric features and one-hot categories. Code -1 sets no indicator."""
    dense = np.zeros((len(numbers), n_features))
    dense[:, : numbers.shape[1]] = numbers
    rows, columns = np.nonzero(codes >= 0)
    dense[rows, numbers.shape[1] + codes[rows, columns]] = 1
    return dense


def _build_partial_table(shard_id: int, arrays: Iterable[np.ndarray]) -> pa.Table:
    return pa.table(
        {"shard": pa.array([shard_id], pa.int32()), "arrays": [pack_arrays(arrays)]}
    )


def _sum_partials(partials: Iterable[bytes]) -> list[np.ndarray]:
    return [sum(arrays) for arrays in zip(*map(unpack, partials))]
