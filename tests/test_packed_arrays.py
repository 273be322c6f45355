"""Tests for zero-copy reads of arrays in binary columns and loading of the legacy format."""

import io

import numpy as np

from wellcast.models.shards import pack_arrays, unpack

ARRAYS = [
    np.arange(3, dtype=np.uint8),
    np.arange(6.0).reshape(2, 3).T,
    np.zeros((0, 3), int),
]


def describe_arrays(arrays):
    return [(array.dtype, array.shape, array.tolist()) for array in arrays]


def test_unpack_is_zero_copy():
    packed = pack_arrays(ARRAYS)
    assert describe_arrays(unpack(packed)) == describe_arrays(ARRAYS)
    for array in unpack(packed)[:2]:
        assert array.flags.aligned and np.shares_memory(
            array, np.frombuffer(packed, np.uint8)
        )


def test_unpack_reads_legacy_npz_archives():
    archive = io.BytesIO()
    np.savez(archive, *ARRAYS)
    assert describe_arrays(unpack(archive.getvalue())) == describe_arrays(ARRAYS)
