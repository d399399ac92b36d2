"""Tests that packing and unpacking columns is a bit-exact round trip."""

from __future__ import annotations

import numpy as np

from tastemesh.functions import packing


def test_packing_round_trip_is_lossless():
    columns = {
        "ids": np.array([-(2**63), 0, 2**63 - 1]),
        "flags": np.array([True, False]),
        "matrix": np.array([[np.nan, -0.0, 1 / 3], [np.inf, 5e-324, 1e308]]).T,
        "nothing": np.empty((0, 4), np.int32),
    }
    unpacked = packing.unpack(packing.pack(columns))
    assert [(name, v.dtype, v.shape, v.tobytes()) for name, v in unpacked.items()] == [
        (name, v.dtype, v.shape, v.tobytes()) for name, v in columns.items()
    ]
