"""H3 cells of coordinate columns, on Arrow batches.

The index is computed by :mod:`roofatlas.functions.h3index` inside a
vectorised pandas UDF, one NumPy pass per Arrow batch. Cells travel as
``bigint`` through shuffles and are turned into 15-digit lowercase hex text
only for output, with the native ``hex`` function.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from roofatlas.functions import h3index

DEFAULT_RESOLUTION = 6

# Ship the indexing code with the UDF itself, so that Python workers need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(h3index)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@functools.lru_cache(maxsize=16)
def _cell_udf(resolution: int):
    if not 0 <= resolution <= 15:
        raise ValueError(f"resolution must be 0..15, got {resolution}")

    @F.pandas_udf("bigint")
    def cells(lat: pd.Series, lng: pd.Series) -> pd.Series:
        la = lat.to_numpy(dtype="float64", na_value=np.nan)
        lo = lng.to_numpy(dtype="float64", na_value=np.nan)
        out = h3index.latlng_to_cell(la, lo, resolution)
        return pd.Series(pd.arrays.IntegerArray(out, out == 0))

    return cells


def usable_point(lat: Column, lng: Column) -> Column:
    """Coordinates are non-NULL, finite and within the globe's ranges."""
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lng)
        & (F.abs(lat) <= 90.0)
        & (F.abs(lng) <= 180.0)
    )


def cell(lat: Column, lng: Column, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """H3 cell id (bigint) of each point; NULL when the point is unusable."""
    lat = lat.cast("double")
    lng = lng.cast("double")
    return F.when(usable_point(lat, lng), _cell_udf(int(resolution))(lat, lng))


def usable_cell(lat: Column, lng: Column, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """H3 cell id of points already known to be usable.

    Filter with :func:`usable_point` first and never on this column: a
    filter on a UDF result would be pushed below its projection and make
    Spark run the UDF twice.
    """
    return _cell_udf(int(resolution))(lat.cast("double"), lng.cast("double"))


def cell_text(cell_id: Column) -> Column:
    """15 lowercase hexadecimal digits of an H3 cell id."""
    return F.lower(F.hex(cell_id))
