"""Row-wise Python UDFs that use Arrow batches for data transfer."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of rows from a batch to materialize as Python objects at once.
_ROWS_PER_CHUNK = 256


def make_rowwise_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each row's arguments."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        starts = range(0, len(columns[0]), _ROWS_PER_CHUNK)
        chunks = (
            [column[start : start + _ROWS_PER_CHUNK].to_pylist() for column in columns]
            for start in starts
        )
        return pa.concat_arrays(
            [pa.array(list(map(func, *chunk)), return_type) for chunk in chunks]
        )

    return arrow_udf(apply_to_batch, from_arrow_type(return_type))
