"""Number vectors as whole numbers, and small matrices summed over all of them.

Every entry becomes floor(scale * entry), so that sums over any number of rows are exact. The
whole numbers are written once to the shared folder, a small fraction of the original's size;
methods that pass over the data many times read only them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_run_dir

#: Whole numbers stay below this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27
#: Entries that a task works on at once.
STEP = 1 << 20


def whole_numbers(vectors: DataFrame, dimensions: int, id_column: str, vector_column: str, scale: int = 64) -> DataFrame:
    """(id, x) for every row, with x = floor(scale * entry) for each entry of its vector, stored
    in the shared folder.

    Rows are left out whose vector is null, has another number of entries, or holds one that is
    null, NaN, infinite or, scaled, not below LARGEST. A repeated or null id gives a row each time."""
    vector = F.col(vector_column)
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) * scale < LARGEST))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("int"))
    folder = new_run_dir(vectors.sparkSession, "vectors")
    vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_column).alias("id"), x.alias("x")).write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows in steps of bounded size, each with its vectors as one int64 matrix."""
    for batch in batches:
        for at in range(0, len(batch), max(1, STEP // dimensions)):
            part = batch.slice(at, max(1, STEP // dimensions))
            yield part, part["x"].flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def matrix_sum(stored: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], kind: str = "long") -> np.ndarray:
    """The sum of part(x) over all blocks x of the stored vectors: a small matrix of this shape.
    Each task sends its own sum once, row by row; kind is 'long' (exact) or 'double'."""
    dtype = np.int64 if kind == "long" else np.float64

    def add(batches):
        total = np.zeros(shape, dtype)
        for _, x in blocks(batches, dimensions):
            total += part(x)
        yield pa.RecordBatch.from_pydict({"row": np.arange(shape[0]), "part": list(total)})

    parts = stored.select("x").mapInArrow(add, f"row long, part array<{kind}>").select("row", F.posexplode("part"))
    row, column, value = parts.groupBy("row", "pos").agg(F.sum("col")).toArrow()
    out = np.zeros(shape, dtype)
    out[row, column] = value
    return out
