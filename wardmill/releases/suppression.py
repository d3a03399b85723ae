"""Primary and complementary suppression of small cells in a cube.

Spark aggregates visits into cells, whose number depends on dimension cardinality, not row count.
Each cell is a sum of leaf (finest-grain) cells, so its count can be derived exactly if its vector
is in the span of the published cells' vectors. This is tested by Gaussian elimination on the
driver, after a size check.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

# Limits the coverage matrix (cells x leaf cells) to 288 MB.
MAX_CELLS = 6000

# Gaussian elimination is exact modulo this prime, and products of residues fit in 64 bits.
PRIME = 2**31 - 1


def suppressed_cube(
    df: DataFrame, dimensions: Sequence[str], max_small: int = 10
) -> DataFrame:
    """Count rows for every subset of the dimensions, with a null ``count`` for suppressed cells.

    Cells with 1 to ``max_small`` rows are flagged ``is_small`` and suppressed. To avoid
    over-suppression, the rest are published largest first unless they would disclose a small cell.
    """
    leaf_counts = df.groupBy(*dimensions).count()
    cube = leaf_counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("subtotal_id"), F.sum("count").alias("count")
    )
    cells = (
        cube.select("subtotal_id", *dimensions, "count").limit(MAX_CELLS + 1).toArrow()
    )
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"A cube of over {MAX_CELLS} cells is too fine to publish; merge levels"
        )
    if not len(cells):
        grand_total = {"subtotal_id": 2 ** len(dimensions) - 1, "count": 0}
        cells = pa.Table.from_pylist([grand_total], cells.schema)
    sort_keys = [("count", "descending"), ("subtotal_id", "descending")]
    cells = cells.sort_by([*sort_keys, *((name, "ascending") for name in dimensions)])

    counts = cells["count"].to_numpy()
    coverage = coverage_matrix(cells, dimensions)
    is_small = (counts >= 1) & (counts <= max_small)
    is_published = select_published_cells(coverage, is_small)
    if (find_inferable_cells(coverage, is_published) & is_small).any():
        raise RuntimeError(
            "A small count could be worked out from the cells to be shown"
        )
    result = cells.drop_columns("count").append_column("is_small", pa.array(is_small))
    result = result.append_column("count", pa.array(counts, mask=~is_published))
    return df.sparkSession.createDataFrame(result)


def coverage_matrix(cells: pa.Table, dimensions: Sequence[str]) -> np.ndarray:
    """Return a boolean matrix mapping each cell (row) to the leaf cells (columns) it sums."""
    keys = list(
        zip(*(cells[name].to_pylist() for name in ("subtotal_id", *dimensions)))
    )
    row_by_key = {key: row for row, key in enumerate(keys)}
    leaf_cells = [values for subtotal_id, *values in keys if subtotal_id == 0]
    coverage = np.zeros((len(keys), len(leaf_cells)), bool)
    for column, values in enumerate(leaf_cells):
        for subtotal_id, rolled_up in enumerate(
            product(*((value, None) for value in values))
        ):
            coverage[row_by_key[subtotal_id, *rolled_up], column] = True
    return coverage


def select_published_cells(coverage: np.ndarray, is_small: np.ndarray) -> np.ndarray:
    """Return a mask of the cells that are safe to publish, chosen greedily in row order.

    Tracks each cell's residual vector after eliminating the cells published so far. A cell is
    suppressed if publishing it would reduce a small cell's residual to zero.
    """
    residuals = coverage.astype(np.int64)
    is_published = ~is_small
    for row in np.flatnonzero(~is_small):
        cols = np.flatnonzero(residuals[row])
        if not len(cols):
            continue
        pivot = cols[-1]
        pivot_row = residuals[row] * pow(int(residuals[row, pivot]), -1, PRIME) % PRIME
        affected_rows = np.flatnonzero(residuals[:, pivot])
        reduced = residuals[affected_rows]
        reduced[:, cols] = (
            reduced[:, cols] - np.outer(reduced[:, pivot], pivot_row[cols])
        ) % PRIME
        is_published[row] = reduced[is_small[affected_rows]].any(axis=1).all()
        if is_published[row]:
            residuals[affected_rows] = reduced
    return is_published


def find_inferable_cells(coverage: np.ndarray, is_published: np.ndarray) -> np.ndarray:
    """Return a mask of cells derivable from the published ones, using real-valued least squares."""
    is_known_leaf = coverage[is_published & (coverage.sum(axis=1) == 1)].any(axis=0)
    vectors = coverage[:, ~is_known_leaf].astype(float)
    equations = vectors[is_published & vectors.any(axis=1)]
    projections = vectors @ np.linalg.pinv(equations, rcond=1e-10) @ equations
    return np.abs(vectors - projections).max(axis=1, initial=0) < 1e-8
