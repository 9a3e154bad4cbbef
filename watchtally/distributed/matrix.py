"""Multiply a sparse matrix by a table of vectors without materializing a vector per matrix entry.

Matrix rows are partitioned into *blocks* and columns into *panels*, which gives tiles of bounded size.
Each panel's vectors are split into *strips* of a few dimensions. Every tile is joined to the strips of its panel.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchtally.distributed.blocks import pair_blocks, stage_blocks
from watchtally.sources.workspace import release

_BLOCK_BYTES = 48 * 1024 * 1024
_MIN_BLOCKS = 4


class SparseMatrix:
    """A square sparse matrix, staged as tiles for multiplication with vectors of length ``dimensions``.

    ``entries`` has about ``n_entries`` records of ``(row, column, weight)``. Row and column indices must be less
    than ``size``. ``piece_bytes`` affects only the partitioning, not the result.
    """

    def __init__(
        self,
        entries: DataFrame,
        n_entries: int,
        size: int,
        dimensions: int,
        piece_bytes: int = _BLOCK_BYTES,
    ):
        n_panels = max(1, math.ceil(4 * size / piece_bytes))
        estimated_bytes = max(
            16 * n_entries / n_panels, 8 * size * dimensions * n_panels
        )
        n_blocks = max(_MIN_BLOCKS, math.ceil(estimated_bytes / piece_bytes))
        self._n_blocks = n_blocks
        self._n_panels = n_panels
        self._size = size
        self._dimensions = dimensions
        self._piece_bytes, self._strips = piece_bytes, []

        def pack_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("column", "ascending"), ("row", "ascending")])
            rows, columns, weights = (
                np.asarray(tile[name]) for name in ("row", "column", "weight")
            )
            local_indices = {"rows": rows // n_blocks, "columns": columns // n_panels}
            packed = {
                name: [values.astype(np.int32).tobytes()]
                for name, values in local_indices.items()
            }
            keys = {name: tile[name][:1] for name in ("block", "panel")}
            return pa.table(keys | packed | {"weights": [weights.tobytes()]})

        tiled_entries = entries.withColumns(
            {"block": col("row") % n_blocks, "panel": col("column") % n_panels}
        )
        schema = "block LONG, panel LONG, rows BINARY, columns BINARY, weights BINARY"
        self._tiles = stage_blocks(
            tiled_entries.groupBy("block", "panel").applyInArrow(pack_tile, schema),
            "tiles",
        )

    def times(self, vectors: DataFrame) -> DataFrame:
        """Multiply the matrix by ``(column, vector)`` rows of floats, returning ``(row, product)`` rows of doubles.

        Matrix rows without entries are omitted or zero. The result is valid only until the next call returns.
        """
        stale_strips, self._strips = self._strips, [
            stage_blocks(self._cut(vectors), "strips")
        ]
        release(*stale_strips)
        n_blocks = self._n_blocks
        size = self._size
        dimensions = self._dimensions
        tile_height = math.ceil(size / n_blocks)
        tile_width = math.ceil(size / self._n_panels)

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in (pair for batch in batches for pair in batch.to_pylist()):
                rows, columns = (
                    np.frombuffer(pair[name], np.int32).astype(np.intp)
                    for name in ("rows", "columns")
                )
                weights, strip = np.frombuffer(pair["weights"]), np.frombuffer(
                    pair["strip"], np.float32
                )
                sums = [
                    np.bincount(rows, weights * axis[columns], tile_height)
                    for axis in strip.reshape(-1, tile_width)
                ]
                yield pa.record_batch(
                    {
                        "block": [pair["block"]],
                        "axis": [pair["axis"]],
                        "sums": [b"".join(sums)],
                    }
                )

        def merge_partial_sums(partials: pa.Table) -> pa.Table:
            rows = np.arange(partials["block"][0].as_py(), size, n_blocks)
            totals = np.zeros((dimensions, tile_height))
            for axis, packed in zip(partials["axis"].to_pylist(), partials["sums"]):
                sums = np.frombuffer(packed.as_py()).reshape(-1, tile_height)
                totals[axis : axis + len(sums)] += sums
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * dimensions
            return pa.table(
                {
                    "row": rows,
                    "product": pa.ListArray.from_arrays(
                        offsets, totals.T[: len(rows)].ravel()
                    ),
                }
            )

        pairs = pair_blocks(self._tiles, self._strips[0], "panel")
        sums = pairs.mapInArrow(multiply_tiles, "block LONG, axis LONG, sums BINARY")
        return sums.groupBy("block").applyInArrow(
            merge_partial_sums, "row LONG, product ARRAY<DOUBLE>"
        )

    def _cut(self, vectors: DataFrame) -> DataFrame:
        """Split the vectors into one ``strip`` per ``panel`` and starting ``axis``, in dimension-major order."""
        n_panels = self._n_panels
        dimensions = self._dimensions
        tile_width = math.ceil(self._size / self._n_panels)
        strip_dims = max(
            1,
            min(
                dimensions // _MIN_BLOCKS, self._piece_bytes // (4 * max(tile_width, 1))
            ),
        )

        def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                local_indices, panels = np.divmod(np.asarray(batch["column"]), n_panels)
                values = np.asarray(batch["vector"].flatten(), np.float32).reshape(
                    -1, dimensions
                )
                for panel in np.unique(panels).tolist():
                    panel_fields = {
                        "panel": panel,
                        "places": local_indices[panels == panel]
                        .astype(np.int32)
                        .tobytes(),
                    }
                    axes, strip_starts = values[panels == panel].T, range(
                        0, dimensions, strip_dims
                    )
                    chunks = [
                        panel_fields
                        | {
                            "axis": axis,
                            "numbers": axes[axis : axis + strip_dims].tobytes(),
                        }
                        for axis in strip_starts
                    ]
                    yield pa.RecordBatch.from_pylist(chunks)

        def gather(chunks: pa.Table) -> pa.Table:
            strip = np.zeros(
                (min(strip_dims, dimensions - chunks["axis"][0].as_py()), tile_width),
                np.float32,
            )
            for local_indices, packed in zip(chunks["places"], chunks["numbers"]):
                values = np.frombuffer(packed.as_py(), np.float32)
                strip[:, np.frombuffer(local_indices.as_py(), np.int32)] = (
                    values.reshape(len(strip), -1)
                )
            return pa.table(
                {
                    "panel": chunks["panel"][:1],
                    "axis": chunks["axis"][:1],
                    "strip": [strip.tobytes()],
                }
            )

        chunks = vectors.mapInArrow(
            scatter, "panel LONG, places BINARY, axis LONG, numbers BINARY"
        )
        return chunks.groupBy("panel", "axis").applyInArrow(
            gather, "panel LONG, axis LONG, strip BINARY"
        )
