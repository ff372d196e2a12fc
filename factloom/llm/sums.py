"""Sums of arrays over all rows, added up by the tasks first."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PART = 1 << 15  # values per row that is sent


def sum_arrays(rows: DataFrame, add: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of ``add(batch)``, a flat float array of one fixed size, over all rows; None without rows.

    Each task sends its own sum in parts, which other tasks add up by part, so the
    driver gets one array whatever the number of rows.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = add(batch) if total is None else total + add(batch)
        yield from parts({i // PART: total[i:i + PART] for i in range(0, len(total), PART)} if total is not None else {})

    def parts(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int64()), pa.array([v.astype(np.float64).tobytes() for v in sums.values()], pa.binary())],
            ["part", "sums"])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, value in zip(batch["part"].to_pylist(), batch["sums"]):
                more = np.frombuffer(value.as_buffer(), np.float64)
                sums[part] = sums[part] + more if part in sums else more.copy()
        yield from parts(sums)

    kind = "part bigint, sums binary"
    found = rows.mapInArrow(own, kind).repartition("part").mapInArrow(together, kind).collect()
    return np.concatenate([np.frombuffer(r["sums"]) for r in sorted(found, key=lambda r: r["part"])]) if found else None
