"""Batches of texts worked through a few rows at a time, so that few at once are held as Python strings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE = 512


def sliced(step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``step``, given ``SLICE`` rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, SLICE).to_pandas() for batch in batches for at in range(0, batch.num_rows, SLICE))
        for found in step(parts):
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return run


def for_each_text(look: Callable[[str | None], dict], schema: str) -> Callable[[Column], Column]:
    """A column function that gives the struct ``look`` makes of each text."""

    @F.arrow_udf(schema)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for at in range(0, len(texts), SLICE):
                yield pa.array([look(text) for text in texts.slice(at, SLICE).to_pylist()])

    return run
