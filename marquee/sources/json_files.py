"""Whole-file JSON tables, record-oriented or column-oriented, read into rows."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.tables import stored

_STEP = np.zeros(256, dtype=np.int64)
_STEP[list(b"[{")], _STEP[list(b"]}")] = 1, -1
_PASSAGE = "path string, block long, turn long, text binary, begins int, ends int, members long, records boolean"
_ARROW = pa.schema(
    {
        "path": pa.string(), "block": pa.int64(), "turn": pa.int64(), "text": pa.binary(),
        "begins": pa.int32(), "ends": pa.int32(), "members": pa.int64(), "records": pa.bool_(),
    }
)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    """The text of each batch by file split, with the commas at which it was read in pieces."""
    seen = set()
    for batch in batches:
        for split, pieces in batch.to_pandas().groupby(["path", "block"], sort=False)["value"]:
            begins_file = split[1] == 0 and split not in seen
            seen.add(split)
            yield split, (b"" if begins_file else b",") + b",".join(pieces)


def _marks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text without escaped quotes, and for each whether the quotes up to it are odd in number."""
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), dtype=np.uint8)
    return data, np.cumsum(data == ord('"')) % 2


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each file split changes the nesting, if it begins outside of a string and if inside, and whether it leaves the other state."""
    found: dict[tuple[str, int], list] = {}
    for split, text in _passages(batches):
        data, odd = _marks(text)
        step = _STEP[data]
        steps = int(step[odd == 0].sum()), int(step[odd == 1].sum())
        so_far = found.setdefault(split, [0, 0, 0, text.lstrip()[:1] == b"["])
        turned = so_far[2]
        so_far[0] += steps[turned]
        so_far[1] += steps[1 - turned]
        so_far[2] = (turned + int(odd[-1]) if len(odd) else turned) % 2
    rows = [(*split, *values) for split, values in found.items()]
    yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["path", "block", "outside", "inside", "turns", "records"]), preserve_index=False)


def _cut(batches: Iterator[pa.RecordBatch], starts: dict[tuple[str, int], tuple[int, int, bool]], orient: str) -> Iterator[pa.RecordBatch]:
    """Every passage in two: up to its last comma between rows or cells, and what follows it."""
    state: dict[tuple[str, int], tuple] = {}
    for split, text in _passages(batches):
        first = split not in state
        inside, depth, records, turn = state.get(split) or (*starts.get(split, (0, 0, text.lstrip()[:1] == b"[")), 0)
        records = records if orient == "auto" else orient == "records"
        data, odd = _marks(text)
        outside = odd == inside
        nesting = depth + np.cumsum(np.where(outside, _STEP[data], 0))
        commas = np.flatnonzero((data == ord(",")) & outside & (nesting <= (1 if records else 2)))
        begins = 0 if first and split not in starts else None
        rows = []
        if len(commas):
            last = commas[-1]
            rows.append((*split, turn, text[:last], begins, int(nesting[last]), int((nesting[commas] == 1).sum()), records))
            rows.append((*split, turn + 1, text[last + 1 :], int(nesting[last]), None, 0, records))
        else:
            rows.append((*split, turn, text, begins, None, 0, records))
        if len(data):
            inside, depth = int(inside + odd[-1]) % 2, int(nesting[-1])
        state[split] = inside, depth, records, turn + 2
        yield pa.RecordBatch.from_pylist([dict(zip(_ARROW.names, row)) for row in rows], schema=_ARROW)


def _small_documents(spark: SparkSession, path: str, orient: str, in_parts: bool) -> DataFrame:
    """JSON documents cut into small ones: rows ``file, text, begins, ends, before, records``.

    A text is what lies between two commas that separate rows or cells.  ``begins`` and ``ends`` are the numbers of
    brackets open there, ``before`` is the number of commas before it that separate members of the whole document.
    """
    pieces = spark.read.option("lineSep", ",").text(path)
    pieces = pieces.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))
    file = F.regexp_replace("path", "/[^/]*$", "") if in_parts else F.col("path")

    # Where a split begins in its document follows from the splits before it; only documents of several splits need that.
    outline = pieces.mapInArrow(_outline, "path string, block long, outside long, inside long, turns long, records boolean").withColumn("file", file)
    several = outline.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("file"))).where("n > 1").collect()
    starts = {}
    for _, splits in groupby(sorted(several, key=lambda r: (r["file"], len(r["path"]), r["path"], r["block"])), key=lambda r: r["file"]):
        inside, depth, records = 0, 0, False
        for r in splits:
            if (inside, depth) == (0, 0):
                records = r["records"]
            else:
                starts[r["path"], r["block"]] = inside, depth, records
            depth += r["inside"] if inside else r["outside"]
            inside = (inside + r["turns"]) % 2

    passages = stored(pieces.mapInArrow(partial(_cut, starts=starts, orient=orient), _PASSAGE).withColumn("file", file), "json-passages")
    order = Window.partitionBy("file").orderBy(F.length("path"), "path", "block", "turn")
    place = passages.select(
        "file", "path", "block", "turn",
        F.count("begins").over(order).alias("document"),
        F.coalesce(F.sum("members").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    # Each task joins up to 200 passages, however large the documents are.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), passages.count() // 200)
    placed = passages.join(place, ["file", "path", "block", "turn"]).repartition(tasks, "file", "document")
    parts = F.array_sort(F.collect_list(F.struct(F.length("path").alias("n"), "path", "block", "turn", F.col("text").cast("string").alias("text"))))
    return placed.groupBy("file", "document").agg(
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
        F.coalesce(F.max("begins"), F.lit(0)).alias("begins"),
        F.coalesce(F.max("ends"), F.lit(0)).alias("ends"),
        F.min("before").alias("before"),
        F.sum("members").alias("members"),
        F.first("records").alias("records"),
    )


def read_whole_json(spark: SparkSession, path: str, columns: list[str], orient: str = "auto", in_parts: bool = False) -> DataFrame:
    """Rows ``pos, <columns>`` from JSON files holding one document each.

    ``records``: an array of objects, ``pos`` its 0-based index.  ``columns``: an
    object of column -> {position: value}.  ``auto`` decides per document from the
    first character.  With ``in_parts``, the files of a folder are, in the order of their names, one document,
    each ending with a line end, as Spark writes them.
    Large documents are read by many tasks: they are cut at commas between rows or cells into small
    documents of the same form, so no task holds more than a few of those.
    """
    small = _small_documents(spark, path, orient, in_parts)
    struct_cols = ", ".join(f"`{c}` string" for c in columns)
    text = F.concat(F.when(F.col("begins") > 0, "[").otherwise(""), "text", F.when(F.col("ends") > 0, "]").otherwise(""))
    rec = small.where("records").select("before", F.posexplode(F.from_json(text, f"array<struct<{struct_cols}>>")).alias("pos", "r"))
    rec = rec.select((F.col("before") + F.col("pos")).cast("bigint").alias("pos"), *[F.col("r")[c].alias(c) for c in columns])

    # A text that begins amid a column's cells gets the name of that column, which stands in an earlier one.
    # There is at most one such name for each column of a large document.
    by_column = small.where("not records")
    opened = lambda name: F.concat(F.element_at(F.array(F.lit(""), F.lit("{"), F.concat(F.lit("{"), name, F.lit(":{"))), F.col("begins") + 1), "text", F.repeat(F.lit("}"), F.col("ends")))
    opening = by_column.where("ends = 2 and (begins < 2 or members > 0)")
    names = opening.select("file", (F.col("before") + F.col("members")).alias("before"), F.element_at(F.json_object_keys(opened(F.lit('""'))), -1).alias("name"))
    name = F.coalesce(*[F.when(F.col("name") == c, F.lit(json.dumps(c))) for c in columns], F.lit('""'))
    map_cols = ", ".join(f"`{c}` map<string,string>" for c in columns)
    cols = by_column.join(F.broadcast(names), ["file", "before"], "left").select("file", F.from_json(opened(name), f"struct<{map_cols}>").alias("m"))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col("m")[c].alias("cells")) for c in columns])).alias("c")
    cells = cols.select("file", cells).select("file", "c.column", F.explode("c.cells").alias("pos", "value"))
    found = [F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns]
    col = cells.groupBy("file", F.col("pos").cast("bigint").alias("pos")).agg(*found).drop("file")
    return rec.unionByName(col)
