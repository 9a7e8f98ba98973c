"""CSV with a header: exact round trips of text with commas, quotes, newlines and edge spaces."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marquee.functions.numbers import SENTINEL, sentinel_null
from marquee.session import hadoop_path

# Writer options: quotes doubled, NULL as an empty unquoted field, empty text as "",
# and no trimming, so reading back gives the same values.
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Reader options.  The parser hands an unquoted empty field over as ``nullValue`` and a
# quoted empty field as ``emptyValue``; a NUL marker keeps the two apart, so NULL
# and the empty string both survive a round trip.
NULL_MARKER = "\u0000"
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    # Check every file's header against the declared schema instead of trusting positions.
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a header CSV folder with no index column."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sentinel_columns: tuple[str, ...] = (),
    multi_line: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """Read header CSV under a declared schema; the sentinel becomes NULL in the named columns.

    ``multi_line`` allows quoted newlines but makes each file one task; files
    without embedded newlines can turn it off and split.
    """
    reader = spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(path)
    if sentinel_columns:
        df = df.withColumns({c: sentinel_null(c, SENTINEL) for c in sentinel_columns})
    return df


def with_index_column(schema: StructType, name: str = "_c0") -> StructType:
    """The file schema of a table written by a tool that adds an unnamed index column first."""
    return StructType([StructField(name, IntegerType())] + [f for f in schema.fields if f.name != name])


def file_headers(spark: SparkSession, folder: str, pattern: str) -> dict[tuple[str, ...], list[str]]:
    """The files of ``folder`` matching ``pattern``, by the column names in their first line."""
    jvm = spark._jvm
    path, files = hadoop_path(spark, f"{folder.rstrip('/')}/{pattern}")
    found: dict[tuple[str, ...], list[str]] = {}
    for status in files.globStatus(path) or []:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(files.open(status.getPath()), "UTF-8"))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        if line is not None:
            names = next(csv.reader([line.lstrip("\ufeff")]), [])
            found.setdefault(tuple(names), []).append(status.getPath().toString())
    return found


def read_shards(spark: SparkSession, folder: str, pattern: str, schema: StructType, index_column: str = "_c0") -> DataFrame:
    """All files of ``folder`` matching ``pattern`` as one table with the declared types.

    Columns are matched by the names in each file's header, never by position, so
    files may order them differently.  An index column, named or not, is dropped, as is any column the schema lacks;
    a column that a file lacks is NULL for its rows.  Files with equal headers are one scan.
    """
    fields = [f for f in schema.fields if f.name != index_column]
    types = {f.name: f.dataType for f in fields}
    parts = [spark.createDataFrame([], StructType(fields))]
    for names, paths in file_headers(spark, folder, pattern).items():
        own = StructType([StructField(n or f"_unnamed{i}", types.get(n, StringType())) for i, n in enumerate(names)])
        part = spark.read.schema(own).options(**READ_OPTIONS).option("enforceSchema", "true").csv(paths)
        parts.append(part.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]))
    return reduce(DataFrame.unionByName, parts[1:] or parts)
