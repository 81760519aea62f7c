"""Loading the input tables by name, with schema validation and flag normalisation."""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealgrid.sources.schemas import INT_FLAGS, SCHEMAS, TEXT_FLAGS
from dealgrid.sources.storage import folder_state


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or holds it under another type."""


def _text_flag(col: Column) -> Column:
    """A boolean flag as 'true'/'false' text; NULL stays NULL."""
    return F.when(col, F.lit("true")).when(~col, F.lit("false"))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check `df` against the declared schema of table `name` and return it in that schema.

    Flags are accepted in either stored form (0/1 or boolean, 'true'/'false' or boolean) and zone-aware
    timestamps are read as zone-less; any other missing or mistyped column raises `SchemaMismatch`.
    Extra columns are dropped so every query sees the declared columns only.
    """
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    int_flags = INT_FLAGS.get(name, ())
    text_flags = TEXT_FLAGS.get(name, ())
    problems: list[str] = []
    out: list[Column] = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
            continue
        got = actual[field.name]
        col = F.col(field.name)
        if got == field.dataType:
            out.append(col)
        elif field.name in int_flags and isinstance(got, (T.BooleanType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            out.append(col.cast("int").alias(field.name))
        elif field.name in text_flags and isinstance(got, T.BooleanType):
            out.append(_text_flag(col).alias(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType) and isinstance(got, T.TimestampType):
            out.append(F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(field.name))
        else:
            problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*out)


# How the files of a table store its columns, by table and state of its folders: footers are read once.
_LAYOUTS: dict[tuple[str, str], dict[str, list[str]]] = {}
_LAYOUTS_LIMIT = 1024


def file_layouts(spark: SparkSession, files: list[str], columns: list[str]) -> dict[str, list[str]]:
    """The Parquet files by how they store `columns`; the footers are read on the executors.

    Spark takes a folder's columns and types from one of its files, so every file must be asked.
    """

    def ask(batches):
        import pandas as pd
        import pyarrow as pa
        from pyarrow import fs, parquet

        for batch in batches:
            rows = []
            for path in batch["path"]:
                try:
                    store, name = fs.FileSystem.from_uri(path)
                except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
                    rows.append((path, None))  # a store that only Spark reads
                    continue
                with store.open_input_file(name) as file:
                    schema = parquet.ParquetFile(file).schema
                leaves = [schema.column(i) for i in range(len(schema.names))]
                kinds = [f"{x.path} {x.physical_type} {x.logical_type}" for x in leaves if x.path.split(".")[0] in columns]
                rows.append((path, "\n".join(sorted(kinds))))
            yield pd.DataFrame(rows, columns=["path", "layout"])

    def ask_spark(path: str) -> str:
        return "\n".join(sorted(f"{f.name} {f.dataType.simpleString()}" for f in spark.read.parquet(unquote(path)).schema if f.name in columns))

    paths = spark.createDataFrame([(file,) for file in files], "path string").repartition(min(len(files), 200))
    answers = {row["path"]: row["layout"] for row in paths.mapInPandas(ask, "path string, layout string").collect()}
    unread = [path for path, layout in answers.items() if layout is None]
    with ThreadPoolExecutor(max_workers=16) as pool:
        answers.update(zip(unread, pool.map(ask_spark, unread)))
    layouts: dict[str, list[str]] = {}
    for path, layout in sorted(answers.items()):
        layouts.setdefault(layout, []).append(path)
    return layouts


def read_layouts(spark: SparkSession, path: str, name: str) -> list[DataFrame]:
    """The Parquet files at `path`, one DataFrame for each way in which they store the columns of table `name`."""
    found = spark.read.parquet(path)
    files = found.inputFiles()
    if len(files) < 2:
        return [found]
    key = (name, folder_state(spark, files))
    if key not in _LAYOUTS:
        if len(_LAYOUTS) >= _LAYOUTS_LIMIT:
            _LAYOUTS.clear()
        _LAYOUTS[key] = file_layouts(spark, files, SCHEMAS[name].names)
    layouts = list(_LAYOUTS[key].values())
    if len(layouts) == 1:
        return [found]
    return [spark.read.option("basePath", path).parquet(*map(unquote, alike)) for alike in layouts]


def read_conformed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The Parquet files at `path` in the declared schema of table `name`, though they may store a flag or time differently.

    A column that any of the files lacks, or holds under a type that can't be read, raises `SchemaMismatch`.
    """
    parts, problems = [], []
    for files in read_layouts(spark, path, name):
        try:
            parts.append(conform(files, name))
        except SchemaMismatch as mismatch:
            problems.append(f"{mismatch} (in {files.inputFiles()[0]})")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return reduce(DataFrame.unionByName, parts)


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under `data_dir`: `<name>.parquet` (a file or a folder of files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` and conform it to its declared schema.

    A table folder that holds no files yet reads as an empty table of the declared schema; a
    missing table still fails.
    """
    path = table_path(data_dir, name)
    try:
        return read_conformed(spark, path, name)
    except AnalysisException:
        return conform(spark.read.schema(SCHEMAS[name]).parquet(path), name)


class Tables:
    """Named input tables of one data folder, read lazily and validated on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def validate(self, names: Iterable[str]) -> None:
        """Conform every named table now, so a bad input fails before any output is written."""
        for name in names:
            self[name]
