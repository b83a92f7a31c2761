"""Readers for the input tables and the formats the screening jobs exchange."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.writers import EXACT_CSV


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir`` (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a saved table; a declared schema skips footer inference across files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True) -> DataFrame:
    """Read CSV with a header.  With ``schema`` the types are declared; without, inferred."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, every column as a string, which keeps codes such as
    ``0100`` intact."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_csv_positional(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """Read headerless CSV; columns are ``_c0``, ``_c1`` ... unless ``names`` are given."""
    df = spark.read.option("header", False).csv(path)
    return df.toDF(*names) if names else df


def read_csv_exactly(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV as :func:`write_csv_exactly` writes it, with the names and types of ``schema``.

    With a header, columns are found by name, in whatever order all files have them; others
    are left out.  Without one, fields are named by position.  An empty field is NULL and a
    quoted empty one an empty string.  A value of the wrong type is an error.

    Files are split among tasks unless some record spans lines, which one look at the quotes
    of every line tells: such files are read by one task each."""
    open_quote = F.length("value") - F.length(F.translate("value", '"', ""))
    spans_lines = not spark.read.option("lineSep", "\n").text(path).where(open_quote % 2 == 1).isEmpty()
    # What stands for NULL while reading must be no text that a file can hold.
    reader = spark.read.options(**EXACT_CSV, mode="FAILFAST", multiLine=spans_lines, nullValue=uuid.uuid4().hex, emptyValue="")
    if not header:
        return reader.schema(schema).csv(path)
    names = spark.read.options(**EXACT_CSV, header=True).csv(path).columns
    if missing := set(schema.names) - set(names):
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    types = {f.name: f.dataType for f in schema}
    found = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
    return reader.options(header=True, enforceSchema=False).schema(found).csv(path).select(*schema.names)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read labelled sparse vectors (``label``, ``features``) in LIBSVM text format."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def from_local(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """Turn a small literal list of rows (or a small pandas frame) into a table."""
    return spark.createDataFrame(rows, schema)
