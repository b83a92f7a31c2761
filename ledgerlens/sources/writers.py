"""Writers.  Every writer takes an explicit save mode and lets write errors raise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Options that keep every character: quotes are doubled, spaces and line breaks stay, and
# times carry microseconds and their offset.
EXACT_CSV = {
    "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet, in parallel, optionally partitioned (e.g. by ``fyear``).

    Rows of a partition are brought together first, so that it gets few files."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> str:
    """Write ``df`` as CSV with a header row.  Text is written as it is (no trimming of
    leading or trailing spaces).

    ``single_file`` funnels the rows into one task and is meant for small reports
    only; tables are written by all tasks in parallel.
    """
    out = df.coalesce(1) if single_file else df
    writer = (
        out.write.mode(mode).option("header", header)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_csv_exactly(df: DataFrame, path: str, header: bool = True) -> str:
    """Write ``df`` as CSV from which every value can be read back: NULL as an empty field, an
    empty string as a quoted one, and text with commas, quotes or line breaks quoted."""
    df.write.options(**EXACT_CSV, header=header, nullValue="", emptyValue='""').csv(path)
    return path


def write_labelled_vectors(rows: DataFrame, path: str, label: str = "label", features: str = "features") -> str:
    """Write an array column as lines of its label and ``position:value`` for each value other
    than 0, positions counted from 1 (LIBSVM text)."""
    numbered = F.transform(features, lambda x, i: F.struct(x.alias("x"), (i + 1).alias("i")))
    filled = F.transform(F.filter(numbered, lambda p: p["x"] != 0), lambda p: F.concat_ws(":", p["i"], p["x"]))
    rows.select(F.concat_ws(" ", F.col(label).cast("string"), filled)).write.text(path)
    return path


def write_metrics(metrics: DataFrame, path: str, model_column: str = "model_used", mode: str = "overwrite") -> str:
    """Save one small metrics CSV per model, in one folder per ``model_column`` value."""
    return write_csv(metrics, path, header=True, partition_by=[model_column], mode=mode)
