"""Feature preparation: filling, imputation, encoding, normalisation, vectors, PCA."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import FLOATING, INTEGRAL, field_types, zero_filled
from ledgerlens.sources.schemas import STATEMENT_ITEMS


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL and NaN become 0 in numeric columns; text, dates and timestamps are untouched.
    Column order and types are kept."""
    types = field_types(df)
    targets = set(columns) if columns is not None else {
        c for c, t in types.items() if isinstance(t, FLOATING + INTEGRAL) or isinstance(t, T.DecimalType)
    }
    out = []
    for c, t in types.items():
        col = F.col(f"`{c}`")
        if c in targets and isinstance(t, FLOATING):
            out.append(F.coalesce(F.nanvl(col, F.lit(0.0)), F.lit(0.0)).cast(t).alias(c))
        elif c in targets and isinstance(t, T.NumericType):
            out.append(F.coalesce(col, F.lit(0).cast(t)).alias(c))
        else:
            out.append(col)
    return df.select(*out)


def impute_mean(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), suffix: str = "_imputed") -> DataFrame:
    """Replace missing values (NULL, NaN) by the column mean over the present values,
    as doubles named ``<column><suffix>``; NULL for a column with no present value.
    The means are one aggregate, evaluated once as a scalar subquery."""
    present = {c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in columns}
    means = df.agg(F.struct(*[F.avg(present[c]).alias(f"m{i}") for i, c in enumerate(columns)])).scalar()
    # The subquery is attached once; its fields are then ordinary column reads.
    with_means = df.withColumn("_means", means)
    return with_means.select(
        *[F.col(f"`{k}`") for k in keep],
        *[F.coalesce(present[c], F.col(f"_means.m{i}")).alias(f"{c}{suffix}") for i, c in enumerate(columns)],
    )


def category_index(df: DataFrame, column: str) -> DataFrame:
    """Categories numbered from the most frequent (0) down; ties by value ascending.
    Returns (value, index, categories) with one row per distinct value."""
    freq = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ordering = Window.orderBy(F.desc("_n"), F.asc(column))
    return freq.select(
        column,
        (F.row_number().over(ordering) - 1).cast("int").alias("_index"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("_k"),
    )


def one_hot(df: DataFrame, column: str, index_out: str | None = None, vector_out: str | None = None) -> DataFrame:
    """Index a categorical column by frequency and encode it as an indicator array of
    length k-1 (the last category is all zeros)."""
    index_out = index_out or f"{column}_index"
    vector_out = vector_out or f"{column}_vector"
    cats = category_index(df, column)
    joined = df.join(cats, df[column].eqNullSafe(cats[column]), "left").drop(cats[column])
    vec = F.transform(
        F.array_repeat(F.lit(0.0), F.col("_k") - 1), lambda x, i: F.when(i == F.col("_index"), 1.0).otherwise(0.0)
    )
    return joined.withColumn(index_out, F.col("_index")).withColumn(vector_out, vec).drop("_index", "_k")


def item_array(columns: Sequence[str]):
    """Array of the given items with NULL and NaN as 0.0."""
    return F.array(*[zero_filled(c) for c in columns])


def l1_normalize(df: DataFrame, array_col: str, out: str) -> DataFrame:
    """Divide a vector by the sum of its absolute values (Spark ML ``Normalizer``, p=1);
    a zero vector stays zero."""
    vec = df.withColumn("_vec", array_to_vector(F.col(array_col)))
    normed = Normalizer(inputCol="_vec", outputCol="_norm", p=1.0).transform(vec)
    return normed.withColumn(out, vector_to_array(F.col("_norm"))).drop("_vec", "_norm")


def feature_columns(df: DataFrame, exclude: Sequence[str] = ("rea",)) -> list[str]:
    """The accounting items present in ``df``, in table order, without ``exclude``.
    Keys, labels and derived columns (such as the consensus) are never features."""
    items = set(STATEMENT_ITEMS) - set(exclude)
    return [c for c in df.columns if c in items]


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Pack zero-filled numeric columns into one ML vector (``VectorAssembler``)."""
    filled = fill_zero(df, list(columns))
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep").transform(filled)
