"""Loading the screening tables from a data folder and deriving the shared inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerlens.operators.integrate import build_panel, merge_enforcement
from ledgerlens.session import run_folder
from ledgerlens.sources.readers import read_parquet, read_table
from ledgerlens.sources.writers import write_parquet

# Columns every statement-level result shows first, in extract order.
STATEMENT_SHOWN = [
    "gvkey", "datadate", "fyear", "indfmt", "consol", "popsrc", "datafmt", "tic", "conm",
    "fyr", "sic", "at", "sale", "ni", "loaded_at",
]
PANEL_SHOWN = STATEMENT_SHOWN + ["eps_avg_ibes", "label"]
ROW_ID = ["gvkey", "fyear", "datafmt", "loaded_at"]


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "firm_statements")


def estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eps_estimates")


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aaer_cases")


def reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aaer_reasons")


def name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aaer_name_links")


def industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sic_industries")


def enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged enforcement table (cases, statement names and case details)."""
    return merge_enforcement(cases(spark, data_dir), name_links(spark, data_dir), reasons(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled panel over every statement row, built lazily."""
    return build_panel(statements(spark, data_dir), enforcement(spark, data_dir), estimates(spark, data_dir))


def delivered(panel: DataFrame) -> list[str]:
    """Columns of ``panel`` as delivered with the statements.  Samples hash these alone: the last
    bits of a mean depend on the order in which it was added up."""
    return [c for c in panel.columns if c != "eps_avg_ibes"]


def written_panel(spark: SparkSession, data_dir: str, where: Column | None = None, columns: Sequence[str] = ()) -> DataFrame:
    """The panel, or the rows and columns asked for, written once below the shared work folder and read back.

    Jobs that read the panel several times (sampling, fitting, scoring) read the
    written table instead of repeating the joins, and a lost executor recomputes from
    the table rather than from the raw inputs."""
    path = f"{run_folder(spark, 'panel')}/panel"
    rows = panel(spark, data_dir)
    if where is not None:
        rows = rows.where(where)
    write_parquet(rows.select(*columns) if columns else rows, path)
    return read_parquet(spark, path)
