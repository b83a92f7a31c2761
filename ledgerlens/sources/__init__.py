"""Table schemas, readers, writers and validating ingest jobs."""

from ledgerlens.sources.readers import (
    from_local,
    read_csv,
    read_csv_exactly,
    read_csv_positional,
    read_csv_strings,
    read_libsvm,
    read_parquet,
    read_table,
    table_path,
)
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.writers import write_csv, write_csv_exactly, write_labelled_vectors, write_metrics, write_parquet

__all__ = [
    "SCHEMAS",
    "from_local",
    "read_csv",
    "read_csv_exactly",
    "read_csv_positional",
    "read_csv_strings",
    "read_libsvm",
    "read_parquet",
    "read_table",
    "table_path",
    "write_csv",
    "write_csv_exactly",
    "write_labelled_vectors",
    "write_metrics",
    "write_parquet",
]
