"""Ingest CSV files into a stored export that all other jobs can use as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.ordered import Ordering, number_rows
from tillbook.sinks.store import Store
from tillbook.sources.csv_files import read_csv_export
from tillbook.sources.schemas import EXPORT_COLUMNS, NULL_VALUES
from tillbook.sources.tables import IMPORTED_EXPORT_TABLE
from tillbook.storage.scratch import scratch_scope


def import_csv(
    spark: SparkSession,
    csv_location: str,
    store_dir: str,
    null_values: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Overwrite the store's export with the records from a CSV file or folder, and return it.

    ``row_id`` is consecutive, starting at 1. ``store_dir`` can then be passed to any job as its
    export location. If a file is unreadable, the run fails and the store is left unchanged.
    """
    store = Store(spark, store_dir)
    with scratch_scope(spark):
        export = read_csv_export(spark, csv_location, null_values)
        numbered = number_rows(export, "position", Ordering.by_id("row_id"))
        store.replace(
            IMPORTED_EXPORT_TABLE,
            numbered.selectExpr("position AS row_id", *EXPORT_COLUMNS),
        )
    store.commit()
    return store.read(IMPORTED_EXPORT_TABLE)
