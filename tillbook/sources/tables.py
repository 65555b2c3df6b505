"""Readers for the Parquet input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import MissingColumnsError
from tillbook.sinks.store import Store
from tillbook.sources import schemas
from tillbook.storage.files import Folder

IMPORTED_EXPORT_TABLE = "export"


def require_export_columns(export_df: DataFrame) -> None:
    """Raise :class:`MissingColumnsError` unless the table has ``row_id`` and all 15 columns."""
    missing = [
        name
        for name in ("row_id", *schemas.EXPORT_COLUMNS)
        if name not in export_df.columns
    ]
    if missing:
        raise MissingColumnsError(f"the export lacks the columns {missing}")


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read an export as ``row_id``, which defines the row order, and 15 string columns.

    The location is either a Parquet table or a store of imported CSV files. Extra columns are
    ignored; missing columns raise :class:`MissingColumnsError`.
    """
    if Folder(spark, location).is_folder() and (store := Store(spark, location)).has(
        IMPORTED_EXPORT_TABLE
    ):
        export_df = store.read(IMPORTED_EXPORT_TABLE)
    else:
        export_df = spark.read.parquet(str(location))
    require_export_columns(export_df)
    return export_df.selectExpr(
        "bigint(row_id) AS row_id",
        *(f"string({name}) AS {name}" for name in schemas.EXPORT_COLUMNS),
    )


@dataclass(frozen=True)
class Tables:
    """Reader for a directory that stores each input table as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    @property
    def export_location(self) -> str:
        """Path to the order export."""
        return f"{self.data_dir}/pos_export.parquet"

    def export(self) -> DataFrame:
        """Read the raw order export."""
        return read_export(self.spark, self.export_location)

    def uploads(self) -> DataFrame:
        """Read the user-uploaded export files, each with its requested month."""
        return self._read("export_uploads", schemas.UPLOAD_SCHEMA)

    def payments(self) -> DataFrame:
        """Read the raw till payments. Rows with the same ``payment_id`` are duplicates."""
        return self._read("till_payments", schemas.PAYMENT_SCHEMA)

    def targets(self) -> DataFrame:
        """Read the manually entered sales targets by branch, month and channel."""
        return self._read("monthly_targets", schemas.TARGET_SCHEMA)

    def tills(self) -> DataFrame:
        """Read the till-to-shop lookup table."""
        return self._read("shop_tills", schemas.TILL_SCHEMA)

    def categories(self) -> DataFrame:
        """Read the product category hierarchy."""
        return self._read("product_categories", schemas.CATEGORY_SCHEMA)

    def prices(self) -> DataFrame:
        """Read the list price history."""
        return self._read("product_prices", schemas.PRICE_SCHEMA)

    def template_parts(self) -> DataFrame | None:
        """Read the chain's workbook template, one row per XLSX part, or return None if absent."""
        if not Folder(self.spark, self.data_dir).exists("workbook_template.parquet"):
            return None
        return self._read("workbook_template", schemas.TEMPLATE_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")
