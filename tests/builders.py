"""Builders for small test inputs. All names, orders and payments are synthetic."""

import csv
import io
import itertools
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import schemas
from tillbook.sources.schemas import EXPORT_COLUMNS, EXPORT_HEADINGS

TABLE_SCHEMAS = {
    "pos_export": schemas.EXPORT_SCHEMA,
    "export_uploads": schemas.UPLOAD_SCHEMA,
    "till_payments": schemas.PAYMENT_SCHEMA,
    "monthly_targets": schemas.TARGET_SCHEMA,
    "shop_tills": schemas.TILL_SCHEMA,
    "product_categories": schemas.CATEGORY_SCHEMA,
    "product_prices": schemas.PRICE_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,3)": pa.decimal128(15, 3),
}
_file_counter = itertools.count()


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_export(path: Path, rows: Iterable[dict]) -> str:
    pq.write_table(make_arrow_table(rows, schemas.EXPORT_SCHEMA), path)
    return str(path)


def write_stream_file(
    input_dir: Path, rows: Iterable[dict | tuple], schema: str
) -> None:
    """Write a new Parquet file to a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), input_dir / f"{next(_file_counter)}.parquet"
    )


def make_line(subtotal: str | None = "5", **fields: str | None) -> dict:
    """Build an export row for an additional line item of an order."""
    defaults = {"product_name": "Treats", "product_category": "Food", "quantity": "1"}
    return {**defaults, "unit_price": subtotal, "subtotal": subtotal, **fields}


def make_order(
    external_id: str, subtotal: str | None = "5", **fields: str | None
) -> dict:
    """Build an export row with an order's header fields and first line item."""
    header = {
        "external_id": external_id,
        "pos_name": "North Till 1",
        "order_date": "2021-07-01 10:00:00",
        "status": "Posted",
        "customer": "Customer A",
        "salesperson": "Clerk 1",
        "journal": "Cash Drawer",
    }
    return make_line(subtotal, **{**header, **fields})


def add_row_ids(rows: Iterable[dict], start: int = 1) -> list[dict]:
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, start)]


def to_csv(
    rows: Iterable[dict],
    columns: Sequence[str] = EXPORT_COLUMNS,
    line_end: str = "\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(EXPORT_HEADINGS.get(name, name) for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()
