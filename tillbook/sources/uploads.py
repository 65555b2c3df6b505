"""Parse uploaded export files, each stored in the ``csv_text`` column of a single row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tillbook.functions import csv_text
from tillbook.operators.columns import with_columns_no_inline
from tillbook.operators.ordered import Ordering
from tillbook.sources import records
from tillbook.sources.schemas import EXPORT_HEADINGS, NULL_VALUES

# Each file is a single column value, so it already fits in one task. A window partitioned by
# upload is no larger than that and does not need to be split into blocks.
FILE_ORDERING = Ordering(by=["record_no"], within=["upload_id"])


def parse_uploads(
    uploads_df: DataFrame,
    null_values: Sequence[str] = NULL_VALUES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse uploads into file metadata and records in a single pass, without a shuffle.

    Every upload gets a metadata row with ``record_no`` 0, whose ``file`` struct holds
    ``file_name``, ``fault`` (if unreadable), ``missing_headings`` and ``record_count``. Valid
    uploads also get one row per record with the 15 export columns. Columns are matched by header,
    so their order may vary between files. ``keep`` lists extra upload columns to pass through.
    """
    upload_columns = ["upload_id", *keep]
    valid_records = when(isnull("fault"), csv_text.split_records(col("text")))
    file_metadata = expr(
        "struct(file_name, fault, missing_headings, bigint(size(records) - 1) AS record_count)"
    )
    parsed_df = (
        with_columns_no_inline(
            _inspect_uploads(uploads_df), {"records": ifnull(valid_records, lit([""]))}
        )
        .withColumn("file", file_metadata)
        .select(
            *upload_columns,
            "positions",
            "file",
            posexplode("records").alias("record_no", "record")
        )
        .withColumns(
            {
                "record_no": expr("bigint(record_no)"),
                "file": expr("if(record_no = 0, file, NULL)"),
                "record": expr("if(record_no = 0, NULL, record)"),
            }
        )
        .transform(records.with_fields)
    )
    return records.select_export_columns(
        parsed_df, [*upload_columns, "record_no", "file"], null_values
    )


def select_data_records(parsed_df: DataFrame) -> DataFrame:
    """Return the data records from the output of :func:`parse_uploads`."""
    return parsed_df.filter("record_no > 0").drop("file")


def select_invalid_files(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid uploads with their error codes and any missing headers."""
    invalid_df = parsed_df.filter("file.fault IS NOT NULL")
    return invalid_df.select(
        "upload_id", "file.file_name", "file.fault", "file.missing_headings"
    )


def scan_uploads(
    uploads_df: DataFrame,
    null_values: Sequence[str] = NULL_VALUES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the records of all valid uploads: ``upload_id``, ``record_no`` and the 15 columns."""
    return select_data_records(parse_uploads(uploads_df, null_values, keep))


def find_unreadable_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the same rows as :func:`select_invalid_files` without parsing the data records."""
    errors = when(isnotnull("fault"), array(struct("fault", "missing_headings")))
    return _inspect_uploads(uploads_df).select("upload_id", "file_name", inline(errors))


def _inspect_uploads(uploads_df: DataFrame) -> DataFrame:
    expected_headers = list(EXPORT_HEADINGS.values())
    text, header = col("text"), col("header")
    error_code = (
        when(text.isNull(), records.NO_TEXT)
        .when(size("missing_headings") > 0, records.MISSING_HEADING)
        .when(csv_text.is_well_formed(text, size(header)), None)
        .when(csv_text.is_well_formed(text), records.LONG_RECORD)
        .otherwise(records.BROKEN_QUOTING)
    )
    return (
        uploads_df.withColumn("text", csv_text.strip_byte_order_mark(col("csv_text")))
        .withColumn("header", csv_text.first_record(text))
        .withColumn("header", csv_text.split_fields(header))
        .withColumns(
            {
                "positions": csv_text.find_header_positions(header, expected_headers),
                "missing_headings": csv_text.missing_headings(header, expected_headers),
            }
        )
        .withColumn("fault", error_code)
    )
