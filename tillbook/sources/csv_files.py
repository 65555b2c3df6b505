"""Read an export from CSV files of any size, ordered by file path and then by line number.

Spark's multi-line CSV reader uses one task per file. This reader instead scans files once as plain
text, in splits. A line break is inside a quoted field exactly when an odd number of quotes precedes
it, so per-split counts are enough to number all lines and find the few that need reassembling.

The staged data stores each line split on commas, with one column per token. Repeated values can
then be dictionary-encoded, and the tokens of an unquoted line need no further parsing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    right,
    size,
    sort_array,
    split,
    struct,
    when,
)

from tillbook.errors import MissingColumnsError, UnreadableFilesError
from tillbook.functions import csv_text
from tillbook.operators.columns import with_columns_no_inline
from tillbook.operators.sizing import broadcast_if_small
from tillbook.sources import records
from tillbook.sources.schemas import EXPORT_HEADINGS, NULL_VALUES
from tillbook.sources.text_files import TextFiles
from tillbook.storage.scratch import materialize

_SPLIT_KEYS = ["uri", "split"]
# One column per expected header, plus an overflow column for the remainder of a longer line.
_PIECE_COLUMNS = [f"piece_{index}" for index in range(len(EXPORT_HEADINGS) + 1)]


def read_csv_export(
    spark: SparkSession, location: str, null_values: Sequence[str] = NULL_VALUES
) -> DataFrame:
    """Read a CSV file, or all files under a folder, as a single export.

    Each file has its own header and column order. Rows include ``source_file`` and
    ``source_line``, and row IDs are not contiguous.

    Raises:
        UnreadableFilesError: If any file has a missing header, malformed quoting or a record with
            more fields than its header.
    """
    files = TextFiles(spark, location)
    if not files.count:
        raise MissingColumnsError("the export has no files")
    staged_df = materialize(_add_line_and_quote_counts(files.lines), compact=True)
    splits_df = materialize(_compute_split_offsets(staged_df, files))
    lines_df = _add_line_positions(staged_df, splits_df)

    quoting_errors = _collect_first_errors(
        lines_df.filter("NOT is_well_quoted"), records.BROKEN_QUOTING
    )
    # Exclude misquoted files: two stray quotes could merge most of a file into a single record.
    well_quoted_df = lines_df.filter(~col("source_file").isin(list(quoting_errors)))
    assembled_df = materialize(
        _assemble_records(well_quoted_df.filter("is_header OR is_continued"))
    )
    layouts_df = assembled_df.filter("is_header").select(
        "source_file", *_header_layout_columns(col("record"))
    )

    valid_lines_df = _add_line_positions(
        staged_df, materialize(splits_df.join(layouts_df, "source_file"))
    )
    single_line_df = valid_lines_df.filter(
        "NOT (is_header OR is_continued OR is_blank)"
    )
    multiline_df = assembled_df.filter("NOT is_header").join(layouts_df, "source_file")
    widths_df = multiline_df.drop("record").unionByName(
        single_line_df.select(multiline_df.drop("record").columns)
    )
    errors = (
        _collect_first_errors(
            widths_df.filter("width > header_width"), records.LONG_RECORD
        )
        | _find_header_errors(layouts_df, files)
        | quoting_errors
    )
    if errors:
        raise UnreadableFilesError(errors)
    metadata_columns = ["row_id", "source_file", "source_line"]
    columns = [*metadata_columns, "fields", "positions"]
    parsed_df = (
        records.with_fields(multiline_df)
        .select(columns)
        .union(_with_fields(single_line_df).select(columns))
    )
    return records.select_export_columns(parsed_df, metadata_columns, null_values)


def _add_line_and_quote_counts(lines_df: DataFrame) -> DataFrame:
    """Add per-task running counts of preceding physical lines and open quotes.

    The counts are only valid for the splits of a single read, so the result must be materialized.
    Each line with an open quote is exploded into two rows and advances a second counter twice. The
    difference between the counters gives the number of such lines without a window function.
    """
    line = col("text")
    open_quote = col("open_quote")
    tokens = col("pieces")
    record = _strip_carriage_return(line)
    is_plain = ~line.contains('"') & (size(tokens) < len(_PIECE_COLUMNS))

    def has_valid_quoting(starts_in_quotes: bool) -> Column:
        ends_in_quotes = open_quote != starts_in_quotes
        closed_line = when(ends_in_quotes, concat(line, lit('"'))).otherwise(record)
        balanced_line = (
            concat(lit('"'), closed_line) if starts_in_quotes else closed_line
        )
        return ~line.contains('"') | csv_text.is_well_formed(balanced_line)

    return (
        lines_df.withColumn("counter", monotonically_increasing_id())
        .withColumn("open_quote", csv_text.has_open_quote(line))
        .withColumn(
            "is_extra",
            expr("explode(if(open_quote, array(false, true), array(false)))"),
        )
        .withColumn("quote_counter", monotonically_increasing_id() - col("counter"))
        .filter("NOT is_extra")
        .withColumn("pieces", split(record, ",", len(_PIECE_COLUMNS)))
        .withColumns(
            {
                "is_blank": record == "",
                "is_plain": is_plain,
                "width": size(
                    when(is_plain, tokens).otherwise(csv_text.split_fields(record))
                ),
                "fits_outside": has_valid_quoting(starts_in_quotes=False),
                "fits_inside": has_valid_quoting(starts_in_quotes=True),
                "line_end": when(line.endswith("\r"), right(line, lit(1))),
                **{
                    name: get(tokens, index)
                    for index, name in enumerate(_PIECE_COLUMNS)
                },
            }
        )
        .drop("is_extra", "text", "pieces")
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array to staged single-line records."""
    reparsed_fields = csv_text.split_fields(concat_ws(",", *_PIECE_COLUMNS))
    fields = when(col("is_plain"), array(*_PIECE_COLUMNS)).otherwise(reparsed_fields)
    return with_columns_no_inline(lines_df, {"fields": fields})


def _compute_split_offsets(lines_df: DataFrame, files: TextFiles) -> DataFrame:
    """Compute the offsets that map each split's counters to positions in the file and export."""
    split_stats_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.min("counter").alias("first_counter"),
        F.min("quote_counter").alias("first_quote_counter"),
        expr("min(if(is_blank, NULL, counter)) AS first_filled"),
        count("*").alias("lines"),
        count_if("open_quote").alias("open_quotes"),
    )
    # These windows process only one row per split: under a million rows for 100 TB of text.
    export_window = Window.orderBy("source_file", "split")
    file_window = Window.partitionBy("source_file").orderBy("split")

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window) - col(name)

    return split_stats_df.withColumn("source_file", files.path_of(col("uri"))).select(
        *_SPLIT_KEYS,
        "source_file",
        (sum_preceding("lines", export_window) - col("first_counter") + 1).alias(
            "row_shift"
        ),
        (sum_preceding("lines", file_window) - col("first_counter") + 1).alias(
            "line_shift"
        ),
        (sum_preceding("open_quotes", file_window) - col("first_quote_counter")).alias(
            "quote_shift"
        ),
        F.sum("open_quotes")
        .over(Window.partitionBy("source_file"))
        .alias("quotes_in_file"),
        first("first_filled", ignorenulls=True)
        .over(file_window)
        .alias("header_counter"),
    )


def _add_line_positions(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add line positions and quote state. ``is_continued`` lines form one record per ``span``."""
    unclosed_quote = (
        "open_quote AND NOT starts_inside AND quotes_before + 1 = quotes_in_file"
    )
    return lines_df.join(broadcast_if_small(splits_df), _SPLIT_KEYS).selectExpr(
        "*",
        "counter + row_shift AS row_id",
        "counter + line_shift AS source_line",
        "counter <=> header_counter AS is_header",
        "quote_counter + quote_shift AS quotes_before",
        "quotes_before div 2 AS span",
        "quotes_before % 2 = 1 AS starts_inside",
        "starts_inside OR open_quote AS is_continued",
        f"if(starts_inside, fits_inside, fits_outside) AND NOT ({unclosed_quote}) AS is_well_quoted",
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble physical lines into CSV records and count each record's fields."""
    text = concat_ws("", concat_ws(",", *_PIECE_COLUMNS), "line_end").alias("text")
    sorted_lines = sort_array(collect_list(struct("row_id", text)))
    return (
        lines_df.groupBy(
            "source_file", expr("if(is_continued, span, NULL)").alias("span")
        )
        .agg(
            F.min("row_id").alias("row_id"),
            F.min("source_line").alias("source_line"),
            F.max("is_header").alias("is_header"),
            array_join(sorted_lines["text"], "\n").alias("text"),
        )
        .withColumn("record", _strip_carriage_return(col("text")))
        .withColumn("width", size(csv_text.split_fields(col("record"))))
        .drop("span", "text")
    )


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _header_layout_columns(header_record: Column) -> list[Column]:
    header = csv_text.split_fields(header_record)
    expected_headers = EXPORT_HEADINGS.values()
    return [
        size(header).alias("header_width"),
        csv_text.find_header_positions(header, expected_headers).alias("positions"),
    ]


def _collect_first_errors(invalid_df: DataFrame, error_code: str) -> dict[str, str]:
    first_errors_df = invalid_df.groupBy("source_file").agg(F.min("source_line"))
    return {
        file: f"{error_code} on line {line}" for file, line in first_errors_df.collect()
    }


def _find_header_errors(layouts_df: DataFrame, files: TextFiles) -> dict[str, str]:
    """Return an error for each file that lacks a required header or has no header row."""
    if layouts_df.count() < files.count:
        layouts_df = files.listing().join(layouts_df, "source_file", "left")
    invalid_df = layouts_df.filter("positions IS NULL OR array_contains(positions, -1)")
    expected_headers = list(EXPORT_HEADINGS.values())
    return {
        file: f"{records.MISSING_HEADING} "
        f"{[name for i, name in enumerate(expected_headers) if not positions or positions[i] < 0]}"
        for file, positions in invalid_df.select("source_file", "positions").collect()
    }
