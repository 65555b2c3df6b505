"""Render DataFrames of cells as XLSX workbooks, one per branch, on the executors."""

import posixpath
import sys
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from tillbook.errors import TillbookError
from tillbook.operators.sizing import repartition_for_compute
from tillbook.sinks import xlsx
from tillbook.sinks.branch_files import (
    DEFAULT_PREFIX,
    WORKBOOK_SUFFIX,
    BranchFiles,
    branch_file_name,
    with_file_key,
)
from tillbook.sinks.xlsx import SHEET_NAME, CellValue, Template, build_zip_archive
from tillbook.storage.files import Folder

# Limit the template size because it is sent to every executor.
MAX_TEMPLATE_BYTES = 16 * 1024 * 1024

_CELL_COLUMNS = ["row_idx", "col_idx", "num_value", "text_value"]
# Maximum number of cell runs or archives held as Python objects at a time.
_ROWS_PER_BATCH = 64

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)


def load_template(
    spark: SparkSession, location: str, sheet_name: str = SHEET_NAME
) -> Template:
    """Load an XLSX template and validate that it contains the given sheet."""
    parent, name = posixpath.split(str(location))
    folder = Folder(spark, parent or ".")
    if folder.size(name) > MAX_TEMPLATE_BYTES:
        raise TillbookError(f"{location} is larger than {MAX_TEMPLATE_BYTES} bytes")
    return _parse_template(folder.read(name), location, sheet_name)


def assemble_template(parts_df: DataFrame, sheet_name: str = SHEET_NAME) -> Template:
    """Build a template from the ``xml_text`` with the highest ``part_id`` per ``part_name``."""
    if (
        parts_df.selectExpr("sum(octet_length(xml_text))").first()[0] or 0
    ) > MAX_TEMPLATE_BYTES:
        raise TillbookError(f"the template is larger than {MAX_TEMPLATE_BYTES} bytes")
    files = {row.part_name: row.xml_text.encode() for row in sorted(parts_df.collect())}
    return _parse_template(build_zip_archive(files), "the table of parts", sheet_name)


def write_branch_workbooks(
    cells_df: DataFrame, files: BranchFiles, template: Template
) -> list[str]:
    """Write one workbook per ``branch`` from the template and return the file names."""

    def render_workbook(sheet: pa.Table) -> pa.Table:
        content = template.filled(
            dict(_iter_cell_values(*sheet.select(_CELL_COLUMNS).columns))
        )
        file_key = sheet["file_key"][0].as_py()
        return pa.table(
            {"file_key": [file_key], "content": [content.removesuffix(b"\0")]}
        )

    cells_by_file = repartition_for_compute(
        with_file_key(cells_df), "file_key"
    ).groupBy("file_key")
    workbooks_df = cells_by_file.applyInArrow(
        render_workbook, "file_key string, content binary"
    )
    # Spark has no binary file writer, but its text writer copies bytes verbatim and appends a line
    # separator. A NUL separator restores the ZIP archive's trailing zero byte, stripped above.
    writer = workbooks_df.selectExpr("file_key", "string(content)").write.format("text")
    return files.publish(writer.option("lineSep", "\0"), cells_df)


def build_workbook_archives(
    cells_df: DataFrame, key: str, template: Template, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Build a ZIP ``archive`` of branch workbooks per bigint key, with their names in ``files``.

    The input does not need to be sorted. Consecutive cells of the same sheet (a run) are packed
    into a single row before the shuffle and sort.
    """

    def iter_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for key_value, runs in groupby(_unpack_cell_runs(batches, key), itemgetter(0)):
            workbooks = {
                file_name: template.filled(
                    dict(chain.from_iterable(map(itemgetter(2), sheet_runs)))
                )
                for file_name, sheet_runs in groupby(runs, itemgetter(1))
            }
            # Workbooks are already compressed.
            archive = build_zip_archive(workbooks, method=zipfile.ZIP_STORED)
            yield {key: key_value, "files": list(workbooks), "archive": archive}

    def iter_archive_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        field_types = {
            key: pa.int64(),
            "files": pa.list_(pa.string()),
            "archive": pa.binary(),
        }
        rows = iter_archives(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, pa.schema(field_types))

    schema_df = cells_df.select(
        key, "branch", *(array(name).alias(name) for name in _CELL_COLUMNS)
    )
    runs_df = cells_df.select(*schema_df.columns).mapInArrow(
        _pack_cell_runs, schema_df.schema.toNullable()
    )
    partitioned_df = repartition_for_compute(
        runs_df.withColumn("file", branch_file_name(prefix, WORKBOOK_SUFFIX)), key
    )
    return partitioned_df.sortWithinPartitions(key, "file").mapInArrow(
        iter_archive_batches, f"{key} bigint, files array<string>, archive binary"
    )


def _parse_template(content: bytes, source: str, sheet_name: str) -> Template:
    try:
        return Template(content, sheet_name)
    except (KeyError, zipfile.BadZipFile) as error:
        raise TillbookError(
            f"{source} is no workbook with a sheet {sheet_name}"
        ) from error


def _pack_cell_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive cells with the same key (the first two columns) into one row of arrays."""
    for batch in filter(len, batches):
        key_columns = batch.columns[:2]
        key_changed = pc.or_(
            *(pc.not_equal(column[1:], column[:-1]) for column in key_columns)
        )
        boundaries = np.flatnonzero(
            np.r_[True, np.asarray(key_changed.fill_null(True)), True]
        )
        offsets = pa.array(boundaries, pa.int32())
        run_keys = [column.take(offsets[:-1]) for column in key_columns]
        arrays = [
            pa.ListArray.from_arrays(offsets, batch[name]) for name in _CELL_COLUMNS
        ]
        yield pa.record_batch([*run_keys, *arrays], names=batch.schema.names)


def _unpack_cell_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, str, list]]:
    """Yield the key value, file name and ``(position, value)`` pairs of each run."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            runs = batch.slice(start, _ROWS_PER_BATCH)
            values = _iter_cell_values(
                *(runs[name].flatten() for name in _CELL_COLUMNS)
            )
            sizes = runs["row_idx"].value_lengths().to_pylist()
            for key_value, file_name, size in zip(
                runs[key].to_pylist(), runs["file"].to_pylist(), sizes
            ):
                yield key_value, file_name, list(islice(values, size))


def _iter_cell_values(
    *cell_columns: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[tuple[int, int], CellValue]]:
    """Iterate over ``((row, column), value)`` pairs, using the text where the number is null."""
    rows, columns, numbers, texts = cell_columns
    values = np.where(
        numbers.is_valid(), np.asarray(numbers), np.asarray(texts, dtype=object)
    )
    positions = zip(np.asarray(rows).tolist(), np.asarray(columns).tolist())
    return zip(positions, values.tolist())
