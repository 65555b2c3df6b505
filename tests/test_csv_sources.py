"""Tests for reading CSV exports from uploads and files. The malformed files are synthetic."""

import csv
import datetime as dt
import random
from pathlib import Path

import pytest

from tests.builders import to_csv, make_df, make_line, make_order, collect_sorted_rows
from tillbook.errors import UnreadableFilesError
from tillbook.jobs.csv_import import import_csv
from tillbook.sources.csv_files import read_csv_export
from tillbook.sources.schemas import EXPORT_COLUMNS, UPLOAD_SCHEMA
from tillbook.sources.tables import read_export
from tillbook.sources.uploads import scan_uploads, find_unreadable_uploads
from tillbook.storage.scratch import scratch_location, scratch_scope

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
VALID_CSV = to_csv([make_order("o1"), make_line()])
MALFORMED_CSV_CASES = {
    '"cut off\nmore': "broken_quoting",
    'in"side,in"side': "broken_quoting",
    '"closed"early': "broken_quoting",
    'stray"\nstray"': "broken_quoting",
    "," * 15: "long_record",
    '"two\nlines"' + "," * 15: "long_record",
}


def random_rows(seed, count):
    rng = random.Random(seed)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        "\U0001f415",
    ]

    def generate_value():
        return "".join(rng.choices(fragments, k=rng.randrange(4))) or None

    return [{name: generate_value() for name in EXPORT_COLUMNS} for _ in range(count)]


def make_csv_variants(rows):
    """Split rows into three valid CSVs that vary in BOM, column layout, quoting and line endings."""
    reordered_columns = ["Extra", *reversed(EXPORT_COLUMNS)]
    return [
        BYTE_ORDER_MARK + to_csv(rows[:50]),
        "\r\n"
        + to_csv(rows[50:51], reordered_columns, "\r\n", csv.QUOTE_ALL)
        + "\r\n\n",
        to_csv(rows[51:], reordered_columns, "\r\n").removesuffix("\r\n"),
    ]


def make_uploads_df(spark, texts):
    rows = [
        (n, dt.datetime(2021, 8, 1), "f.csv", "JUL", "2021", t)
        for n, t in enumerate(texts)
    ]
    return make_df(spark, rows, UPLOAD_SCHEMA)


def write_files(directory, texts):
    for name, text in texts.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def collect_export_rows(df, *order_by):
    return [
        row.asDict() for row in df.orderBy(*order_by).select(*EXPORT_COLUMNS).collect()
    ]


def test_uploads_round_trip(spark):
    rows = random_rows(1, 120)
    parsed_df = scan_uploads(make_uploads_df(spark, make_csv_variants(rows)))
    assert collect_export_rows(parsed_df, "upload_id", "record_no") == rows


def test_parses_large_upload_with_long_field(spark):
    rows = [make_line(product_name='say "hi",\n' * 50_000), *[make_line()] * 20_000]
    assert scan_uploads(make_uploads_df(spark, [to_csv(rows)])).selectExpr(
        "count(*)", "max(length(product_name))"
    ).first() == (20_001, 500_000)


def test_null_values_are_configurable_and_short_records_are_padded(spark):
    uploads = make_uploads_df(spark, [to_csv([]) + '"NA",-, NA\n""\n'])
    columns = ("record_no", "external_id", "pos_name", "order_date", "subtotal")
    null_row = (2, None, None, None, None)
    assert collect_sorted_rows(scan_uploads(uploads), *columns) == [
        (1, None, "-", " NA", None),
        null_row,
    ]
    assert collect_sorted_rows(scan_uploads(uploads, ["-"]), *columns) == [
        (1, "NA", None, " NA", None),
        null_row,
    ]


def test_unreadable_uploads_are_reported_without_blocking_valid_uploads(spark):
    expected_errors = {
        VALID_CSV + bad_record: error
        for bad_record, error in MALFORMED_CSV_CASES.items()
    }
    expected_errors |= {
        None: "no_text",
        "": "missing_heading",
        VALID_CSV[1:]: "missing_heading",
    }
    uploads = make_uploads_df(spark, [*expected_errors, VALID_CSV])
    error_rows = collect_sorted_rows(
        find_unreadable_uploads(uploads), "upload_id", "fault", "missing_headings"
    )
    assert [error for _, error, _ in error_rows] == list(expected_errors.values())
    assert error_rows[-1][2] == ["External ID"]
    assert (
        collect_sorted_rows(scan_uploads(uploads), "upload_id")
        == [(len(expected_errors),)] * 2
    )


def test_row_order_is_preserved_when_partitions_split_quoted_fields(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 700})
    rows = random_rows(2, 120)
    names = ["a b.csv", "a!b.csv", "a+c%41.csv"]
    export = read_csv_export(
        spark, write_files(tmp_path, dict(zip(names, make_csv_variants(rows))))
    )
    assert collect_export_rows(export, "row_id") == rows


def test_field_with_over_a_million_lines_round_trips(spark, tmp_path):
    rows = [make_order("a", product_name="\n" * 1_000_100), make_line("24")]
    export = read_csv_export(spark, write_files(tmp_path, {"long.csv": to_csv(rows)}))
    assert collect_export_rows(export, "row_id") == [
        dict.fromkeys(EXPORT_COLUMNS) | row for row in rows
    ]


def test_reads_hidden_csv_files_and_skips_hadoop_artifacts(spark, tmp_path):
    names = [".1.csv", "2.csv", "_3 %.csv", "_in/4.csv", "_k=5.csv", "deep/er/_6.csv"]
    hadoop_artifacts = dict.fromkeys(
        ["_SUCCESS", ".gone.csv.crc", "_temporary/0/part.csv"], "no export"
    )
    source_dir = write_files(
        tmp_path,
        {name: to_csv([make_order(name)]) for name in names} | hadoop_artifacts,
    )
    actual = collect_sorted_rows(
        read_csv_export(spark, source_dir), "row_id", "external_id", "source_file"
    )
    assert [row[1:] for row in actual] == [
        (name, f"file:{source_dir}/{name}") for name in names
    ]
    assert collect_sorted_rows(
        read_csv_export(spark, f"{source_dir}/.1.csv"), "external_id"
    ) == [(".1.csv",)]


def test_exception_lists_every_unreadable_file_with_its_error(spark, tmp_path):
    expected_errors = {
        VALID_CSV + bad_record: f"{error} on line 4"
        for bad_record, error in MALFORMED_CSV_CASES.items()
    }
    expected_errors[VALID_CSV.replace("Status", "State")] = "missing_heading ['Status']"
    expected_errors[""] = "missing_heading ['External ID', "
    texts = {
        f"{n:02d}.csv": text
        for n, text in enumerate([*expected_errors, *expected_errors, VALID_CSV])
    }
    with pytest.raises(UnreadableFilesError) as exc_info:
        read_csv_export(spark, write_files(tmp_path, texts))
    assert len(exc_info.value.faults) == 2 * len(expected_errors)
    for file, error in exc_info.value.faults.items():
        assert error.startswith(expected_errors[texts[file[-6:]]]) and file in str(
            exc_info.value
        )


def test_import_overwrites_stored_export_unless_a_file_is_unreadable(spark, tmp_path):
    rows = [*random_rows(3, 60), dict.fromkeys(EXPORT_COLUMNS)]
    source_dir = tmp_path / "in"
    store_dir = tmp_path / "store"
    import_csv(spark, write_files(source_dir, {"0.csv": VALID_CSV}), store_dir)
    texts = {f"{n}.csv": text for n, text in enumerate(make_csv_variants(rows))}
    import_csv(spark, write_files(source_dir, texts), store_dir)
    with pytest.raises(UnreadableFilesError):
        import_csv(spark, write_files(source_dir, {"9.csv": "junk"}), store_dir)
    stored_df = read_export(spark, store_dir)
    assert collect_export_rows(stored_df, "row_id") == rows
    assert collect_sorted_rows(stored_df, "row_id") == [(n,) for n in range(1, 62)]


def test_scratch_parquet_is_much_smaller_than_source_csv(spark, tmp_path):
    text = to_csv([make_order(f"o{n}") for n in range(50_000)])
    with scratch_scope(spark):
        assert (
            read_csv_export(spark, write_files(tmp_path, {"a.csv": text})).count()
            == 50_000
        )
        scratch_dir = Path(
            scratch_location(spark, "unused").removeprefix("file:")
        ).parent
        stored_bytes = sum(
            file.stat().st_size for file in scratch_dir.rglob("*.parquet")
        )
    assert 0 < stored_bytes < len(text) / 20


def test_scratch_parquet_dictionary_encodes_low_cardinality_columns(spark, tmp_path):
    rng = random.Random(4)
    # With 16 synthetic values per column, each field carries 4 bits of entropy.
    values_by_column = {
        name: [rng.randbytes(3).hex() for _ in range(16)] for name in EXPORT_COLUMNS
    }
    rows = [
        {name: rng.choice(values) for name, values in values_by_column.items()}
        for _ in range(20_000)
    ]
    with scratch_scope(spark):
        export = read_csv_export(spark, write_files(tmp_path, {"a.csv": to_csv(rows)}))
        assert collect_export_rows(export, "row_id") == rows
        scratch_dir = Path(
            scratch_location(spark, "unused").removeprefix("file:")
        ).parent
        stored_bytes = sum(
            file.stat().st_size for file in scratch_dir.rglob("*.parquet")
        )
    assert 0 < stored_bytes < len(rows) * len(EXPORT_COLUMNS)


def test_parses_short_records_extra_columns_and_embedded_commas(spark, tmp_path):
    rows = [
        make_order("a"),
        make_line(product_name="x\r\n" + "," * 40 + "\r\n,y,\nz"),
        make_line(None),
    ]
    extra_columns = [f"Extra {n}" for n in range(20)]
    layouts = [[*extra_columns[:count], *EXPORT_COLUMNS] for count in (0, 1, 2, 20)]
    texts = {
        f"{n}.csv": to_csv(rows, columns, "\r\n") for n, columns in enumerate(layouts)
    }
    texts["short.csv"] = to_csv([]) + "b,\r\n"
    expected = [*rows * len(layouts), {"external_id": "b"}]
    actual = collect_export_rows(
        read_csv_export(spark, write_files(tmp_path, texts)), "row_id"
    )
    assert actual == [dict.fromkeys(EXPORT_COLUMNS) | row for row in expected]
