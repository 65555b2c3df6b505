"""Generate the monthly report from an order export, with one output file per branch.

Every entry point fails if the export is missing a column, quarantines rejected rows under
``<output_dir>/_quarantine``, and overwrites the output of previous runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.quarantine import publish_quarantine
from tillbook.jobs.standard_template import build_standard_template
from tillbook.operators.calendar import Period
from tillbook.operators.layout import Block
from tillbook.plans.lines import classify_export, rejected_rows
from tillbook.plans.report import SHEET_LAYOUT, DailyReport, build_report_digest
from tillbook.rules import DEFAULT_RULES, SalesRules
from tillbook.sinks import branch_files
from tillbook.sinks.branch_files import DEFAULT_PREFIX, BranchFiles
from tillbook.sinks.store import Store
from tillbook.sinks.workbook import write_branch_workbooks
from tillbook.sinks.xlsx import Template
from tillbook.sources.csv_files import read_csv_export
from tillbook.sources.schemas import NULL_VALUES
from tillbook.sources.tables import read_export
from tillbook.storage.scratch import materialize

# Supported output formats for branch files.
TABLE = "table"
CELLS = "cells"
WORKBOOK = "workbook"
FORMS = (TABLE, CELLS, WORKBOOK)

_SUFFIXES = {
    TABLE: branch_files.TABLE_SUFFIX,
    CELLS: branch_files.CELLS_SUFFIX,
    WORKBOOK: branch_files.WORKBOOK_SUFFIX,
}


@dataclass(frozen=True)
class ReportOptions:
    """Options for generating a report.

    Attributes:
        form: Output format: ``table`` (CSV, one row per day), ``cells`` (CSV, one row per sheet
            cell) or ``workbook`` (XLSX).
        branch: Report only this branch, leaving other branches' files unchanged. The app
            columns are still derived from the full export.
        legacy: Reproduce the legacy tool's zero values; see :class:`DailyReport`.
        strict: Fail on a rejected row or an unreadable file instead of skipping it.
        rules: Business rules used to classify sales.
        layout: Column positions on the sheet.
        template: Custom workbook template. Defaults to a basic one with totals and targets.
    """

    form: str = TABLE
    branch: str | None = None
    legacy: bool = False
    strict: bool = False
    rules: SalesRules = DEFAULT_RULES
    layout: Sequence[Block] = SHEET_LAYOUT
    template: Template | None = None

    def __post_init__(self) -> None:
        if self.form not in FORMS:
            raise ValueError(
                f"the form of a report is one of {FORMS}, not {self.form!r}"
            )


DEFAULT_OPTIONS = ReportOptions()


@dataclass(frozen=True)
class ReportRun:
    """The generated report and the names of its files in the output folder."""

    report: DailyReport
    files: list[str]


def write_report(
    spark: SparkSession,
    export_location: str,
    output_dir: str,
    year_month: str,
    prefix: str = DEFAULT_PREFIX,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> ReportRun:
    """Write the report for one month (``YYYY-MM``) of a stored export to ``<prefix><branch>``."""
    period = Period.month(year_month)
    return _write_report_files(
        read_export(spark, export_location), output_dir, period, prefix, options
    )


def write_report_from_csv(
    spark: SparkSession,
    csv_location: str,
    output_dir: str,
    year_month: str,
    prefix: str = DEFAULT_PREFIX,
    options: ReportOptions = DEFAULT_OPTIONS,
    null_words: Sequence[str] = NULL_VALUES,
) -> ReportRun:
    """Write the same report as :func:`write_report` from a CSV file or folder.

    Quarantined rows include their source file and line number. An unreadable file fails the run
    before any output is modified.
    """
    period = Period.month(year_month)
    export = read_csv_export(spark, csv_location, null_words)
    return _write_report_files(export, output_dir, period, prefix, options)


def get_quarantine_store(spark: SparkSession, output_dir: str) -> Store:
    """Return the store of rows rejected by the latest report run in ``output_dir``."""
    return Store(spark, f"{output_dir}/_quarantine")


def _write_report_files(
    export: DataFrame,
    output_dir: str,
    period: Period,
    prefix: str,
    options: ReportOptions,
) -> ReportRun:
    digest = materialize(
        build_report_digest(classify_export(export, options.rules), period)
    )
    store = get_quarantine_store(export.sparkSession, output_dir)
    publish_quarantine(store, rejected_rows(digest), export, strict=options.strict)

    sales = digest.filter("reason IS NULL")
    report = DailyReport(
        sales, period, options.rules, branch=options.branch, legacy=options.legacy
    )
    sink = BranchFiles(
        output_dir, prefix, _SUFFIXES[options.form], options.branch is None
    )
    if options.form == TABLE:
        files = sink.write_csv(report.table(), ["date"])
    elif options.form == CELLS:
        files = sink.write_csv(report.cells(options.layout), ["row_idx", "col_idx"])
    else:
        blocks = report.blocks(options.layout)
        template = options.template or build_standard_template(blocks, options.rules)
        files = write_branch_workbooks(report.cells(blocks), sink, template)
    return ReportRun(report, files)
