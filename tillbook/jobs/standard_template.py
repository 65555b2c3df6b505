"""Default workbook template, used when no custom template is provided."""

from collections.abc import Sequence

from tillbook.operators.layout import Block
from tillbook.operators.reshape import label_columns
from tillbook.plans.report import APP_TOTAL
from tillbook.rules import APP, CHANNEL_SUFFIXES, GROOMING, PRODUCT, SalesRules
from tillbook.sinks.xlsx import Cells, Formula, Template, cell_address

_MAX_DAYS_IN_MONTH = 31


def build_standard_template(blocks: Sequence[Block], rules: SalesRules) -> Template:
    """Build a template with headers above the blocks, a totals row below, and a target panel."""
    totals_row = max(block.row + block.header for block in blocks) + _MAX_DAYS_IN_MONTH
    cells = {}
    total_refs = {}
    for block in blocks:
        first_row = block.row + block.header
        for column, name in enumerate(block.columns, block.column):
            if not block.header and block.row > 1:
                cells[block.row - 1, column] = _format_heading(name)
            sum_range = f"{cell_address(first_row, column)}:{cell_address(totals_row - 1, column)}"
            cells[totals_row, column] = (
                "Month" if name == "date" else Formula(f"SUM({sum_range})")
            )
            total_refs[name] = cell_address(totals_row, column)
    panel = _build_target_panel(totals_row + 2, total_refs, rules)
    return Template(Template.blank().filled({**cells, **panel}))


def _format_heading(name: str) -> str:
    for channel, suffix in CHANNEL_SUFFIXES.items():
        if name.endswith(suffix):
            name = f"{channel} {name.removesuffix(suffix)}"
    return name.replace("_", " ").capitalize()


def _build_target_panel(
    start_row: int, total_refs: dict[str, str], rules: SalesRules
) -> Cells:
    """Build one row per channel in the layout, with cells for target, sales and attainment."""
    shop_payment_columns = label_columns(rules.shop_payment_types).values()
    sales_columns = {
        channel: [name + CHANNEL_SUFFIXES[channel] for name in shop_payment_columns]
        for channel in (PRODUCT, GROOMING)
    } | {APP: [APP_TOTAL]}
    rows = [("Channel", "Monthly target", "Sales", "Attained")]
    for channel, column_names in sales_columns.items():
        channel_refs = [total_refs[name] for name in column_names if name in total_refs]
        if not channel_refs:
            continue
        row = start_row + len(rows)
        sales = "+".join(channel_refs)
        attainment = f'IF(N(B{row})>0,C{row}/B{row},"")'
        rows.append((channel.capitalize(), None, Formula(sales), Formula(attainment)))
    return {
        (row, column): value
        for row, values in enumerate(rows, start_row)
        for column, value in enumerate(values, 1)
    }
