"""Default query parameters."""

from pyspark.sql import SparkSession

from tillbook.sinks.workbook import assemble_template, load_template
from tillbook.sinks.xlsx import Template
from tillbook.sources.tables import Tables

MONTH = "2021-07"
BRANCH = "Velmora"


def resolve_template(
    spark: SparkSession, data_dir: str, location: str | None
) -> Template | None:
    """Load the XLSX template at ``location``, defaulting to the one in ``data_dir``, if any."""
    if location:
        return load_template(spark, location)
    parts = Tables(spark, data_dir).template_parts()
    return None if parts is None else assemble_template(parts)
