"""Incrementally update sales totals from a growing export without rereading processed rows.

The store tracks a ``row_id`` high-water mark and the forward-fill state. Both are committed
atomically with the totals, so reruns and restarts never double-count rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillbook.functions.dates import month_key
from tillbook.jobs.quarantine import QUARANTINE
from tillbook.operators.columns import sums
from tillbook.plans.cleaning import get_forward_fill_state
from tillbook.plans.lines import (
    CLASSIFICATION_FIELDS,
    classify_export,
    rejected_rows,
    with_raw_text,
)
from tillbook.plans.totals import TOTALS_KEYS
from tillbook.rules import DEFAULT_RULES, MEASURES, SalesRules
from tillbook.sinks.store import Store, get_distinct_partitions
from tillbook.sources.tables import require_export_columns
from tillbook.storage.scratch import materialize, scratch_scope

TOTALS = "totals"
CHANGED_MONTHS = "changed_months"


def update_totals(
    export: DataFrame, store_dir: str, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Add unprocessed rows to the totals and return the branch-months that changed.

    ``export`` may include processed rows; the scan filters them out by ``row_id``. The changed
    branch-months are stored as a table until the next run so their sheets can be regenerated.
    """
    spark = export.sparkSession
    store = Store(spark, store_dir)
    with scratch_scope(spark):
        add_new_rows(store, export, TOTALS_KEYS, rules)
    store.commit()
    return store.read(CHANGED_MONTHS)


def read_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the stored totals, including the ``line_count`` for each group."""
    return Store(spark, store_dir).read(TOTALS)


def add_new_rows(
    store: Store,
    export: DataFrame,
    group_keys: Sequence[str],
    rules: SalesRules = DEFAULT_RULES,
) -> None:
    """Stage the aggregates, rejects and progress for the new rows. The caller must commit.

    ``group_keys`` must include ``branch`` and ``date``. Only months with new lines are rewritten.
    """
    require_export_columns(export)
    last_row_id = store.progress.get("last_row_id")
    fill_state = store.progress.get("inherited", {})
    new_rows = (
        export if last_row_id is None else export.filter(col("row_id") > last_row_id)
    )

    digest = materialize(
        _classify_new_rows(new_rows, last_row_id, fill_state, rules)
        .filter("exclusion IS NULL")
        .groupBy(
            *group_keys,
            "reason",
            expr("if(reason IS NULL, NULL, row_id)").alias("row_id")
        )
        .agg(count("*").alias("line_count"), *sums(MEASURES))
    )
    store.append(QUARANTINE, with_raw_text(rejected_rows(digest), new_rows))

    deltas = digest.filter("reason IS NULL").drop("reason", "row_id")
    month = month_key(col("date"))
    store.replace(
        CHANGED_MONTHS, deltas.select("branch", month.alias("year_month")).distinct()
    )
    store.accumulate(
        TOTALS, deltas, group_keys, month, get_distinct_partitions(deltas, month)
    )

    (max_row_id,) = new_rows.agg(F.max("row_id")).first()
    if max_row_id is not None:
        fill_state |= get_forward_fill_state(
            new_rows, CLASSIFICATION_FIELDS, max_row_id
        )
        store.progress.update(last_row_id=max_row_id, inherited=fill_state)


def _classify_new_rows(
    new_rows: DataFrame,
    last_row_id: int | None,
    fill_state: Mapping[str, str],
    rules: SalesRules,
) -> DataFrame:
    """Classify new rows, prepending a temporary seed row to restore the forward-fill state."""
    if not fill_state:
        return classify_export(new_rows, rules)
    seed_values = {"row_id": last_row_id, "subtotal": "0", **fill_state}
    seed_row = new_rows.sparkSession.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in seed_values.items())
    )
    classified = classify_export(
        new_rows.unionByName(seed_row, allowMissingColumns=True), rules
    )
    return classified.filter(col("row_id") > last_row_id)
