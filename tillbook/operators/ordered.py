"""Running computations over sequences too long for one task.

A plain window sends a whole sequence to one task. Here the sequence is cut into blocks. Each
block is scanned by its own window and also reduced, before any shuffle, to a one-row summary. The
summaries form a much shorter sequence, which is scanned in the same way to find what each block
inherits from all earlier ones. The rows are shuffled once, and the inherited values join them on
the partitioning that they already have.

With blocks the input is read twice, so it should be a stored table or cheap to derive from one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, ifnull, lit, shiftright

from tillbook.operators.columns import quoted
from tillbook.storage.scratch import materialize

# A block spans 2^14 ids, and the two levels of groups above it 2^32 and 2^50. Whatever the ids
# are, a window then holds at most 16,384 rows or 262,144 summaries.
ID_BLOCK_BITS = 14
ID_GROUP_BITS = (50, 32)

# Bitmaps of this size hold about 350 million ids that lie close together.
LARGEST_BITMAP_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Ordering:
    """How rows form sequences, and where a sequence may be cut.

    Attributes:
        by: Non-null columns that order a sequence without ties.
        blocks: Integer expressions, coarsest first. Compared in that order, they must never
            decrease along the sequence. Without any, each sequence is scanned by one task.
        within: Columns that tell sequences apart. With blocks they must not be null.
        id_column: The integer column that alone orders all rows, if there is one.
    """

    by: Sequence[str]
    blocks: Sequence[Column] = ()
    within: Sequence[str] = ()
    id_column: str | None = None

    @classmethod
    def by_id(cls, name: str) -> "Ordering":
        """All rows as one sequence, by a unique integer column that may have any gaps."""
        levels = (*ID_GROUP_BITS, ID_BLOCK_BITS)
        return cls(
            [name], [shiftright(quoted(name), bits) for bits in levels], id_column=name
        )


@dataclass(frozen=True)
class _ScanOperator:
    """An associative operation as SQL templates: in a window, over a group, and on two values."""

    running: str
    whole: str
    combined: str


_LAST = _ScanOperator(
    running="last({value}, true)",
    whole="max_by({value}, if({value} IS NULL, NULL, {position}))",
    combined="coalesce({later}, {earlier})",
)
_SUM = _ScanOperator(
    running="sum({value})",
    whole="sum({value})",
    combined="coalesce({earlier} + {later}, {later}, {earlier})",
)


def forward_fill(
    rows: DataFrame, names: Sequence[str], ordering: Ordering
) -> DataFrame:
    """Replace each null in the named columns by the nearest earlier value of its column."""
    return _scan(rows, names, ordering, _LAST, "CURRENT ROW")


def lag_ignore_nulls(
    rows: DataFrame, names: Sequence[str], ordering: Ordering
) -> DataFrame:
    """Replace each value in the named columns by the nearest non-null one on an earlier row."""
    return _scan(rows, names, ordering, _LAST, "1 PRECEDING")


def running_sum(rows: DataFrame, names: Sequence[str], ordering: Ordering) -> DataFrame:
    """Replace each value in the named columns by the sum up to and including its row."""
    return _scan(rows, names, ordering, _SUM, "CURRENT ROW")


def number_rows(rows: DataFrame, name: str, ordering: Ordering) -> DataFrame:
    """Add each row's place in its sequence, counted from 1 without gaps.

    The place of a unique id is the number of ids up to it. That is looked up in bitmaps of the ids,
    so the rows are not shuffled. They are scanned like any other sequence if the bitmaps are too
    large to broadcast, or if an id is null or repeated.
    """
    if ordering.id_column:
        row_id = f"bigint({quoted(ordering.id_column)})"
        bitmaps = materialize(_id_bitmaps(rows, row_id))
        suitable = f"bool_and(_is_unique) AND sum(_bytes) <= {LARGEST_BITMAP_BYTES}"
        if bitmaps.selectExpr(suitable).first()[0]:
            return _number_by_bitmaps(rows, name, row_id, bitmaps)
    return running_sum(rows.withColumn(name, lit(1)), [name], ordering)


def _id_bitmaps(rows: DataFrame, row_id: str) -> DataFrame:
    """One row for each ``_span`` of 64 words of 64 ids that holds any id.

    ``_used`` marks the words that hold one. Only these are listed in ``_bits``, and in ``_before``
    with the number of ids in the span's earlier words.
    """
    words = rows.groupBy(expr(f"shiftright({row_id}, 6) AS word")).agg(
        expr(f"{_bitmap_agg_sql(row_id)} AS bits"), count("*").alias("ids")
    )
    in_span = Window.partitionBy("_span").orderBy("word")
    return (
        words.withColumn("_span", shiftright("word", 6))
        .withColumn(
            "before", (F.sum("ids").over(in_span) - col("ids")).try_cast("short")
        )
        .groupBy("_span")
        .agg(
            expr(f"{_bitmap_agg_sql('word')} AS _used"),
            expr("sum(ids) AS _ids"),
            expr("bool_and(ids <=> bit_count(bits)) AS _is_unique"),
            expr("100 + 10 * count(*) AS _bytes"),
            expr("sort_array(collect_list(struct(word, bits, before))) AS words"),
        )
        .withColumns({"_bits": col("words.bits"), "_before": col("words.before")})
        .drop("words")
    )


def _number_by_bitmaps(
    rows: DataFrame, name: str, row_id: str, bitmaps: DataFrame
) -> DataFrame:
    ends = running_sum(
        bitmaps.withColumn("_end", col("_ids")), ["_end"], Ordering.by_id("_span")
    )
    spans = ends.selectExpr(
        "_span", "_end - _ids AS _start", "_used", "_bits", "_before"
    )
    at = _bitmap_rank_sql("_used", f"shiftright({row_id}, 6)") + " - 1"
    place = f"_start + _before[{at}] + " + _bitmap_rank_sql(f"_bits[{at}]", row_id)
    return (
        rows.join(broadcast(spans), expr(f"shiftright({row_id}, 12) = _span"), "left")
        .withColumn(name, expr(place))
        .drop(*spans.columns)
    )


def _bitmap_agg_sql(value: str) -> str:
    """SQL for a group's word in which each value sets the bit of its remainder by 64."""
    return f"bit_or(shiftleft(1L, int({value} & 63)))"


def _bitmap_rank_sql(bitmap: str, value: str) -> str:
    """SQL for the number of bits that are set in a word, up to and including a value's own."""
    return f"bit_count(shiftleft({bitmap}, 63 - int({value} & 63)))"


def _scan(
    rows: DataFrame,
    names: Sequence[str],
    ordering: Ordering,
    fold: _ScanOperator,
    frame_end: str,
) -> DataFrame:
    # Keys that cannot be null get no inferred filters, so all levels share one summary shuffle.
    levels = {
        f"_block_{depth}": ifnull(block, lit(0))
        for depth, block in enumerate(ordering.blocks)
    }
    blocked = rows.withColumns(levels)
    scanned = _scan_level(
        blocked, names, ordering.within, [*levels], ordering.by, fold, frame_end
    )
    return scanned.selectExpr(*map(quoted, rows.columns))


def _scan_level(
    rows: DataFrame,
    names: Sequence[str],
    within: Sequence[str],
    levels: Sequence[str],
    by: Sequence[str],
    fold: _ScanOperator,
    frame_end: str,
) -> DataFrame:
    keys = [*within, *reversed(levels)]
    values = [quoted(name) for name in names]
    others = [quoted(name) for name in rows.columns if name not in names]
    order = ", ".join(map(quoted, by))
    partition = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    window = (
        f"{partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    )
    local = rows.selectExpr(
        *others,
        *(f"{fold.running.format(value=v)} OVER ({window}) AS {v}" for v in values),
    )
    if not levels:
        return local

    position = order if len(by) == 1 else f"struct({order})"
    summaries = rows.groupBy(*map(quoted, keys)).agg(
        *(
            expr(f"{fold.whole.format(value=v, position=position)} AS {v}")
            for v in values
        )
    )
    earlier = [f"_earlier_{index}" for index in range(len(names))]
    inherited = _scan_level(
        summaries, names, within, levels[:-1], levels[-1:], fold, "1 PRECEDING"
    )
    return local.join(inherited.toDF(*keys, *earlier), keys, "left").selectExpr(
        *others,
        *(
            f"{fold.combined.format(earlier=e, later=v)} AS {v}"
            for e, v in zip(earlier, values)
        ),
    )
