"""Sample documents to match target token shares by source, language and topic simultaneously.

Token counts are aggregated per cell, that is, per combination of levels. Iterative proportional
fitting (Deming and Stephan, 1940) then scales the cells' sampling probabilities to each marginal
in turn until convergence. The cells stay distributed, so a marginal can have any cardinality. Only
built-in Spark functions are used.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    least,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillbook.llm.documents import (
    WORD_CHARACTER,
    bind_once,
    doc_id,
    row_key,
    unique_column_name,
    text_or_empty,
    split_words,
)
from tillbook.storage.scratch import materialize

_log = logging.getLogger(__name__)

# Keeps the weight of a cell finite when its target cannot be reached.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True, eq=False)
class Marginal:
    """A document attribute and the target share of sampled tokens for each of its levels.

    ``shares`` are normalised to sum to 1 over the observed levels, and unlisted levels get 0.
    Without ``shares``, a level's share is proportional to its token count raised to ``exponent``:
    1 preserves the corpus distribution and 0 makes it uniform. Null is a separate level.
    """

    name: str
    level: Column
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def weight(self, level: Column, token_count: Column) -> Column:
        """Return the unnormalised share of a level with the given token count."""
        if self.shares is None:
            return F.pow(token_count, self.exponent)
        values = [float(share) for share in self.shares.values()]
        shares = map_from_arrays(lit(list(self.shares)), lit(values))
        return coalesce(try_element_at(shares, level), lit(0.0))


@dataclass(frozen=True, eq=False)
class Mixture:
    """Fitted sampling probabilities: ``cells`` holds ``cell``, ``tokens`` and ``probability``.

    Sampling hashes the seed, id and text, so it is deterministic across runs and task retries, and
    duplicate rows are kept or dropped together. Texts without words are never sampled.
    """

    marginals: Sequence[Marginal]
    cells: DataFrame

    def decisions(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row's ``doc_id``, levels, ``n_tokens``, ``probability`` and ``selected``."""
        docs_with_cell = docs.select(
            doc_id(),
            _cell_key(self.marginals).alias("cell"),
            _tokens().alias("n_tokens"),
            _uniform_hash(seed).alias("draw"),
        )
        probability = coalesce(when(col("n_tokens") > 0, col("probability")), lit(0.0))
        return docs_with_cell.join(self.cells, "cell", "left").select(
            "doc_id",
            *(
                col("cell")[i].alias(marginal.name)
                for i, marginal in enumerate(self.marginals)
            ),
            "n_tokens",
            probability.alias("probability"),
            (col("draw") < probability).alias("selected"),
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the rows selected by :meth:`decisions`, with all their original columns."""
        cell_col = unique_column_name(docs, "cell")
        probability_col = unique_column_name(docs, "probability")
        probabilities = self.cells.select("cell", "probability").toDF(
            cell_col, probability_col
        )
        has_words = text_or_empty().rlike(WORD_CHARACTER)
        return (
            docs.withColumn(cell_col, _cell_key(self.marginals))
            .join(probabilities, cell_col)
            .filter(has_words & (_uniform_hash(seed) < col(probability_col)))
            .drop(cell_col, probability_col)
        )


def fit_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float = 0.5,
    tolerance: float = 1e-3,
    max_sweeps: int = 25,
) -> Mixture:
    """Fit probabilities by raking, to sample ``token_share`` of all words and match the marginals.

    Sampling is without replacement, so probabilities are capped at 1 and other cells compensate. A
    level smaller than its target is sampled in full. If targets conflict, the last marginal takes
    precedence. Fitting stops when a sweep reallocates less than ``tolerance`` of the sampled
    tokens, or with a warning after ``max_sweeps``. Empty input returns a mixture with no cells.
    Columns not referenced by a marginal are ignored.
    """
    if not 0 < token_share <= 1 or not marginals:
        raise ValueError(
            "a mixture needs a marginal and a token_share above 0 and at most 1"
        )
    token_counts = docs.groupBy(_cell_key(marginals).alias("cell")).agg(
        F.sum(_tokens()).alias("tokens")
    )
    nonempty_cells = materialize(token_counts.filter("tokens > 0"))
    budget = token_share * (nonempty_cells.agg(F.sum("tokens")).first()[0] or 0)

    cells = nonempty_cells.withColumn("weight", lit(float(token_share)))
    for axis, marginal in enumerate(marginals):
        targets = _compute_token_targets(nonempty_cells, axis, marginal, budget)
        cells = _with_level(cells, axis).join(targets, "level").drop("level")
    cells = materialize(cells)

    for _ in range(max_sweeps):
        cells = cells.withColumn("drawn_before", _expected_tokens())
        for axis in range(len(marginals)):
            cells = _rake_cells(cells, axis)
        cells = materialize(cells)
        delta = (
            cells.agg(F.sum(F.abs(_expected_tokens() - col("drawn_before")))).first()[0]
            or 0
        )
        if delta <= tolerance * budget:
            break
    else:
        _log.warning("the mixture had not settled after %d sweeps", max_sweeps)
    return Mixture(
        marginals,
        cells.select("cell", "tokens", _sampling_probability().alias("probability")),
    )


def lexical_topic(text: Column, n_topics: int = 8) -> Column:
    """Approximate a topic classifier with the most common hash bucket of a text's long words.

    Texts dominated by the same terms get the same topic id. Ties go to the lower bucket, and texts
    with no word of at least seven letters get null.
    """
    terms = regexp_extract_all(text, lit(r"(?<!\p{L})\p{L}{7,}"), 0)

    def find_most_common(buckets: Column) -> Column:
        bucket_counts = transform(
            sequence(lit(0), lit(n_topics - 1)),
            lambda topic: size(buckets) - size(array_remove(buckets, topic)),
        )
        top_bucket = bind_once(
            bucket_counts, lambda counts: array_position(counts, array_max(counts)) - 1
        )
        return when(size(buckets) > 0, top_bucket)

    return bind_once(
        transform(terms, lambda term: pmod(F.hash(lower(term)), n_topics)),
        find_most_common,
    )


def _compute_token_targets(
    cells: DataFrame, axis: int, marginal: Marginal, budget: float
) -> DataFrame:
    """Return the number of tokens to sample from each ``level`` of one marginal."""
    weight = marginal.weight(col("level")[0], F.sum("tokens"))
    levels = materialize(
        _with_level(cells, axis).groupBy("level").agg(weight.alias("share"))
    )
    total = levels.agg(F.sum("share")).first()[0] or 1.0
    return levels.select(
        "level", (col("share") * (budget / total)).alias(f"target_{axis}")
    )


def _rake_cells(cells: DataFrame, axis: int) -> DataFrame:
    """Scale each level's cell weights by the ratio of its target to its expected token count."""
    cells_with_level = _with_level(cells, axis)
    level_totals = materialize(
        cells_with_level.groupBy("level").agg(F.sum(_expected_tokens()).alias("drawn"))
    )
    ratio = coalesce(try_divide(f"target_{axis}", "drawn"), lit(0.0))
    weight = least(col("weight") * ratio, lit(_MAX_WEIGHT))
    return (
        cells_with_level.join(level_totals, "level")
        .withColumn("weight", weight)
        .drop("level", "drawn")
    )


def _with_level(cells: DataFrame, axis: int) -> DataFrame:
    # A single-element array makes the join key null-safe.
    return cells.withColumn("level", F.slice("cell", axis + 1, 1))


def _cell_key(marginals: Sequence[Marginal]) -> Column:
    return array(*(marginal.level.cast("string") for marginal in marginals))


def _tokens() -> Column:
    return size(split_words(text_or_empty())).cast("long")


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _expected_tokens() -> Column:
    return col("tokens") * _sampling_probability()


def _uniform_hash(seed: int) -> Column:
    """Hash the seed and row key to a uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), row_key()), 11) / float(1 << 53)
