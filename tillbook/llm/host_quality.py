"""Document-level quality rules and host-level filtering.

If most of a host's documents are low quality, all of them are rejected. Failure rates of small
hosts are noisy, so each is shrunk towards a beta prior fitted to all hosts. Only built-in Spark
functions are used, and text metrics are computed map-side, without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_pop,
    when,
)

from tillbook.llm.documents import (
    WORD_CHARACTER,
    bind_once,
    doc_id,
    text_or_empty,
    split_words,
)
from tillbook.storage.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_DOCUMENTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document and host thresholds. Percentages are relative to a document's word or line count."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 25
    max_duplicate_line_percent: int = 50
    max_mean_word_length: int = 40
    max_host_failure_rate: float = 0.5

    def failures(self) -> Column:
        """Return an array of the failed rule names for each row of text metrics."""
        n_words = col("n_words")
        conditions = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_duplicate_line_percent * col("n_lines"),
            "long_words": col("word_chars") > self.max_mean_word_length * n_words,
        }
        return array_compact(
            array(*(when(cond, name) for name, cond in conditions.items()))
        )


def evaluate_documents(
    docs: DataFrame, address: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``host``, text metrics, ``failed_rules``, host status and ``kept``.

    ``address`` names the column containing a URL or hostname. A document is kept if it passes all
    rules and ``host_rejected`` is false. Null text is treated as empty and fails as too short. Rows
    without a host are evaluated on their text alone. Duplicate rows each count towards their host
    and each produce an output row. Other columns are ignored, and empty input returns no rows.
    """
    docs_with_host = docs.select(
        doc_id(), extract_host(col(address)).alias("host"), text_or_empty()
    )
    metrics = docs_with_host.select(
        "doc_id", "host", inline(array(compute_text_metrics(col("text"))))
    )
    doc_results = materialize(metrics).withColumn("failed_rules", rules.failures())
    # Both join sides are materialized, which lets Spark split a large host's skewed partition.
    host_results = evaluate_hosts(doc_results, rules.max_host_failure_rate)
    is_rejected = coalesce("host_rejected", lit(False))
    return doc_results.join(host_results, "host", "left").select(
        *doc_results.columns,
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
        ((size("failed_rules") == 0) & ~is_rejected).alias("kept"),
    )


def evaluate_hosts(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return the counts, smoothed ``host_failure_rate`` and ``host_rejected`` for each ``host``.

    The rate is the posterior mean. A host exactly at ``max_failure_rate`` is not rejected.
    """
    hosts = materialize(
        doc_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("failures") + alpha) / (col("documents") + (alpha + beta))
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates using the method of moments.

    Hosts are weighted equally so the largest cannot dominate the prior. The sampling variance
    expected from the hosts' ``documents`` counts is subtracted first.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_DOCUMENTS
    if mean is None:
        return min_strength / 2, min_strength / 2
    strength = max_strength
    if 0 < mean < 1 and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def extract_host(address: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, stripping ``www.`` or ``m.``."""
    pattern = (
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:(?:www|m)\.(?=[^/]*\.))?([^/:?#]*)"
    )
    return nullif(regexp_extract(lower(trim(address)), pattern, 1), lit(""))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by repeated n-grams of ``REPEAT_WINDOW`` words, including their first occurrences.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW,
                bind_once(_word_ngrams(words), _count_words_in_repeated_ngrams),
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)
    )
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            lines_with_words, lambda lines: build_metrics(words, lines)
        ),
    )


def _word_ngrams(words: Column) -> Column:
    """Build word n-grams by indexing, since a slice inside a lambda copies the whole array."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    return transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW))),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words in repeated n-grams, sorting to find duplicates in subquadratic time."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        repeated = F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.window == get(sorted_ngrams, i - 1).window)
            | (ngram.window == get(sorted_ngrams, i + 1).window),
        )
        return sort_array(repeated.start)

    def count_covered_words(starts: Column) -> Column:
        # The last start has no successor, and least() ignores the resulting null.
        new_word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    indexed = transform(
        windows, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind_once(
            bind_once(sort_array(indexed), find_repeated_starts), count_covered_words
        )
    )
