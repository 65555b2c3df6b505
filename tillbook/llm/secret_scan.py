"""Secret scanning for standalone and multi-part credentials.

Keys and passwords with a distinctive format are strong matches and are reported on their own.
Usernames, addresses and random-looking strings are too common for that. These weak matches are
reported only when an interval join finds a complementary match nearby in the same scope (a
paragraph or config file section). Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillbook.llm.documents import bind_once, row_key, text_or_empty
from tillbook.storage.scratch import materialize


@dataclass(frozen=True)
class CredentialPattern:
    """Detection rule for one kind of credential component.

    A match of ``pattern`` is valid if it also contains a match of the ``accepted`` regex. Texts
    containing none of the ``markers`` cannot match and are skipped. A kind with ``complements`` is
    weak: it requires a nearby match of one of those kinds.
    """

    name: str
    pattern: str
    accepted: str = ""
    markers: tuple[str, ...] = ("",)
    complements: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_NAME_START = "(?i)(?<![a-z])"
_URL_USER = r"[^\s/@:]{1,64}"
_URL_LOGIN = r"[^\s/@]{1,256}"
_SCHEME = "[a-z][a-z0-9+]{1,15}://"
_HOST_PREFIX = (
    f"(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:{_SCHEME})?"
    f"|{_SCHEME}|(?<=@)(?<=://{_URL_LOGIN}@)"
)
_HOST = "[a-z0-9._-]*[a-z0-9]"
_IP_ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"

KINDS = (
    CredentialPattern(
        "assign",
        f"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        accepted=f"^[A-Za-z_]+{_ASSIGNMENT}{_VALUE}{{8}}",
        markers=(":", "="),
    ),
    CredentialPattern("access", "AKIA[A-Z0-9]{12,}", markers=("AKIA",)),
    CredentialPattern("hex", "[0-9a-f]{32,}"),
    CredentialPattern(
        "passphrase",
        rf"""{_NAME_START}(?:pass(?:word|wd|phrase)?|pwd|secret|token|auth|key){_ASSIGNMENT}"""
        rf"""[^\s"',;]{{4,}}|(?<=:)(?<=://{_URL_USER}:){_URL_LOGIN}(?=@)""",
        markers=(":", "="),
        complements=("access", "account", "endpoint"),
    ),
    CredentialPattern(
        "opaque",
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}",
        accepted="^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
        complements=("access", "account"),
    ),
    CredentialPattern(
        "account",
        f"{_NAME_START}(?:user(?:_?name|_?id)?|login|uid|(?:client|app|account|key)[_-]?s?id)"
        f"{_ASSIGNMENT}[A-Za-z0-9._@-]{{2,}}|(?<=://){_URL_USER}(?=:{_URL_LOGIN}@)",
        markers=(":", "="),
        complements=("assign", "hex", "passphrase", "opaque"),
    ),
    CredentialPattern(
        "endpoint",
        f"{_NAME_START}(?:(?:{_HOST_PREFIX})(?!{_SCHEME}|{_URL_LOGIN}@){_HOST}|{_IP_ADDRESS})"
        "(?::[0-9]{1,5})?",
        complements=("assign", "access", "passphrase"),
    ),
)
STRONG_KINDS = tuple(kind.name for kind in KINDS if not kind.complements)

# A scope ends before an empty line, a [section] heading or a YAML document marker.
_SCOPE_END = CredentialPattern("scope_end", r"\n(?=[\t\r ]*\n|\[|---)", markers=("\n",))


def find_secrets(docs: DataFrame, reach: int = 256) -> DataFrame:
    """Return each row's ``doc_id`` and credential ``spans``, an array of ``(kind, start, end)``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by ``KINDS`` order. Complementary matches must not overlap and must be at most ``reach``
    characters apart. Weak matches contained in a strong match are dropped.

    Null or empty texts have no spans. Duplicate rows and rows with a null or shared id each get
    the spans of their own text. Other columns are ignored, and empty input returns no rows.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    texts = docs.select(row_key(), text_or_empty())
    doc_matches = materialize(
        texts.select("row_key", _extract_all_matches(col("text")).alias("matches"))
    )
    matches = materialize(_locate_matches(doc_matches))
    findings = matches.filter(col("kind").isin(*STRONG_KINDS)).unionByName(
        _linked(matches, reach)
    )

    order = array_position(lit([kind.name for kind in KINDS]), col("kind"))
    sorted_spans = sort_array(
        collect_list(struct("start", order.alias("order"), "kind", "end"))
    )
    spans = transform(
        sorted_spans, lambda span: struct(span.kind, span.start, span.end)
    )
    spans_by_row = findings.groupBy("row_key").agg(spans.alias("spans"))
    return doc_matches.join(materialize(spans_by_row), "row_key", "left").select(
        "row_key.doc_id",
        coalesce("spans", array())
        .cast("array<struct<kind: string, start: long, end: long>>")
        .alias("spans"),
    )


def _extract_all_matches(text: Column) -> Column:
    """Extract matches of every kind, plus scope boundaries if there are multiple matches to link."""
    return bind_once(
        concat(*(_extract_matches(text, kind) for kind in KINDS)),
        lambda matches: when(
            size(matches) > 1, concat(matches, _extract_matches(text, _SCOPE_END))
        ).otherwise(matches),
    )


def _extract_matches(text: Column, kind: CredentialPattern) -> Column:
    """Extract matches of one kind, with each end offset relative to the previous match's end."""

    def build_struct(match: Column, gap: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("length"),
            match.rlike(kind.accepted).alias("accepted"),
        )

    def with_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(matches, gaps, build_struct)).otherwise(
            array()
        )

    has_marker = reduce(or_, (text.contains(marker) for marker in kind.markers))
    return bind_once(
        when(has_marker, regexp_extract_all(text, lit(kind.pattern), 0)), with_offsets
    )


def _locate_matches(doc_matches: DataFrame) -> DataFrame:
    """Return one row per accepted match in each distinct document, with its scope and offsets."""
    kind_window = Window.partitionBy("row_key", "kind").orderBy("place")
    doc_window = Window.partitionBy("row_key").orderBy("start")
    is_scope_end = col("kind") == _SCOPE_END.name
    return (
        doc_matches.filter(size("matches") > 0)
        .dropDuplicates(["row_key"])
        .select("row_key", posexplode("matches").alias("place", "match"))
        .select("row_key", "place", "match.*")
        .withColumn("end", F.sum("advance").over(kind_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_scope_end).over(doc_window))
        .filter(col("accepted") & ~is_scope_end)
        .select("row_key", "scope", "kind", "start", "end")
    )


def _linked(matches: DataFrame, reach: int) -> DataFrame:
    """Return weak matches that have a complement within ``reach`` and are not inside a strong match.

    The interval join uses bins of width ``reach``, so each match is compared only with nearby
    matches, regardless of how many the document contains.
    """

    def explode_bins(df: DataFrame, lower: Column, upper: Column) -> DataFrame:
        bins = sequence(floor(lower / reach), floor(upper / reach))
        return df.withColumn("bin", explode(bins))

    start, end = col("start"), col("end")
    binned_matches = explode_bins(matches, start, end).alias("other")
    same_bin = expr(
        "weak.row_key = other.row_key AND weak.scope = other.scope AND weak.bin = other.bin"
    )
    is_covered = col("other.kind").isin(*STRONG_KINDS) & expr(
        "other.start <= weak.start AND other.end >= weak.end"
    )
    gap = expr("greatest(other.start - weak.end, weak.start - other.end)")
    is_complement = reduce(
        or_,
        (
            (col("weak.kind") == kind.name) & col("other.kind").isin(*kind.complements)
            for kind in KINDS
            if kind.complements
        ),
    )
    weak = explode_bins(
        matches.filter(~col("kind").isin(*STRONG_KINDS)), start, start
    ).alias("weak")
    uncovered = weak.join(binned_matches, same_bin & is_covered, "left_anti").drop(
        "bin"
    )
    return (
        explode_bins(uncovered, start - reach, end + reach)
        .alias("weak")
        .join(
            binned_matches,
            same_bin & is_complement & gap.between(0, reach),
            "left_semi",
        )
        .drop("bin")
        .distinct()
    )
