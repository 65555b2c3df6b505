"""Small test corpora. All texts, credentials and personal data are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, make_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
LABEL_SCHEMA = "doc_id bigint, toxic int"
# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    *(
        "row_key",
        "ROW_RANK",
        "cell",
        "probability",
        "score",
        "kept",
        "fingerprint",
        "digest",
    ),
    *(
        "block",
        "ids",
        "spans",
        "host",
        "toxic",
        "held_out",
        "n_words",
        "topic",
        "odd.name",
    ),
)


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows; trailing fields are optional."""
    return make_df(spark, rows, SCHEMA)


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = [
        "ba",
        "ko",
        "mi",
        "zu",
        "pre",
        "lä",
        "tor",
        "vi",
        "ne",
        "sha",
        "qui",
        "ro",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def write_corpus(data_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    """Write the documents (with ``CLASHING_COLUMNS`` added) and labels; return the directory."""
    documents = make_arrow_table(rows, SCHEMA)
    for name in CLASHING_COLUMNS:
        documents = documents.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(make_arrow_table(labels, LABEL_SCHEMA), data_dir / "labels.parquet")
    return str(data_dir)


_PASSAGE = generate_text("passage", 70)
_SENSITIVE_TEXT = "\U0001f415 Token = 'abcdefgh12' mail a.b@example.org from 10.0.0.7"
_LONG_TEXT = (
    f"{generate_text('long', 30_000)}\n{_PASSAGE} {'x' * 5_000} {_SENSITIVE_TEXT}"
)

EDGE_CASE_ROWS = [
    (1, f"{generate_text(1, 20)} {_PASSAGE}", "en", "a"),
    (2, None, "en", "a"),
    (3, "", None, "a"),
    (4, " \t\r\n\x0b\x0c", "de", None),
    (5, _LONG_TEXT, "de", "b"),
    *[(6, f"{generate_text(6, 60)} {_SENSITIVE_TEXT}", "en", "b")] * 3,
    (7, generate_text("one", 40), "fr", "a"),
    (7, generate_text("other", 40), "fr", "a"),
    (8, generate_text("one", 40), "en", "b"),
    (9, _LONG_TEXT.replace("mail", "post"), "de", "b"),
    (-(2**63), "ÄRGER Ärger ärger \x00 \x1c \x85", "de", "b"),
    (None, f"{_PASSAGE} {generate_text('no id', 15)}", "en", "a"),
    (None, generate_text("one", 40), None, None),
    (None, None, None, None),
    *[
        (n, f"{generate_text(n, 30)} {'nitwit' * (n % 2)}", "en", "a")
        for n in range(100, 160)
    ],
]
EDGE_CASE_LABELS = [(None, 1), (1, None), (2, 0), (6, 0), (6, 0), (999, 1)]
EDGE_CASE_LABELS += [(n, n % 2) for n in range(100, 160)]
