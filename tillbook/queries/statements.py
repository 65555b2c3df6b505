"""Load each query's DuckDB SQL statement, which reads views named after the input tables.

A ``.sql`` file may start with ``-- uses: a, b``. This prepends the common table expressions (CTEs)
in ``relations/a.sql`` and ``relations/b.sql``, along with their transitive dependencies.
"""

import re
from pathlib import Path

_MODULE_DIR = Path(__file__).parent
_RELATIONS_DIR = _MODULE_DIR / "relations"


def list_statement_files() -> dict[str, Path]:
    """Map query names to SQL file paths, for queries that have a statement."""
    return {
        path.stem: path
        for path in sorted(_MODULE_DIR.glob("*/*.sql"))
        if path.parent != _RELATIONS_DIR
    }


def load_statement(query_name: str) -> str:
    """Load a query's SQL statement, including the CTEs it depends on."""
    return with_relations(list_statement_files()[query_name].read_text("utf-8"))


def with_relations(sql: str) -> str:
    """Prepend the relations a statement depends on as CTEs."""
    relations = _find_referenced_relations(sql)
    if not relations:
        return sql
    return (
        "WITH RECURSIVE\n"
        + ",\n".join(relations.values())
        + f"\nSELECT * FROM (\n{sql})"
    )


def _find_referenced_relations(sql: str) -> dict[str, str]:
    header = re.match(r"-- uses: (.+)", sql)
    relations: dict[str, str] = {}
    for name in header[1].split(", ") if header else ():
        definition = (_RELATIONS_DIR / f"{name}.sql").read_text("utf-8").rstrip()
        relations |= _find_referenced_relations(definition) | {name: definition}
    return relations
