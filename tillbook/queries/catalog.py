"""Query registry used by the CLI and tests to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.queries import (
    audits,
    cleaning_steps,
    customers,
    export,
    monthly,
    performance,
    products,
    report_steps,
    streams,
    uploads,
)

TOPICS = (
    monthly,
    export,
    uploads,
    audits,
    performance,
    products,
    customers,
    streams,
    cleaning_steps,
    report_steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
