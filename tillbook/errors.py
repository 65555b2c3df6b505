"""Exceptions raised when a job fails because of its input or environment."""

from collections.abc import Mapping


class TillbookError(Exception):
    """Base class for errors that an operator can act on."""


class MissingColumnsError(TillbookError, ValueError):
    """An export is missing required columns."""


class UnreadableFilesError(TillbookError, ValueError):
    """CSV files in an export cannot be read. ``faults`` maps each file to its error."""

    def __init__(self, faults: Mapping[str, str]) -> None:
        self.faults = dict(sorted(faults.items()))
        super().__init__(
            "; ".join(f"{file} has {error}" for file, error in self.faults.items())
        )


class RejectedRowsError(TillbookError, ValueError):
    """A run encountered rejected rows that it is not allowed to skip."""


class ConcurrentWriteError(TillbookError, RuntimeError):
    """Another run committed to the same store first."""
