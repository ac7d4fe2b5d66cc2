"""Exceptions that callers are expected to handle."""

from collections.abc import Sequence


class KerblineError(Exception):
    """Base class for all Kerbline exceptions."""


class SchemaMismatchError(KerblineError):
    """Raised when a write is rejected because its schema does not match the table's."""

    def __init__(self, extra: Sequence[str], retyped: Sequence[str]):
        self.extra = list(extra)
        self.retyped = list(retyped)
        problems = {
            "columns the table lacks": self.extra,
            "columns of another type": self.retyped,
        }
        details = [
            f"{kind}: {', '.join(names)}" for kind, names in problems.items() if names
        ]
        super().__init__(f"Write refused; {'; '.join(details)}")


class NewColumnsError(KerblineError):
    """Raised when a landed file contains new columns that its feed does not allow."""

    def __init__(self, file_path: str, columns: Sequence[str]):
        self.file_path = file_path
        self.columns = list(columns)
        super().__init__(
            f"Load stopped at {file_path}; new columns: {', '.join(columns)}"
        )


class MergeConflictError(KerblineError):
    """Raised when multiple source rows match the same target row in a strict merge."""


class UnknownVersionError(KerblineError):
    """Raised when the requested version or timestamp is not in the table's history."""


class UnsafeRetentionError(KerblineError):
    """Raised when the retention period is below the safe minimum and no override is set."""


class TableBusyError(KerblineError):
    """Raised on an attempt to rewrite a table whose flow is running or has an unfinished batch."""
