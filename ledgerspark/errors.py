"""Exceptions raised when a job rejects its input."""


class LedgerError(Exception):
    """Base class for all input validation errors."""


class MissingColumnsError(LedgerError):
    """A file or DataFrame is missing columns required by the table schema."""


class ConstraintError(LedgerError):
    """Rows violate a key, not-null or length constraint, or fail a strict-mode check."""


class RejectedFileError(LedgerError):
    """An entire input file was rejected because it contains invalid records."""
