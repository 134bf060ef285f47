"""Custom exceptions raised by the library. None of them leaves a table partially written."""


class MolharborError(Exception):
    """Base class for the library's exceptions."""


class IncompleteDateError(MolharborError, ValueError):
    """A load request specifies a day without a month, or a day or month without a year."""


class UnreadableFeedError(MolharborError):
    """A selected file is missing, is corrupt or lacks a required column."""


class StrictLoadError(MolharborError):
    """A strict load encountered input that a non-strict load would have quarantined."""


class KeyViolationError(MolharborError):
    """Rows were not published because of duplicate or null keys."""


class MissingTableError(MolharborError):
    """A job's input table does not exist."""


class WriteConflictError(MolharborError):
    """A write to a table or journal conflicted with a concurrent writer."""


class DatabaseError(MolharborError):
    """A database connection or SQL statement failed."""
