"""Exceptions raised by milepost jobs."""


class MilepostError(Exception):
    """Base class for all errors that the library raises explicitly."""


class InvalidRequestError(MilepostError, ValueError):
    """A parameter specifies an invalid term, run, mode or anchor."""


class SchemaMismatchError(MilepostError):
    """A source table is missing, lacks a declared column, or has a column of the wrong type."""


class DuplicateKeyError(MilepostError):
    """Rows being written to a keyed table contain a duplicate key."""


class LoadRejectedError(MilepostError):
    """A load file has a line that is invalid for the target table, or a copy is missing rows."""


class StorageError(MilepostError):
    """A stored table or the shared scratch directory is missing, or a commit failed."""
