"""Exceptions raised when a job's inputs fail validation, before processing starts."""


class UsageError(Exception):
    """The job's arguments or inputs are invalid; the message explains what to change."""


class MissingInputError(UsageError, FileNotFoundError):
    """A required table, file, model or report does not exist."""


class SchemaError(UsageError, ValueError):
    """An input exists but lacks the required columns, rows or shape."""


class UnknownPresetError(UsageError, ValueError):
    """The job does not support the requested preset name."""
