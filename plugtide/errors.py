"""Exceptions for invalid data, as opposed to Spark or cluster failures."""


class DataError(ValueError):
    """Raised when the input violates a validation rule that the job was asked to enforce."""
