"""Exceptions that let a scheduler distinguish input errors from Spark failures."""


class MissingInputError(RuntimeError):
    """Raised when a required upstream table, layer or training set is missing."""


class DuplicateKeyError(RuntimeError):
    """Raised when a load would introduce a duplicate key into a keyed table."""
