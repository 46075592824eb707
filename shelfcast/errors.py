"""Exceptions that callers can handle separately from Spark errors."""


class DataError(ValueError):
    """Raised when data violates a constraint that a job depends on. Not retryable."""
