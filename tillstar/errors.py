"""Exceptions that fail a job with an actionable error message."""


class TillstarError(Exception):
    """Base class for all exceptions explicitly raised by this package."""


class MissingInputError(TillstarError):
    """Raised when a job requires data that an upstream step has not written yet."""


class ConstraintError(TillstarError):
    """Raised when a load is rejected for violating the warehouse's key constraints."""


class ConcurrentWriteError(TillstarError):
    """Raised when another job commits to the same table during a write."""
