"""Exceptions raised by orderline jobs."""


class OrderlineError(Exception):
    """Base class for this library's exceptions."""


class MissingColumnsError(OrderlineError):
    """An input is missing required columns."""


class MissingTableError(OrderlineError):
    """A table was not found at the given location."""


class MissingSettingError(OrderlineError):
    """A required setting with no safe default was not provided."""


class ControlTotalError(OrderlineError):
    """The data read back does not reconcile with the data written."""


class KeyConstraintError(OrderlineError):
    """A primary key has nulls or duplicates, or a foreign key has no matching row."""


class FailedChecksError(OrderlineError):
    """Validation checks failed and the caller treats failures as fatal."""


class NotConvergedError(OrderlineError):
    """An iterative job reached its iteration limit without converging."""
