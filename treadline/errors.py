"""User-facing exceptions for actionable job failures."""


class MissingInputError(RuntimeError):
    """Raised when a required table, model or training dataset is missing or incomplete."""


class IntegrityError(RuntimeError):
    """Raised when output tables are inconsistent with each other."""


class ClosedReplayError(IntegrityError):
    """Raised when a recording has late-arriving messages for a period that a replay has already published."""
