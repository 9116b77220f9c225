"""Exceptions raised explicitly by jobs, as opposed to errors raised by Spark."""


class TripDataError(Exception):
    """Base class for job errors. The CLI prints these without a traceback."""


class MissingInput(TripDataError):
    """A required file or table is missing or incomplete."""


class SchemaConflictError(TripDataError):
    """Columns cannot be merged into a single schema."""


class LayoutConflictError(TripDataError):
    """An existing table belongs to another job, and appending to it would hide or double-count its rows."""


class CountMismatchError(TripDataError):
    """Row counts failed to reconcile because rows were lost or added."""


class ConvergenceError(TripDataError):
    """An iterative algorithm did not converge within its iteration limit, so its results are unreliable."""
