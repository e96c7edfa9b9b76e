"""Exceptions for job failures that require operator action."""


class CardsieveError(Exception):
    """Base class for errors caused by data or configuration rather than by a bug."""


class MissingExportError(CardsieveError):
    """No rows were delivered for the run date."""


class QualityError(CardsieveError):
    """Data failed a quality check or violated a key constraint."""


class MissingTableError(CardsieveError):
    """A table was read before it was published or registered in the catalog."""


class ConcurrentWriteError(CardsieveError):
    """Another job published to the same folder first; this job's output is not visible to readers."""


class ConvergenceError(CardsieveError):
    """Model training stopped before the loss converged."""
