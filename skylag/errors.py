"""Exceptions that require action from whoever runs the job."""


class NoDataError(RuntimeError):
    """Raised when a job cannot run because a required input is empty."""


class ModelNotFoundError(LookupError):
    """Raised when the registry has no usable model with the requested name."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits to the same table or registry first. The job can be retried."""
