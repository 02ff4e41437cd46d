"""Exceptions that callers can handle."""


class HopweaveError(Exception):
    """Base class for all hopweave errors."""


class ConfigurationError(HopweaveError):
    """A setting is missing or out of range."""


class MissingInputError(HopweaveError):
    """A data directory or required input table does not exist."""


class EmptyGraphError(HopweaveError):
    """There are no vertices to train or validate on."""


class ModelError(HopweaveError):
    """A model is missing, corrupt, or incompatible with the inputs."""


class ConvergenceError(HopweaveError):
    """An iterative algorithm failed to converge."""


class ResumeError(HopweaveError):
    """A checkpointed run cannot be resumed with the given settings or data."""
