"""Exceptions that fail a job with a user-facing message."""


class FilmloomError(Exception):
    """Base class for this library's exceptions."""


class TableError(FilmloomError):
    """Raised when a table cannot be read from or written to the requested path."""


class ModelNotFoundError(FilmloomError, FileNotFoundError):
    """Raised when a model folder contains no fully saved model."""


class NoTrainingFilmsError(FilmloomError):
    """Raised when too few films remain to train or evaluate a model."""


class ChangedInputError(FilmloomError):
    """The raw records are not those that a model was trained from."""
