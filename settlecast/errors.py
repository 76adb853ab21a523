"""Exception types for job failures with user-facing messages."""


class SettlecastError(ValueError):
    """Base class for all errors explicitly raised by this package."""


class InvalidSettingError(SettlecastError):
    """A parameter or Spark setting is missing or invalid."""


class MissingInputError(SettlecastError):
    """An input does not exist, or the job that writes it has not finished."""


class MalformedInputError(SettlecastError):
    """An input is missing a column, has the wrong type or shape, or is incomplete."""


class TrainingDataError(SettlecastError):
    """The training set is too small or too imbalanced to fit a model."""


class OutputPathConflictError(SettlecastError):
    """An output path contains data other than a previous version of the table."""
