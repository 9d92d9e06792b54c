"""Exceptions for problems the caller can fix."""


class UnusableDataError(ValueError):
    """Raised when the input data is unsuitable for the job, e.g. it covers only one month."""


class UnsupportedSettingError(ValueError):
    """Raised for an unsupported model setting, since ignoring it would silently train a different model."""


class MissingOutputError(FileNotFoundError):
    """Raised when the output of an upstream job is missing or incomplete."""
