"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """Raised when a job cannot run as requested."""


class OptionError(JobError, ValueError):
    """Raised when an option has an unknown or invalid value."""


class InputError(JobError):
    """Raised when a folder, table or column is missing, or the input data is unsuitable for the job."""


class ModelError(JobError):
    """Raised when a saved model is missing, corrupt or was trained on different features."""
