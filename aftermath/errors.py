"""Exceptions that fail a job. Invalid rows are quarantined instead of raising."""


class JobError(Exception):
    """Base class for job failures that the user can fix."""


class InputError(JobError):
    """An input is missing, is unreadable or lacks required columns."""


class ConcurrentPublishError(JobError):
    """Another run published to the same output folder while this one was in progress."""


class NoTrainingDataError(JobError):
    """No incidents are usable for training."""


class ModelNotFoundError(JobError):
    """There is no model artifact at the given location."""


class MalformedModelError(JobError):
    """The artifact exists, but its manifest or its files cannot be read."""


class EmptyArtifactError(JobError):
    """The artifact's manifest is readable but does not reference a model."""
