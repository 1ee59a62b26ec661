"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """A job cannot continue; the message explains what to fix."""


class MissingInputError(JobError):
    """An input path does not exist or contains no fully written table."""


class MissingColumnsError(JobError):
    """An input is missing columns required by its declared schema."""


class QualityGateError(JobError):
    """At least one data-quality check failed, so the warehouse must not be loaded."""


class ForeignKeyError(JobError):
    """Rows about to be written to a fact table have no matching dimension row."""


class LeakageError(JobError):
    """A model's features include its target or a component of it."""
