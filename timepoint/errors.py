"""Exceptions that callers can handle."""


class TimepointError(Exception):
    """Base class for errors caused by a job's inputs or outputs."""


class MissingInputError(TimepointError, FileNotFoundError):
    """A required table, export or input folder does not exist."""


class MissingColumnError(TimepointError, ValueError):
    """A table or export is missing required columns."""

    def __init__(self, source: str, columns: list[str]):
        super().__init__(f"{source} lacks the columns {', '.join(columns)}")
        self.columns = columns


class EmptyInputError(TimepointError, ValueError):
    """An input that must contain at least one row is empty."""


class OutputConflictError(TimepointError, FileExistsError):
    """The output would overwrite or shadow data that the job did not write."""
