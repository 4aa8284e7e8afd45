"""Exceptions raised by the jobs."""

# Error number and SQLSTATE per violation type. They match the codes in historical run log entries.
ERROR_CODES = {
    "missing": (1048, "23000"),
    "duplicate": (1062, "23000"),
    "too_long": (1406, "22001"),
}


class LoadAborted(Exception):
    """Raised when the data violates a constraint of the target table. Nothing was written.

    `run` is the logged run of the invoked job, with its counters at the time of the failure.
    """

    def __init__(self, violation: str, message: str):
        super().__init__(message)
        self.violation = violation
        self.run = None


class ConcurrentCommit(Exception):
    """Raised when another job committed to the table first. Nothing was written, so the job is safe to retry."""


class MissingTable(FileNotFoundError):
    """Raised when a job's input table does not exist."""
