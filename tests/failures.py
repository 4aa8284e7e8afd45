"""Fault injection helpers for failing a job at a specific commit."""

from collections import Counter

from billstrata.sources.schemas import TableSpec
from billstrata.sources.table import PreCommitHook


class SimulatedCrash(Exception):
    """Raised to simulate a crash immediately before a commit."""


def crash_before_commit(spec: TableSpec, commit: int = 1) -> PreCommitHook:
    """Return a pre-commit hook that raises once, before the table's given commit (1-based)."""
    commit_counts = Counter()

    def hook(table_name, candidate):
        commit_counts[table_name] += 1
        if (table_name, commit_counts[table_name]) == (spec.name, commit):
            raise SimulatedCrash(f"stopped before commit {commit} of {table_name}")

    return hook
