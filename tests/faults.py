"""Helpers for fault injection and for inspecting which files a job writes and how many rows it processes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a failure partway through a job."""


@contextmanager
def inject_crash(
    owner: object, name: str, after: Callable[..., object] | None = None
) -> Iterator[None]:
    """Patch a function to raise and expect the block to fail. ``after`` runs first, with the same arguments."""

    def crash(*args: object) -> None:
        if after:
            after(*args)
        raise SimulatedCrash("made-up crash")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="made-up crash"
    ):
        monkeypatch.setattr(owner, name, crash)
        yield


def spy_row_counts(
    monkeypatch: pytest.MonkeyPatch, owner: object, name: str
) -> list[int]:
    """Spy on a function and return a list that records the row count of its first argument on each call."""
    row_counts = []
    original_func = getattr(owner, name)
    monkeypatch.setattr(
        owner,
        name,
        lambda df, *args: row_counts.append(df.count()) or original_func(df, *args),
    )
    return row_counts


def list_data_files(path: Path | str) -> set[Path]:
    """Return the Parquet files under a directory. Spark gives every file it writes a unique name."""
    return set(Path(path).rglob("part-*.parquet"))


def simulate_data_file_loss(path: Path | str) -> None:
    """Delete a test table's data files to simulate a crash between removing old files and committing new ones."""
    files = list_data_files(path)
    assert files
    for file in files:
        file.unlink()
