"""Fault injection helpers that simulate the on-disk state of a crashed job."""

from __future__ import annotations

from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame

from stridewind.sinks.base import BatchSink
from stridewind.storage import StagedFolder


def remove_last_commit(folder: Path) -> None:
    """Delete each checkpoint's latest commit file to simulate a crash between writing and committing a batch."""
    for commits_dir in folder.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


class InjectedFailure(RuntimeError):
    """A simulated failure raised by a test."""


def write_with_injected_failures(
    sink: BatchSink, df: DataFrame, batch_id: int, folder: Path
) -> int:
    """Write a batch with retries, failing the first commit to each table under ``folder``. Return the failure count."""
    original_commit = StagedFolder.commit
    failed_tables = set()

    def fail_first_commit(staged_folder: StagedFolder, name: str) -> None:
        table_path = Path(staged_folder.path).parent
        if table_path.is_relative_to(folder) and table_path not in failed_tables:
            failed_tables.add(table_path)
            raise InjectedFailure
        original_commit(staged_folder, name)

    with patch.object(StagedFolder, "commit", fail_first_commit):
        while True:
            with suppress(InjectedFailure):
                sink.write(df, batch_id)
                return len(failed_tables)
