"""Crash-safe commits of staged partitions to a table, using renames.

A draft is a write staged in a hidden directory of the table. Once it is complete, writing a commit
record commits it and its files are moved into the table. If a run is interrupted, the next writer
moves the remaining files first.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from ledgerspark.sources.files import FileSystem


@dataclass(frozen=True)
class Drafts:
    """Staged writes for the table in ``folder``, partitioned by the column ``partition``."""

    files: FileSystem
    folder: str
    partition: str | None

    def new_path(self) -> str:
        """Return a unique staging path."""
        return f"{self.folder}/_drafts/{uuid.uuid4().hex}"

    def last_label(self) -> str | None:
        """Return the label of the latest commit."""
        return self._last().get("label")

    def commit(
        self, staging_path: str, *, replacing: bool, label: str | None = None
    ) -> None:
        """Commit fully staged partitions, overwriting or appending to those of the table."""
        label = label or self.last_label()
        entry = {
            "name": staging_path.rpartition("/")[2],
            "replacing": replacing,
            "label": label,
        }
        self.files.write_text(self._record, json.dumps(entry))
        self.finish()

    def finish(self) -> None:
        """Move any remaining files of the latest commit into the table.

        Overwritten partitions are retained in the staging directory.
        """
        if not (last_commit := self._last()):
            return
        staging_path = f"{self.folder}/_drafts/{last_commit['name']}"
        for name in self.files.names(staging_path):
            if not name.startswith(f"{self.partition}="):
                continue
            source = f"{staging_path}/{name}"
            target = f"{self.folder}/{name}"
            if last_commit["replacing"] and self.files.exists(target):
                self.files.move_into(target, f"{staging_path}/replaced")
            if self.files.exists(target):
                for part_file in self.files.names(source):
                    self.files.move_into(f"{source}/{part_file}", target)
            else:
                self.files.move_into(source, self.folder)

    @property
    def _record(self) -> str:
        return f"{self.folder}/_drafts/last.json"

    def _last(self) -> dict:
        exists = self.files.exists(self._record)
        return json.loads(self.files.read_text(self._record)) if exists else {}
