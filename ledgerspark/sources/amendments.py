"""Merge-on-read upserts for keyed tables, so small changes do not rewrite the table.

Each amendment holds full replacement rows for a set of keys, and the latest row per key takes
precedence. Amendments are periodically compacted into the table's base files.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from ledgerspark.sources.files import FileSystem

AMENDMENT = "amendment"


@dataclass(frozen=True)
class AmendmentLog:
    """The manifest of a table's amendments, which are stored in ``folder`` and numbered from 1.

    ``settled`` is the last compacted amendment and ``latest`` is the last committed one. ``label``
    is set by the writer of the latest amendment.
    """

    files: FileSystem
    folder: str
    settled: int = 0
    latest: int = 0
    label: str | None = None

    @classmethod
    def of(cls, fs: FileSystem, table_dir: str) -> AmendmentLog:
        """Load the table's manifest, or return an empty log if none exists."""
        log_dir = f"{table_dir}/_amendments"
        if not fs.exists(f"{log_dir}/list.json"):
            return cls(fs, log_dir)
        return cls(fs, log_dir, **json.loads(fs.read_text(f"{log_dir}/list.json")))

    def path(self, number: int) -> str:
        """Return an amendment's Hive-style partition directory."""
        return f"{self.base_path}/{AMENDMENT}={number}"

    @property
    def base_path(self) -> str:
        """The parent directory of all amendment partitions."""
        return f"{self.folder}/rows"

    def pending(self) -> Sequence[str]:
        """Return the directories of committed amendments that have not been compacted."""
        return [
            self.path(number) for number in range(self.settled + 1, self.latest + 1)
        ]

    def add(self, label: str) -> None:
        """Commit the next amendment to the manifest."""
        self._write(self.settled, self.latest + 1, label)

    def mark_settled(self) -> None:
        """Mark all committed amendments as compacted."""
        self._write(self.latest, self.latest, self.label)

    def _write(
        self, last_compacted: int, last_committed: int, label: str | None
    ) -> None:
        manifest = {"settled": last_compacted, "latest": last_committed, "label": label}
        self.files.write_text(f"{self.folder}/list.json", json.dumps(manifest))
