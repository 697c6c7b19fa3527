"""Table manifests: small commit files that list a table's current data directories."""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from cohortline.sources.files import Files


class WriteId(NamedTuple):
    """Idempotency key for a write: the job or stream name and its increasing load or micro-batch number."""

    writer: str
    number: int = 0


class CommitRecord(NamedTuple):
    """A writer's latest commit. ``notes`` holds writer-defined metadata, committed atomically with the rows."""

    number: int
    rows: int
    notes: Mapping[str, Any]


@dataclass(frozen=True)
class Manifest:
    """The complete state of a table. Version 0 means the table does not exist yet."""

    version: int = 0
    folders: Sequence[str] = ()
    adopted: str | None = None
    rows: int = 0
    last_id: int = 0
    receipts: Mapping[str, Sequence] = field(default_factory=dict)
    view: str | None = None
    written_at: float = 0.0


class ManifestStore:
    """A directory of sequentially versioned manifests. Only the latest version is ever read."""

    def __init__(self, files: Files, manifest_dir: str):
        self._files = files
        self._folder = manifest_dir
        self._known = Manifest()

    def latest(self) -> Manifest:
        """Return the latest manifest, using exponential search to avoid listing the directory."""
        version, step = self._known.version, 1
        while step:
            exists = self._files.exists(self._path(version + step))
            version, step = (
                (version + step, 2 * step) if exists else (version, step // 2)
            )
        if version > self._known.version:
            self._known = Manifest(
                **json.loads(self._files.read_line(self._path(version)))
            )
        return self._known

    def commit(self, base: Manifest, **changes: Any) -> Manifest:
        """Commit the next version after ``base``. Raises ``FileExistsError`` if another writer committed it first."""
        manifest = replace(
            base, version=base.version + 1, written_at=time.time(), **changes
        )
        self._files.create(self._path(manifest.version), json.dumps(asdict(manifest)))
        return manifest

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:08d}.json"
