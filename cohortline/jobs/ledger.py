"""Track the files a job has loaded, so that each is loaded exactly once across reruns.

A file is identified by its path and size, so touching or re-copying it does not trigger a reload. A load
records its files in the ledger just before its first write. If it is interrupted, the next run first
resumes it with exactly the same files and write ID, and only then processes newly arrived files.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cohortline.jobs.outcome import Counts, log, log_counts
from cohortline.schemas import LONG, TEXT, columns
from cohortline.sources.inputs import FileInfo, InputFiles
from cohortline.sources.manifest import WriteId
from cohortline.sources.warehouse import Warehouse

_ENTRY_SCHEMA = columns(
    input=TEXT,
    path=TEXT,
    size=LONG,
    modified_ms=LONG,
    load=LONG,
    options=TEXT,
    repeats=BooleanType(),
)

# Writer name for a job's final write, which marks the load as complete.
FINISHED = "finished"


@dataclass(frozen=True)
class Load:
    """A batch of input files to load.

    ``files`` maps each input that has new files to those files. ``repeats`` is true if any of their paths
    was loaded before. Call ``claim`` once the input has passed validation: it records the files in the
    ledger and returns ``label``, the write ID to use for all writes.
    """

    files: Mapping[str, InputFiles]
    repeats: bool
    label: WriteId
    claim: Callable[[], WriteId]

    def step(self, name: str) -> "Load":
        """Return a copy with a step-specific write ID, so that several steps can write to the same table."""
        write_id = self.label._replace(writer=f"{self.label.writer} {name}")
        return Load(
            self.files,
            self.repeats,
            write_id,
            lambda: self.claim()._replace(writer=write_id.writer),
        )


class LoadLedger:
    """Load history of one ``job``, given its ``inputs`` (path patterns by name) and its ``options``."""

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        inputs: Mapping[str, str | None],
        **options: Any,
    ):
        self._spark = warehouse.spark
        self._table = warehouse.table(f"files_of_{job}", _ENTRY_SCHEMA)
        self._job = job
        self._inputs = {name: pattern for name, pattern in inputs.items() if pattern}
        self._options = json.dumps(options, sort_keys=True)

    def run(
        self, process_load: Callable[[Load], Counts], reload: bool = False
    ) -> Counts:
        """Call ``process_load`` for any unfinished load, then for the new files (all files if ``reload`` is set).

        Raises ``ValueError`` if the options differ from those of an unfinished load, or if they have
        changed and there are no new files to apply them to.
        """
        started = self._table.receipt(self._job)
        finished = self._table.receipt(FINISHED)
        load_id = started.number if started else 0
        totals = Counter(files=0)
        if load_id > (finished.number if finished else 0):
            entries = (
                self._table.read()
                .filter(F.col("load") == load_id)
                .toArrow()
                .to_pylist()
            )
            self._require_same_options(entries[0])
            totals.update(self._load(entries, process_load))
        listed = [
            (name, file)
            for name, path in self._inputs.items()
            for file in InputFiles(self._spark, path).files
        ]
        known = self._known([file.path for _, file in listed]) if started else {}
        new = [
            (name, file)
            for name, file in listed
            if reload or not _is_loaded(file, known.get((name, file.path)))
        ]
        if new:
            entries = [
                (name, *file, load_id + 1, self._options, (name, file.path) in known)
                for name, file in new
            ]
            totals.update(
                self._load(
                    [dict(zip(_ENTRY_SCHEMA.names, entry)) for entry in entries],
                    process_load,
                )
            )
        elif not totals["files"]:
            self._require_same_options(
                max(known.values(), key=lambda entry: entry["load"])
            )
        return log_counts(self._job, **totals)

    def _known(self, paths: list[str]) -> dict[tuple[str, str], dict]:
        """Return the latest ledger entry for each of ``paths``, keyed by input name and path."""
        entries = self._table.read().join(
            self._spark.createDataFrame(pa.table({"path": paths})), "path", "left_semi"
        )
        return {
            (entry["input"], entry["path"]): entry
            for entry in entries.toArrow().sort_by("load").to_pylist()
        }

    def _require_same_options(self, entry: dict) -> None:
        if _enabled_options(entry["options"]) != _enabled_options(self._options):
            raise ValueError(
                f"{entry['path']} was taken with the options {entry['options']}, not {self._options}"
            )

    def _load(
        self, entries: list[dict], process_load: Callable[[Load], Counts]
    ) -> Counts:
        write_id = WriteId(self._job, entries[0]["load"])

        def claim() -> WriteId:
            self._table.append(
                self._spark.createDataFrame(pa.Table.from_pylist(entries)), write_id
            )
            return write_id

        def get_input_files(name: str) -> InputFiles:
            infos = [
                FileInfo(*map(entry.get, FileInfo._fields))
                for entry in entries
                if entry["input"] == name
            ]
            return InputFiles(self._spark, self._inputs.get(name, infos[0].path), infos)

        files = {
            name: get_input_files(name)
            for name in {entry["input"] for entry in entries}
        }
        counts = process_load(
            Load(files, any(entry["repeats"] for entry in entries), write_id, claim)
        )
        self._table.mark(WriteId(FINISHED, claim().number))
        return {"files": len(entries), **counts}


def _enabled_options(options: str) -> dict[str, Any]:
    """Return only the enabled options, so that an option added after a load counts as disabled for that load."""
    return {name: value for name, value in json.loads(options).items() if value}


def _is_loaded(file: FileInfo, entry: dict | None) -> bool:
    if entry is None or entry["size"] != file.size:
        return False
    if entry["modified_ms"] != file.modified_ms:
        log.warning(
            "%s was touched but has kept its size, so it counts as loaded", file.path
        )
    return True
