"""Crash-safe commits to a Parquet folder that stays compatible with standard readers.

Each change is staged in a draft beside the folder and marked complete before it is moved into place.
If a commit is interrupted, the next writer completes the remaining moves. Everything except the
current files is stored in ``FOLDER.work``, which readers can ignore.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gameshelf.sources import folders

# A draft appends files, overwrites selected partitions, or overwrites the entire folder.
FILES = "files"
PARTITIONS = "partitions"
WHOLE = "whole"

_PUBLISHED_MARKER = "_PUBLISHED"


class FolderCommitter:
    """Commits changes to the folder at ``path``. Supports only one writer at a time.

    Replaced data is moved to ``FOLDER.work/superseded``. Superseded files written by this instance
    are deleted so that streams don't accumulate copies. Files from earlier jobs are retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._work = f"{path}.work"
        self._written: dict[str, list[str]] = {}

    def has(self, label: str) -> bool:
        """Return whether the change with this label has been committed."""
        if not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"a label may hold only letters, digits and underscores: {label!r}"
            )
        return folders.exists(self._spark, f"{self._work}/done/{label}")

    def labels(self) -> list[str]:
        """Return the labels of all committed changes."""
        return self._names(f"{self._work}/done")

    def location(self) -> str:
        """Return the folder path, or its staged replacement if a job was killed mid-swap."""
        if not folders.exists(self._spark, self._path):
            for draft in self._waiting():
                return f"{draft}/{WHOLE}"
        return self._path

    @contextmanager
    def change(self, mode: str, label: str | None = None) -> Iterator[str]:
        """Yield a staging path for a change, and commit it if the block succeeds."""
        draft = folders.OwnedFolder(self._spark, f"{self._work}/drafts")
        try:
            yield f"{draft.path}/{mode}"
        except BaseException:
            draft.delete()
            raise
        if label:
            folders.write_file(self._spark, f"{draft.path}/labels/{label}", b"")
        folders.mark_finished(self._spark, draft.path)
        self._publish(draft.path, own=True)
        draft.delete()

    def finish(self) -> None:
        """Complete any pending commit left by an interrupted job."""
        for draft in self._waiting():
            self._publish(draft, own=False)
            folders.write_file(self._spark, f"{draft}/{_PUBLISHED_MARKER}", b"")

    def _waiting(self) -> Iterator[str]:
        for name in self._names(f"{self._work}/drafts"):
            entries = self._names(draft := f"{self._work}/drafts/{name}")
            if folders.SUCCESS_MARKER in entries and _PUBLISHED_MARKER not in entries:
                yield draft

    def _publish(self, draft: str, own: bool) -> None:
        """Publish a draft. Each step moves entries out of it, so retries are idempotent."""
        remaining = self._names(draft)
        if WHOLE in remaining:
            self._exchange(f"{draft}/{WHOLE}", self._path, own)
        if PARTITIONS in remaining:
            for name in self._names(f"{draft}/{PARTITIONS}"):
                if "=" in name:
                    self._exchange(
                        f"{draft}/{PARTITIONS}/{name}", f"{self._path}/{name}", own
                    )
        if FILES in remaining:
            self._add_files(f"{draft}/{FILES}", self._path, own)
        if "labels" in remaining:
            for label in self._names(f"{draft}/labels"):
                folders.move(
                    self._spark, f"{draft}/labels/{label}", f"{self._work}/done/{label}"
                )

    def _add_files(self, source: str, target: str, own: bool) -> None:
        for name in self._names(source):
            if "=" in name:
                self._add_files(f"{source}/{name}", f"{target}/{name}", own)
            elif name.startswith("part-"):
                folders.move(self._spark, f"{source}/{name}", f"{target}/{name}")
                if own and target in self._written:
                    self._written[target].append(name)

    def _exchange(self, source: str, target: str, own: bool) -> None:
        names = self._names(source)
        backup_path = f"{self._work}/superseded/{uuid.uuid4().hex}"
        if target_existed := folders.exists(self._spark, target):
            folders.move(self._spark, target, backup_path)
        try:
            folders.move(self._spark, source, target)
        except BaseException:
            if target_existed and not folders.exists(self._spark, target):
                folders.move(self._spark, backup_path, target)
            raise
        if target in self._written:
            folders.delete_files(self._spark, backup_path, self._written.pop(target))
        if own:
            self._written[target] = [name for name in names if "=" not in name]

    def _names(self, folder: str) -> list[str]:
        return folders.list_names(self._spark, folder)
