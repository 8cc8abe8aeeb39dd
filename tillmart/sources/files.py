"""Small-file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import reduce
from types import MappingProxyType
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._issued: set[str] = set()

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the application's working directory."""
        return self._fs.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        matches = self._fs.globStatus(self._to_path(self._path, pattern)) or ()
        return sorted(status.getPath().getName() for status in matches)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self._path, name))

    def bytes_in(self, name: str) -> int:
        return self._fs.getContentSummary(self._to_path(self._path, name)).getLength()

    def read(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, name: str, content: str | bytes) -> bool:
        """Create a file atomically. Return ``False`` if it already exists."""
        temp_path = self._to_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        return not self.has(name) and self._fs.rename(
            temp_path, self._to_path(self._path, name)
        )

    def new_name(self, prefix: str) -> str:
        """Generate a globally unique subdirectory name."""
        name = f"{prefix}-{uuid4().hex}"
        self._issued.add(name)
        return name

    def remove_own(self, should_remove: Callable[[str], bool]) -> None:
        """Delete subdirectories matching ``should_remove``. Only names generated by this instance are eligible."""
        for name in [name for name in self._issued.copy() if should_remove(name)]:
            self._fs.delete(self._to_path(self._path, name), True)
            self._issued.remove(name)

    def add_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = self.new_name(prefix)
        temp_dir = self._to_path(self._path, name)
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return name

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = self.new_name(prefix)
        self._fs.mkdirs(self._to_path(self._path, name))
        try:
            yield name
        finally:
            self.remove_own(lambda candidate: candidate == name)


@dataclass
class _PendingTransaction:
    state: dict
    changes: list[Callable[[dict], dict]] = field(default_factory=list)


_pending_transactions: ContextVar[Mapping[str, _PendingTransaction]] = ContextVar(
    "drafts", default=MappingProxyType({})
)


class Journal:
    """A small JSON state store backed by an append-only log of versioned files. The highest version is current."""

    _lock = threading.Lock()
    _ATTEMPTS = 10

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._folder = Folder(spark, path)
        self._seen: tuple[int, dict] = (0, {})

    def read(self) -> dict:
        txn = _pending_transactions.get().get(self._path)
        return txn.state if txn else self._latest()[1]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's updates atomically on success. Until then, only the block and its jobs can see them."""
        txn = _PendingTransaction(self.read())
        token = _pending_transactions.set(
            {**_pending_transactions.get(), self._path: txn}
        )
        try:
            yield
        finally:
            _pending_transactions.reset(token)
        self.update(
            lambda state: reduce(
                lambda acc, update_fn: update_fn(acc), txn.changes, state
            )
        )

    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Record ``update_fn(state)`` as the next state, retrying on a concurrent write conflict."""
        with self._lock:
            if txn := _pending_transactions.get().get(self._path):
                txn.state = update_fn(txn.state)
                txn.changes.append(update_fn)
                return txn.state
            for _ in range(self._ATTEMPTS):
                version, state = self._latest()
                new_state = update_fn(state)
                if new_state == state or self._folder.add(
                    self._name(version + 1), json.dumps(new_state)
                ):
                    return new_state
        raise OSError(f"could not add an entry to {self._path}")

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version and its state.

        Versions are contiguous, so an exponential search finds the last one without listing the full history.
        """
        cached = self._seen
        version, step = cached[0], 1
        while step:
            if self._folder.has(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != cached[0]:
            cached = self._seen = (
                version,
                json.loads(self._folder.read(self._name(version))),
            )
        return cached

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:09d}.json"
