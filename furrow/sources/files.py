"""Utilities for directories and small metadata files on any file system Spark is configured to use."""

import contextlib
import functools
import json
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._path.toString()}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString().removesuffix("/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(
                f"Another writer has created {self._path.toString()}."
            )

    def remove(self) -> None:
        """Recursively delete a temporary or staging path created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a temporary directory created by this run for deletion when the application exits."""
        self._files.deleteOnExit(self._path)

    @contextlib.contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a new hidden staging location next to this one, and delete anything left there on exit."""
        staging = self._hidden_sibling("draft")
        try:
            yield staging
        finally:
            staging.remove()

    def replace_with(self, replacement: "Location") -> None:
        """Move any existing content to a hidden sibling as a backup, then move `replacement` here if it exists."""
        for source, target in (
            (self, self._hidden_sibling("replaced")),
            (replacement, self),
        ):
            if source.exists():
                self._files.mkdirs(self._files.makeQualified(target._path).getParent())
                if not self._files.rename(source._path, target._path):
                    raise OSError(
                        f"Could not move {source.qualified()} to {target.qualified()}."
                    )

    def _hidden_sibling(self, label: str) -> "Location":
        parent, _, name = self.qualified().rpartition("/")
        return Location(self._spark, f"{parent}/.{name}.{label}-{uuid.uuid4().hex}")


def validate_output_paths(*output_params: str) -> Callable[[Callable], Callable]:
    """Decorate a job to fail fast if a named output path equals, contains or is inside another path argument."""

    def decorator(job: Callable) -> Callable:
        @functools.wraps(job)
        def wrapper(spark: SparkSession, **kwargs: Any) -> Any:
            paths = {
                name: value for name, value in kwargs.items() if isinstance(value, str)
            }
            for output_param in paths.keys() & output_params:
                ensure_no_overlap(
                    spark,
                    paths[output_param],
                    *(path for name, path in paths.items() if name != output_param),
                )
            return job(spark, **kwargs)

        return wrapper

    return decorator


def ensure_no_overlap(spark: SparkSession, output: str, *other_paths: str) -> None:
    """Raise if `output` overlaps any of `other_paths`, ignoring Kafka topics and a model's `#name` suffix."""
    target = f"{Location(spark, output).qualified()}/"
    for other_path in other_paths:
        if not other_path.startswith("kafka://"):
            source = f"{Location(spark, other_path).qualified()}/"
            if target.startswith(source) or source.startswith(
                (target, f"{target[:-1]}#")
            ):
                raise ValueError(
                    f"The output {output} overlaps {other_path}, which the same job uses."
                )


def ensure_replaceable(spark: SparkSession, path: str, *prefixes: str) -> None:
    """Raise unless every entry at `path` starts with one of `prefixes` or is a Spark marker or staging entry.

    This prevents a mistyped output path from replacing unrelated files.
    """
    for name in Location(spark, path).names():
        if not name.lstrip(".").startswith(
            (*prefixes, "_SUCCESS", "_temporary", "spark-staging-")
        ):
            raise FileExistsError(
                f"Not replacing {path}: it holds {name}, which this job would not have written."
            )


class Journal:
    """A directory of JSON entries numbered consecutively from 1, where the latest entry is the current one.

    The journal is append-only, so an interrupted write leaves the previous entry current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses exponential search to stay fast on long histories."""
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._entry(mid).exists() else (low, mid)
        return low

    def read(self, entry_number: int) -> dict[str, Any]:
        return json.loads(self._entry(entry_number).read_text())

    def write(self, entry_number: int, entry: dict[str, Any]) -> None:
        """Write an entry at `entry_number`, raising FileExistsError if it already exists."""
        self._entry(entry_number).create_text(json.dumps(entry))

    def latest(self) -> dict[str, Any] | None:
        entry_number = self.last_number()
        return self.read(entry_number) if entry_number else None

    def append(self, entry: dict[str, Any]) -> None:
        self.write(self.last_number() + 1, entry)

    def _entry(self, entry_number: int) -> Location:
        return self._folder / f"{entry_number:010d}.json"
