"""Replace a directory or small file so that a failure at any point leaves either the old content or the new.

New content is written to a hidden staging directory and renamed into place once it is complete. The old content is
archived as a numbered version. This requires atomic directory renames, as provided by HDFS, local file systems and
object stores with a hierarchical namespace, and a single writer per directory at a time.
"""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from faultcast import storage


@dataclass(frozen=True)
class Versions:
    """A versioned ``path``, its hidden history ``folder``, and the ``outgoing`` backup path used during a publish."""

    spark: SparkSession
    path: str
    folder: str
    outgoing: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Versions":
        """Return the versions of ``<parent>/<name>``, stored in ``<parent>/_<name>.versions`` so listings skip them."""
        parent, _, name = storage.qualify_path(spark, path).rpartition("/")
        versions_dir = f"{parent}/_{name}.versions"
        return cls(spark, f"{parent}/{name}", versions_dir, f"{versions_dir}/outgoing")

    def of_part(self, name: str) -> "Versions":
        """Return the versions of a subdirectory, such as a partition, that is replaced independently."""
        base_paths = self.path, f"{self.folder}/parts", f"{self.outgoing}-parts"
        return Versions(
            self.spark, *[f"{base_path}/{name}" for base_path in base_paths]
        )

    def is_interrupted(self) -> bool:
        """Return whether a publish moved the old content to the backup path but did not put the new in place."""
        return not storage.exists(self.spark, self.path) and storage.exists(
            self.spark, self.outgoing
        )

    def current(self) -> str:
        """Return the path of the most recently published content."""
        return self.outgoing if self.is_interrupted() else self.path

    def interrupted_parts(self) -> dict[str, str]:
        """Map each subdirectory left missing by an interrupted publish to its backup path."""
        return {
            name: part.outgoing
            for name, part in self._unsettled_parts().items()
            if part.is_interrupted()
        }

    def _unsettled_parts(self) -> dict[str, "Versions"]:
        names = [
            entry.rpartition("/")[2]
            for entry in storage.entries(self.spark, f"{self.outgoing}-parts")
        ]
        return {name: self.of_part(name) for name in names}

    def earlier(self) -> list[str]:
        """Return the paths of previous versions, oldest first. They are only read when explicitly requested."""
        return [
            entry
            for entry in storage.entries(self.spark, self.folder)
            if entry.rpartition("/")[2].isdigit()
        ]

    def settle(self) -> None:
        """Archive any backup as a version if its replacement was published, and otherwise restore it."""
        if self.is_interrupted():
            storage.rename(self.spark, self.outgoing, self.path)
        elif storage.exists(self.spark, self.outgoing):
            next_version = (
                max(
                    (int(version.rpartition("/")[2]) for version in self.earlier()),
                    default=0,
                )
                + 1
            )
            storage.rename(
                self.spark, self.outgoing, f"{self.folder}/{next_version:08}"
            )
        for part in self._unsettled_parts().values():
            part.settle()

    def publish(self, source_path: str) -> None:
        """Move a fully written directory or file into place."""
        self.settle()
        if storage.exists(self.spark, self.path):
            storage.rename(self.spark, self.path, self.outgoing)
        try:
            storage.rename(self.spark, source_path, self.path)
        finally:
            self.settle()
        self.spark.catalog.refreshByPath(self.path)

    def roll_back(self) -> None:
        """Restore the previous version. The current content becomes the newest archived version."""
        self.settle()
        if not (previous_versions := self.earlier()):
            raise FileNotFoundError(f"{self.path} has no earlier version")
        self.publish(previous_versions[-1])


def publish_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Replace a small file without exposing a partial write to readers. Raise if the path is a directory."""
    if storage.exists(spark, path) and not storage.is_file(spark, path):
        raise FileExistsError(f"{path} is a folder and will not be replaced by a file")
    versions = Versions.of(spark, path)
    with storage.staging_folder(spark, versions.folder) as staging_dir:
        storage.write_bytes(spark, f"{staging_dir}/content", content)
        versions.publish(f"{staging_dir}/content")


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    publish_file(spark, path, json.dumps(value, indent=2).encode())


def read_published_json(spark: SparkSession, path: str) -> Any:
    """Return the last published value, even if a later publish was interrupted, or None if there is none."""
    current_path = Versions.of(spark, path).current()
    return (
        storage.read_json(spark, current_path)
        if storage.exists(spark, current_path)
        else None
    )
