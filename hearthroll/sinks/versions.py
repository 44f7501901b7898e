"""Atomic publishing of multiple outputs as numbered versions.

A job writes its parts to a draft folder and validates them. Creating the commit marker publishes the draft, so
readers still see the previous version if the job is interrupted or validation fails. A version may reference
parts of earlier versions instead of rewriting them. Each history supports a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from hearthroll import storage

_MANIFEST = "_manifest.json"
_PUBLISHED = "_PUBLISHED"
_EXPIRED = "_EXPIRED"
_VERSION_DIGITS = 10


@dataclass(frozen=True)
class Version:
    """Version metadata. ``parts`` maps each part's relative path to the number of the version that wrote it."""

    location: str
    number: int
    parts: Mapping[str, int]
    settings: Mapping[str, Any]

    @property
    def folder(self) -> str:
        return _version_folder(self.location, self.number)

    def path(self, part: str) -> str:
        return f"{_version_folder(self.location, self.parts[part])}/{part}"


class VersionHistory:
    """Manages the versions stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def versions(self) -> Iterator[Version]:
        """Yield the published, unexpired versions, newest first."""
        for number in self._numbers():
            folder = _version_folder(self.location, number)
            if storage.list_file_sizes(self.spark, folder, "_[A-Z]*").keys() & {
                _PUBLISHED,
                _EXPIRED,
            } == {_PUBLISHED}:
                manifest = json.loads(
                    storage.read_text(self.spark, f"{folder}/{_MANIFEST}")
                )
                yield Version(self.location, number, **manifest)

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the current version."""
        for version in self.versions():
            if number in (None, version.number):
                return version
        raise FileNotFoundError(
            f"{self.location} has no published version {number or ''}".rstrip()
        )

    def draft(
        self, parts: list[str], settings: Mapping[str, Any], base: Version | None = None
    ) -> Version:
        """Return a draft in an unused folder. The caller writes ``parts``; the rest are inherited from ``base``."""
        number = max(self._numbers(), default=0) + 1
        inherited_parts = base.parts if base else {}
        return Version(
            self.location,
            number,
            {**inherited_parts, **dict.fromkeys(parts, number)},
            settings,
        )

    def commit(self, draft: Version) -> None:
        manifest = json.dumps(
            {"parts": draft.parts, "settings": draft.settings}, indent=2
        )
        storage.write_text(self.spark, f"{draft.folder}/{_MANIFEST}", manifest)
        storage.touch(self.spark, f"{draft.folder}/{_PUBLISHED}")

    def expire(self, keep: int = 1) -> list[str]:
        """Expire all but the latest ``keep`` versions, along with any drafts older than the current version.

        Nothing is deleted, since readers may still be active. Returns the folders that no retained
        version references, so the storage layer can clean them up.
        """
        if keep < 1:
            raise ValueError("The current version cannot expire")
        retained = list(self.versions())[:keep]
        unreferenced = []
        for number in set(self._numbers()) - {version.number for version in retained}:
            if retained and number < retained[0].number:
                folder = _version_folder(self.location, number)
                storage.touch(self.spark, f"{folder}/{_EXPIRED}")
                unreferenced += self._unneeded(
                    folder,
                    {
                        version.path(part)
                        for version in retained
                        for part in version.parts
                    },
                )
        return sorted(unreferenced)

    def _unneeded(self, folder: str, referenced_paths: set[str]) -> Iterator[str]:
        if any(path.startswith(f"{folder}/") for path in referenced_paths):
            for name in storage.list_subfolders(self.spark, folder):
                yield from self._unneeded(f"{folder}/{name}", referenced_paths)
        elif folder not in referenced_paths:
            yield folder

    def _numbers(self) -> list[int]:
        names = storage.list_subfolders(self.spark, self.location)
        return [
            int(name)
            for name in reversed(names)
            if len(name) == _VERSION_DIGITS and name.isdecimal()
        ]


def _version_folder(location: str, number: int) -> str:
    return f"{location}/{number:0{_VERSION_DIGITS}d}"
