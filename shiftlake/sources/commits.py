"""Commit work atomically by writing one small file, so a crash leaves the previous state intact."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from shiftlake.sources.storage import Storage, join_path

_COMMIT_NAME = re.compile(r"(\d+)\.json")


@dataclass(frozen=True)
class Commit:
    """A commit log entry. Number 0 represents the initial state, before any commit."""

    number: int = 0
    details: dict[str, Any] = field(default_factory=dict)


class CommitLog:
    """A directory of numbered JSON commit files. The latest commit defines the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark)
        self._folder = folder

    def _path(self, number: int) -> str:
        return join_path(self._folder, f"{number:010d}.json")

    def latest(self) -> Commit:
        matches = map(_COMMIT_NAME.fullmatch, self._storage.names_in(self._folder))
        number = max((int(match[1]) for match in matches if match), default=0)
        if number == 0:
            return Commit()
        return Commit(number, json.loads(self._storage.read_text(self._path(number))))

    def append(self, previous: Commit, **details: Any) -> Commit:
        """Append a commit after ``previous``.

        Raises ``FileExistsError`` if a concurrent writer committed first.
        """
        commit = Commit(previous.number + 1, details)
        self._storage.create_text(
            self._path(commit.number), json.dumps(details, indent=2)
        )
        return commit
