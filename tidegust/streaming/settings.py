"""Persist a stream's settings alongside its state to detect incompatible restarts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tidegust.functions.times import parse_instant
from tidegust.sources.files import Folder

_FIXED_SETTINGS_FILE = "settings.txt"


class StreamSettings:
    """Stores a job's immutable settings and the numbered revisions of its rules."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._notes = Folder(spark, folder)
        self._revisions = Folder(spark, f"{folder}/rules")

    def first_start(self, settings: Sequence, as_of: datetime) -> datetime:
        """Return the as-of time saved on the job's first start. Raise if the settings changed."""
        settings_json = json.dumps(settings, default=str)
        if _FIXED_SETTINGS_FILE not in self._notes.names():
            self._notes.publish(
                _FIXED_SETTINGS_FILE, f"{as_of.isoformat()}\n{settings_json}"
            )
        stored_as_of, stored_json = self._notes.read(_FIXED_SETTINGS_FILE).split("\n")
        if stored_json != settings_json:
            raise ValueError(
                f"{self.folder} bins for other rules, sources or times; use a new one"
            )
        return parse_instant(stored_as_of)

    def revision(self, rules: Sequence, allow_changes: bool) -> int:
        """Return the zero-based revision number of ``rules``.

        Changed rules are saved as the next revision if ``allow_changes`` is set, and raise otherwise.
        """
        rules_json = json.dumps(rules, default=str)
        num_revisions = sum(name.endswith(".txt") for name in self._revisions.names())
        if (
            num_revisions
            and self._revisions.read(f"{num_revisions - 1}.txt") == rules_json
        ):
            return num_revisions - 1
        if num_revisions and not allow_changes:
            raise ValueError(
                f"{self.folder} follows other rules; retune it or use a new folder"
            )
        self._revisions.publish(f"{num_revisions}.txt", rules_json)
        return num_revisions
