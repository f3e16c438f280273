"""Metadata files on shared storage that track which writes are committed."""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from spreadhouse.storage import exists, write_text_atomic, read_text


@dataclass(frozen=True)
class Manifest:
    """A JSON document updated atomically by writing a new numbered version to ``folder``."""

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest version, or an empty dict if none exists."""
        count = self._version_count()
        return json.loads(read_text(self.spark, self._path(count - 1))) if count else {}

    def write(self, document: dict) -> None:
        """Atomically write ``document`` as the next version."""
        write_text_atomic(
            self.spark, self._path(self._version_count()), json.dumps(document)
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def _version_count(self) -> int:
        """Count versions. They are contiguous, so exponential search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._path(version))

        low, high = 0, 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, lo=low, key=is_missing)


@dataclass(frozen=True)
class BatchLedger:
    """Assigns the next load number to each batch attempt and tracks which loads are committed.

    Batches are identified by name, so daily loads, backfills and streams can be interleaved in any
    order without being mistaken for one another.
    """

    spark: SparkSession
    folder: str

    @property
    def _numbers(self) -> Manifest:
        return Manifest(self.spark, f"{self.folder}/numbers")

    def _record(self, batch_name: str) -> Manifest:
        digest = hashlib.sha256(batch_name.encode()).hexdigest()
        return Manifest(self.spark, f"{self.folder}/batches/{digest}")

    def given_out(self) -> range:
        """Return the range from the first allocated load number through the last."""
        state = self._numbers.read()
        return range(state.get("first", 1), state.get("last", 0) + 1)

    def attempts(self, batch_name: str) -> list[int]:
        """Return the load numbers of all attempts to write a batch."""
        return self._record(batch_name).read().get("loads", [])

    def accepted_as(self, batch_name: str) -> int | None:
        """Return the load number that committed a batch, or None if it is uncommitted."""
        attempts = self.attempts(batch_name)
        if attempts and attempts[-1] not in self._numbers.read()["unfinished"]:
            return attempts[-1]
        return None

    def begin(self, batch_name: str, load_no: int) -> None:
        """Start a batch attempt under ``load_no``, which must exceed all earlier load numbers."""
        state = {
            "first": load_no,
            "last": load_no - 1,
            "unfinished": [],
        } | self._numbers.read()
        if load_no <= state["last"]:
            raise FileExistsError(
                f"another writer has taken load {load_no} of {self.folder}"
            )
        unfinished = [*state["unfinished"], load_no]
        self._numbers.write(state | {"last": load_no, "unfinished": unfinished})
        self._record(batch_name).write(
            {"batch": batch_name, "loads": [*self.attempts(batch_name), load_no]}
        )

    def accept(self, load_no: int) -> None:
        """Mark a fully written load as committed."""
        state = self._numbers.read()
        state["unfinished"].remove(load_no)
        self._numbers.write(state)

    def is_accepted(self, load_no: Column) -> Column:
        """Return a predicate matching the loads committed so far."""
        state = {"last": 0, "unfinished": []} | self._numbers.read()
        return (load_no <= state["last"]) & ~load_no.isin(state["unfinished"])
