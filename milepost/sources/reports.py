"""Small JSON reports about a run, such as its status, counts or model quality metrics."""

import json
import logging

from pyspark.sql import SparkSession

from milepost.sources.files import FileSystem

logger = logging.getLogger(__name__)


class Journal:
    """An append-only log of numbered JSON files in one directory, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._files = FileSystem(spark, path)

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty."""
        filename = self._files.last_name(self._path, "*.json")
        return int(filename.removesuffix(".json")) if filename else 0

    def read(self, sequence_number: int) -> dict:
        return json.loads(self._files.read_text(self._file(sequence_number)))

    def add(self, sequence_number: int, entry: dict) -> None:
        """Write an entry. Raise ``StorageError`` if the sequence number already exists."""
        self._files.publish_text(self._file(sequence_number), json.dumps(entry))

    def _file(self, sequence_number: int) -> str:
        return f"{self._path}/{sequence_number:010d}.json"


class Report(Journal):
    """A journal of human-readable metrics that also logs each entry it writes."""

    def write(self, **metrics: object) -> None:
        logger.info("%s: %s", self._path, metrics)
        self.add(self.last_number() + 1, metrics)

    def latest(self) -> dict:
        return self.read(self.last_number())
