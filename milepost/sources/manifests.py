"""Per-table snapshot metadata: storage layout, key ranges and their checksums."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from milepost.sources.database import PartitionSpec
from milepost.sources.files import FileSystem
from milepost.sources.ranges import Checksum, KeyRanges

# Spark's readers ignore files whose names start with an underscore.
_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata stored in the directory of a snapshot table.

    Attributes:
        schema: The schema of the source table.
        buckets: The snapshot's bucket count if the table was written with a layout; otherwise 0.
        crowded: IDs of the hot-key students whose rows are stored outside the buckets.
        database_split: The partition spec used to read the table, if it came from a database.
    """

    schema: StructType
    buckets: int = 0
    crowded: Sequence[str] = ()
    database_split: PartitionSpec | None = None
    ranges: KeyRanges = KeyRanges()
    checksums: Sequence[Checksum] = ()

    def reusable_split(self, requested_spec: PartitionSpec) -> PartitionSpec | None:
        """Return the stored partition spec if it matches the request and is not stale.

        A spec is stale once any partition exceeds twice the size of the original largest one.
        """
        stored_spec = self.database_split
        if (
            not stored_spec
            or PartitionSpec(stored_spec.column, stored_spec.parts) != requested_spec
        ):
            return None
        is_stale = any(
            checksum.rows > 2 * stored_spec.largest_part for checksum in self.checksums
        )
        return None if is_stale else stored_spec

    def write(self, spark: SparkSession, table_path: str) -> None:
        text = json.dumps(asdict(self) | {"schema": self.schema.jsonValue()})
        FileSystem(spark, table_path).publish_text(
            f"{table_path}/{_MANIFEST_FILE}", text
        )

    @classmethod
    def read(cls, spark: SparkSession, table_path: str) -> Self:
        """Read the table's manifest, defaulting to no layout and no checksums if it is missing."""
        fs = FileSystem(spark, table_path)
        if not fs.exists(f"{table_path}/{_MANIFEST_FILE}"):
            return cls(spark.read.parquet(table_path).schema)
        raw_fields = json.loads(fs.read_text(f"{table_path}/{_MANIFEST_FILE}"))
        parsed_fields = {
            "schema": StructType.fromJson(raw_fields["schema"]),
            "database_split": raw_fields["database_split"]
            and PartitionSpec(**raw_fields["database_split"]),
            "ranges": KeyRanges(**raw_fields["ranges"]),
            "checksums": [Checksum(*entry) for entry in raw_fields["checksums"]],
        }
        return cls(**raw_fields | parsed_fields)
