"""Checksums per key range, used to locate differences between two copies of a table."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rand, shiftright

from milepost.sources.database import PartitionSpec, literal, normalize_boundaries

_SAMPLES_PER_RANGE = 32
# Hashes are summed in chunks of this many bits, since longs sum much faster than wide decimals.
# A long can hold such a sum over two trillion rows without overflowing.
_PART_BITS = 22


class Checksum(NamedTuple):
    """A row count and the sum of the rows' 64-bit hashes.

    The sum is independent of row order, counts duplicates, and is additive across ranges.
    """

    rows: int = 0
    hash_sum: int = 0

    @classmethod
    def total(cls, checksums: Collection[Self]) -> Self:
        return cls(*map(sum, zip(*checksums)))


@dataclass(frozen=True)
class KeyRanges:
    """The ranges of a column defined by the ascending boundaries in ``cuts``, indexed from 0.

    The outer ranges are unbounded and the first includes nulls. With no boundaries, the whole
    table is a single range.
    """

    column: str | None = None
    cuts: Sequence[int | str] = ()

    @classmethod
    def of(cls, df: DataFrame, spec: PartitionSpec | None) -> Self:
        """Build ranges from a spec, using quantiles of a bounded sample if no boundaries are set."""
        if spec is None:
            return cls()
        boundaries = spec.cuts
        if boundaries is None:
            randomized_df = df.select(spec.column).dropna().orderBy(rand(0))
            sample = sorted(
                key for (key,) in randomized_df.take(spec.parts * _SAMPLES_PER_RANGE)
            )
            boundaries = normalize_boundaries(
                sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
            )
        return cls(spec.column, sorted(set(boundaries)))

    def checksums(self, df: DataFrame) -> list[Checksum]:
        """Compute each range's checksum over all columns in one scan, shuffling only aggregates."""
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_args = ", ".join(
            f"`{name}`, isnull(`{name}`)" for name in sorted(df.columns)
        )
        range_id = expr(self._search(0, len(self.cuts))).alias("number")
        hashed_df = df.select(range_id, expr(f"xxhash64({hash_args})").alias("hash"))
        shifts = range(0, 64, _PART_BITS)
        *low_chunks, signed_chunk = (shiftright("hash", shift) for shift in shifts)
        chunks = [
            *(chunk.bitwiseAND(2**_PART_BITS - 1) for chunk in low_chunks),
            signed_chunk,
        ]
        aggregates = (
            hashed_df.groupBy("number").agg(F.count("*"), *map(F.sum, chunks)).collect()
        )
        checksum_by_range = {
            range_id: Checksum(
                count, sum(total << shift for total, shift in zip(totals, shifts))
            )
            for range_id, count, *totals in aggregates
        }
        return [
            checksum_by_range.get(range_id, Checksum())
            for range_id in range(len(self.cuts) + 1)
        ]

    def within(self, range_ids: Collection[int]) -> Column:
        """Build a filter for the given ranges, using bounds to allow Parquet predicate pushdown."""
        predicates = []
        for _, group in groupby(
            enumerate(sorted(range_ids)), lambda pair: pair[1] - pair[0]
        ):
            consecutive_ids = [range_id for _, range_id in group]
            predicates.append(self._between(consecutive_ids[0], consecutive_ids[-1]))
        return expr(" OR ".join(predicates) or "false")

    def _between(self, first: int, last: int) -> str:
        upper_predicate = (
            f"{self.column} < {literal(self.cuts[last])}"
            if last < len(self.cuts)
            else "true"
        )
        if first > 0:
            return f"({self.column} >= {literal(self.cuts[first - 1])} AND {upper_predicate})"
        return (
            f"({upper_predicate} OR {self.column} IS NULL)"
            if self.cuts
            else upper_predicate
        )

    def _search(self, first: int, last: int) -> str:
        """Build SQL that binary-searches ranges ``first`` to ``last`` for a row's range ID."""
        if first == last:
            return f"int({first})"
        middle = (first + last) // 2
        upper = self._search(middle + 1, last)
        lower = self._search(first, middle)
        return f"if({self.column} >= {literal(self.cuts[middle])}, {upper}, {lower})"
