"""Grouping very many small records of integers, which travel as parcels of compressed columns.

A row for each record would be several times its size, so all records that leave one place for one
bucket make a single row. That pays only while there are many of them. So a sender fills at most
``MAX_FAN_OUT`` parcels, and more buckets than that are reached as in a radix sort: in several
shuffles, each of which settles one digit of a bucket's number.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# Up to here, the overhead of ever smaller parcels costs less than another shuffle would.
MAX_FAN_OUT = 2**14

SHUFFLE_BLOCK_SCHEMA = "bucket bigint, columns array<binary>"

# Columns of 64-bit integers. The first is the route, a hash: records of equal route meet in one bucket.
Records = Sequence[np.ndarray]


@dataclass(frozen=True)
class Buckets:
    """So many buckets as ``hops`` digits to the base ``fan_out`` can number."""

    fan_out: int
    hops: int

    @staticmethod
    def at_least(buckets: int) -> "Buckets":
        """The fewest hops that reach that many buckets, and the largest parcels that those hops allow."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= buckets)
        return Buckets(
            next(fan_out for fan_out in count(1) if fan_out**hops >= buckets), hops
        )

    def send(self, records: Records, sender: int, hop: int = 0) -> pa.RecordBatch:
        """Inside a task: the records as ``PARCELS``. Senders should have evenly spread numbers, such as hashes."""
        routes, *columns = records
        onward, digits = np.divmod(
            routes.view(np.uint64) % self.fan_out ** (self.hops - hop), self.fan_out
        )
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        members = (
            np.split(order, np.flatnonzero(np.diff(digits[order])) + 1)
            if len(order)
            else []
        )
        place = self.fan_out**hop
        other_digits = (
            sender % self.fan_out**self.hops - sender // place % self.fan_out * place
        )
        names = pa.array(
            [other_digits + int(digits[rows[0]]) * place for rows in members],
            pa.int64(),
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        packed = [
            [compress(_to_byte_planes(column[rows])) for column in (onward, *columns)]
            for rows in members
        ]
        return pa.record_batch(
            {"bucket": names, "columns": pa.array(packed, pa.list_(pa.binary()))}
        )

    def deliver(
        self,
        parcels: DataFrame,
        function: Callable[[Records, int], pa.RecordBatch],
        schema: str,
        combine: Callable[[Records], Records] = tuple,
    ) -> DataFrame:
        """Apply ``function`` to each bucket's records and number. Those that meet on the way pass ``combine``."""

        def regrouped(parcels: DataFrame, hop: int) -> DataFrame:
            def arrive(rows: pa.Table) -> pa.Table:
                records = _deserialise_blocks(rows)
                bucket = rows["bucket"][0].as_py()
                result = (
                    function(records, bucket)
                    if hop == self.hops
                    else self.send(combine(records), bucket, hop)
                )
                return pa.Table.from_batches([result])

            return parcels.groupBy("bucket").applyInArrow(
                arrive, schema if hop == self.hops else SHUFFLE_BLOCK_SCHEMA
            )

        for hop in range(1, self.hops + 1):
            parcels = regrouped(parcels, hop)
        return parcels


def _to_byte_planes(column: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, so that unused bytes compress to nothing."""
    return column.view(np.uint8).reshape(-1, 8).T.tobytes()


def _deserialise_blocks(parcels: pa.Table) -> Records:
    """The records, in an order that doesn't depend on the parcels', so that a rerun task does as it did before."""
    decompress = zstandard.ZstdDecompressor().decompress
    records = []
    for column in zip(*sorted(parcels["columns"].to_pylist())):
        planes = np.hstack(
            [
                np.frombuffer(decompress(packed), np.uint8).reshape(8, -1)
                for packed in column
            ]
        )
        records.append(np.stack(planes, axis=1).view(np.int64).ravel())
    return records
