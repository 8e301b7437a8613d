from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.parcels import MAX_FAN_OUT, SHUFFLE_BLOCK_SCHEMA, Buckets
from tallyhouse.llm.words import splitmix64


def test_shuffle_delivers_each_record_once_and_colocates_equal_keys(spark):
    def to_record_batch(records, bucket):
        return pa.record_batch(
            {"bucket": np.full(len(records[1]), bucket), "value": records[1]}
        )

    buckets = Buckets(fan_out=3, hops=3)
    values = np.arange(-150, 150)
    batches = [
        buckets.send((splitmix64(values.view(np.uint64)), values), sender)
        for sender in (0, 13, 26, 2**64 - 1)
    ]
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(batches), SHUFFLE_BLOCK_SCHEMA
    )
    row_counts = Counter(
        buckets.deliver(
            blocks_df, to_record_batch, "bucket bigint, value bigint"
        ).collect()
    )
    assert sorted(row.value for row in row_counts) == values.tolist() and set(
        row_counts.values()
    ) == {len(batches)}
    assert {row.bucket for row in row_counts} == set(range(27))


@pytest.mark.parametrize(
    ("wanted", "hops"),
    [(1, 1), (MAX_FAN_OUT, 1), (MAX_FAN_OUT + 1, 2), (MAX_FAN_OUT**2 + 1, 3)],
)
def test_bytes_per_record_are_bounded_for_any_bucket_count(wanted, hops):
    buckets = Buckets.at_least(wanted)
    hashes = splitmix64(np.arange(500_000, dtype=np.uint64))
    blocks = buckets.send((splitmix64(hashes), hashes), sender=1)
    assert buckets.hops == hops and wanted <= buckets.fan_out**hops < 1.1 * wanted
    assert len(blocks) <= MAX_FAN_OUT and blocks.nbytes < 12 * len(hashes)


def test_empty_input_returns_no_shuffle_blocks():
    assert not len(Buckets.at_least(5).send(np.zeros((2, 0), np.int64), sender=0))
