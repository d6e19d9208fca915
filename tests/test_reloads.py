"""Test rebuilds, backfills, refreshes and late-arriving shard files for existing serving tables."""

import json

import numpy as np
import pytest

from larder.operators.encoders import PlaceholderEncoder, SentenceEncoder
from larder.plans.publish import copy_by_shards
from larder.plans.transform import ALL_TABLES, cleaned_table
from larder.streaming.scheduled import ScheduledLoad
from larder.streaming.shard_files import ShardFileScheduler, scheduled_file_load
from tests import brute_force
from tests.builders import (
    gzip_lines,
    list_data_files,
    make_df,
    product,
    products,
    review_line,
    reviews,
)
from tests.comparison import assert_same_rows, rows_of


def make_rejecting_encoder(*rejected_texts: str) -> SentenceEncoder:
    """Return a stub encoder that raises if a batch contains any of `rejected_texts`."""

    def encode(batch: list[str]) -> np.ndarray:
        if set(batch) & set(rejected_texts):
            raise OSError("the model refuses this text")
        return np.ones((len(batch), 384))

    return SentenceEncoder(lambda: encode, tasks=1)


def test_copy_uses_one_transaction_per_batch_of_whole_shards(spark):
    class RecordingSink(list):
        def recreate(self, df):
            self.append(("recreate", rows_of(df.distinct())))

        def add_new(self, df):
            self.append(("add", rows_of(df.distinct())))

    df = make_df(
        spark, "shard_no bigint", [(shard,) for shard in (1, 2, 2, 3, 5, 5, 5, 5, 6)]
    )
    copy_by_shards(df, calls := RecordingSink(), recreates=True, max_rows=3)
    assert calls == [
        ("recreate", [(1,)]),
        ("add", [(2,), (3,)]),
        ("add", [(5,)]),
        ("add", [(6,)]),
    ]


@pytest.fixture
def deliver(tmp_path):
    def write_landing_file(relative_path: str, content: bytes) -> str:
        path = tmp_path / "landing" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        return str(tmp_path / "landing")

    return write_landing_file


def test_shard_failure_preserves_earlier_ledger_entries(spark, folder, deliver):
    for shard_no, text in enumerate(["Fine", "Poison", "Fine"], start=1):
        content = gzip_lines(review_line(f"U{shard_no}", text=text))
        landing_dir = deliver(f"reviews/reviews_shard_{shard_no:06d}.jsonl.gz", content)
    job = ScheduledLoad(
        products(spark, product(1)), make_rejecting_encoder("poison"), folder, None, 0
    )
    with pytest.raises(Exception, match="refuses this text"):
        ShardFileScheduler(job, landing_dir).run_once()
    assert_same_rows(job.ledger.read(), [(1, 1, 1, 1, 1, 1)])


def test_small_file_backlog_is_compacted_in_one_load(spark, folder, encoder, deliver):
    shard_numbers = range(1, 2400, 2)
    for shard_no in shard_numbers:
        content = gzip_lines(review_line(f"U{shard_no}"))
        landing_dir = deliver(f"reviews/reviews_shard_{shard_no:06d}.jsonl.gz", content)
    job = ScheduledLoad(products(spark, product(1)), encoder, folder, None, 0)
    ShardFileScheduler(job, landing_dir).run_once()
    assert_same_rows(
        job.ledger.read(), [(n, 1, 1, int(n == 1), 1, 1) for n in shard_numbers]
    )
    assert len(list_data_files(job.ledger.path)) == 1
    for table_name in ALL_TABLES:
        cleaned_df = cleaned_table(spark, folder, table_name).read_verified()
        assert_same_rows(cleaned_df.select("shard_no"), [(n,) for n in shard_numbers])
        assert len(cleaned_df.inputFiles()) < len(shard_numbers) / 4


def test_file_load_ledger_matches_brute_force(spark, data_dir):
    expected = brute_force.expected_file_ledger(data_dir)
    assert expected
    assert_same_rows(scheduled_file_load(spark, data_dir), expected)
