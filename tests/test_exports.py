"""Tests that exports are streamed in full and in the expected number of micro-batches."""

from itertools import pairwise

import pytest

from orderlake.sources.exports import NUM_BATCHES, ExportReader
from orderlake.streaming.runner import drain
from tests.support import assert_rows_equal, collect_rows

TOPIC = "member_topic"


@pytest.fixture
def sample(spark, data_dir) -> ExportReader:
    return ExportReader(spark, str(data_dir / "sf0.001"))


def collect_batches(stream_df, lake) -> list[list[tuple]]:
    batches = []
    arrivals_df = stream_df.select("broker_ts", "offset_no")
    drain(
        arrivals_df,
        lake.checkpoint("batches"),
        lambda batch_df, _: batches.append(collect_rows(batch_df)),
    )
    return batches


def test_single_file_is_split_into_multiple_batches(sample, lake):
    batches = collect_batches(sample.stream_in_batches(TOPIC), lake)
    assert len(batches) == NUM_BATCHES
    assert_rows_equal(sample[TOPIC], sum(batches, []), "broker_ts", "offset_no")


def test_topic_batches_respect_max_batch_size(spark, sample, lake):
    topic, max_batch_size = sample.topic_in_batches(TOPIC)
    batches = collect_batches(topic.stream(spark, max_batch_size), lake)
    assert [len(batch) <= max_batch_size for batch in batches] == [True] * NUM_BATCHES


def test_replays_topic_in_arrival_order(spark, sample, lake):
    batches = collect_batches(
        sample.topic_in_arrival_order(TOPIC, 17).stream(spark, 17), lake
    )
    assert {len(batch) for batch in batches[:-1]} == {17}
    assert all(
        max(batch)[0] <= min(next_batch)[0] for batch, next_batch in pairwise(batches)
    )
    assert_rows_equal(sample[TOPIC], sum(batches, []), "broker_ts", "offset_no")
