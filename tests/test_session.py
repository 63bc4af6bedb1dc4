"""Tests for temporary config overrides, concurrent jobs, and shared scratch storage."""

from threading import Barrier

import pytest

from orderlake.session import use_default_conf, override_conf, run_concurrently
from orderlake.sources.scratch import materialize, new_scratch_path


def test_override_conf_restores_settings_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), override_conf(
        spark, {"spark.sql.shuffle.partitions": "3", "a": "b"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_session_conf_takes_precedence_over_defaults(spark):
    with use_default_conf(spark, {"spark.sql.shuffle.partitions": "3", "a": "b"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("a") == "b"


def test_jobs_run_concurrently(spark):
    barrier = Barrier(3, timeout=30)
    assert sorted(run_concurrently(spark, *[barrier.wait] * 3)) == [0, 1, 2]


def test_run_concurrently_propagates_job_failure(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(checkpoint_dir in path for path in df.inputFiles())
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "numbers")
