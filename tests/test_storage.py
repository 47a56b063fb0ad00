"""Tests for scratch storage and concurrent step execution."""

from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from haulbook.concurrency import run_concurrently
from haulbook.storage import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_with_count,
    new_scratch_path,
    temporary_scratch,
)


def scratch_file(spark):
    (file,) = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    return Path(urlparse(file).path)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    assert scratch_file(spark).is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="on-a-cluster", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize("size", [0, 7])
def test_materialize_with_count_returns_written_row_count(spark, size):
    df, count = materialize_with_count(spark.range(size).distinct(), "test")
    assert df.count() == count == size


def test_temporary_scratch_cleans_up_only_its_own_tables_on_failure(spark):
    existing_file = scratch_file(spark)
    with pytest.raises(InterruptedError), temporary_scratch(spark):
        temp_files = [
            scratch_file(spark),
            *run_concurrently(spark, lambda: scratch_file(spark)),
        ]
        assert all(file.exists() for file in temp_files)
        raise InterruptedError
    assert not any(file.exists() for file in temp_files)
    assert existing_file.exists() and scratch_file(spark).exists()


def test_concurrent_steps_inherit_local_properties_and_return_in_order(spark):
    both_started = Barrier(2, timeout=30)
    context = spark.sparkContext

    def step(name):
        both_started.wait()
        return name, context.getLocalProperty("depot")

    context.setLocalProperty("depot", "north")
    assert run_concurrently(spark, lambda: step("a"), lambda: step("b")) == [
        ("a", "north"),
        ("b", "north"),
    ]


def test_step_exception_is_raised_after_other_steps_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
