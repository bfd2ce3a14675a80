"""Fault injection helpers that simulate commit failures and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from martwright.sources import files


@contextmanager
def stopped_at_commit(table: Path | str, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before or just after a commit to `table`, and assert that the job raises it."""
    original_publish = files.publish_text

    def publish_or_fail(spark, path: str, text: str) -> None:
        is_target_commit = path.startswith(f"{table}/_commits/")
        if just_after or not is_target_commit:
            original_publish(spark, path, text)
        if is_target_commit:
            raise RuntimeError("stopped by the test")

    with patch.object(files, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def evict_cached_blocks(spark: SparkSession) -> None:
    """Unpersist all cached RDDs to force recomputation, simulating the loss of all executors."""
    for rdd in list(spark._jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)
