"""Revision markers that let streams detect table rewrites instead of reading rewritten files as new rows."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from dealsieve.sources import storage

REVISION_MARKER_FILE = "_REVISION"
INCOMPLETE_REVISION = "unfinished"


def revision(spark: SparkSession, table: str) -> str:
    """Return the revision id of the table at this path. It is initially empty and changes on every rewrite."""
    marker = storage.join(table, REVISION_MARKER_FILE)
    return (
        storage.read_text(spark, marker)
        if storage.is_directory(spark, table) and storage.exists(spark, marker)
        else ""
    )


@contextmanager
def revising(spark: SparkSession, table: str) -> Iterator[None]:
    """Mark a table with `INCOMPLETE_REVISION` during a rewrite, and assign a new revision id on success."""
    storage.write_text(
        spark, storage.join(table, REVISION_MARKER_FILE), INCOMPLETE_REVISION
    )
    yield
    storage.write_text(
        spark, storage.join(table, REVISION_MARKER_FILE), uuid.uuid4().hex
    )
