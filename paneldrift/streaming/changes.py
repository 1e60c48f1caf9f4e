"""Changes to a table that take several steps, finished by the next run if one is interrupted.

A change is staged in a folder of its own before the table is touched, and the table notes that folder as
pending until the change has been applied in full. Whoever changes the table next applies a pending change
first. An interruption while the note itself is written leaves none, which is right both before the table
is touched and after the change is done. One writer at a time may change a table.

The folder is deleted once its change is applied. That of an interrupted run stays in ``staging``; nothing
reads it again once the next change is done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from paneldrift.session import delete_path, path_exists, write_file


def pending_change(spark: SparkSession, table: str) -> str | None:
    """The staged folder whose change was begun but not finished."""
    note = f"{table}/staging/pending"
    row = spark.read.text(note).first() if path_exists(spark, note) else None
    return f"{table}/staging/{row.value}" if row and row.value else None


def finish_change(spark: SparkSession, table: str, apply: Callable[[str], None]) -> None:
    """Apply the change that an interrupted run has left pending, if there is one."""
    folder = pending_change(spark, table)
    if folder:
        apply(folder)
        write_file(spark, f"{table}/staging/pending", b"")


def change(spark: SparkSession, table: str, stage: Callable[[str], None], apply: Callable[[str], None]) -> None:
    """``stage`` a change in a new folder, then ``apply`` it; applying twice must do no harm."""
    name = uuid.uuid4().hex
    folder = f"{table}/staging/{name}"
    stage(folder)
    write_file(spark, f"{table}/staging/pending", name.encode())
    apply(folder)
    write_file(spark, f"{table}/staging/pending", b"")
    delete_path(spark, folder)
