"""The snapshot store: one file per folder and source, written by many tasks."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from vendra import jobs
from vendra.plans.publish import intake_folder
from vendra.sources.manifest import SNAPSHOTS_PER_TASK

FOLDERS = 3 * SNAPSHOTS_PER_TASK
NEWEST = {f"R{k:03d}": 1 if k else 499 for k in range(FOLDERS)}


@pytest.fixture
def uploads(spark, tmp_path) -> str:
    """Two invoice uploads in each folder, many in the first, and files that do not count."""
    start, name = datetime(2025, 1, 1), "Concentrado_Facturas.xlsx"
    rows = [(f"{folder}/Concentrado_Facturas {n}.xlsx", f"Concentrado_Facturas {n}.xlsx", start + timedelta(minutes=n), 10)
            for folder, newest in NEWEST.items() for n in range(newest + 1)]
    later = start + timedelta(days=9)
    rows += [(f"R000/sub/{name}", name, later, 10), (f"R001/{name}", name, later, 26_214_401),
             ("R002/notes.txt", "notes.txt", later, 10), (None, None, None, None)]
    spark.createDataFrame(rows, "path string, name string, modified_at timestamp_ntz, size bigint") \
        .write.parquet(f"{tmp_path}/file_manifest.parquet")
    return str(tmp_path)


def check_store(spark, root: str) -> None:
    """Each folder's newest upload is stored, and no task wrote more than its share."""
    store = f"{intake_folder(spark, root)}/snapshots"
    stored = spark.read.parquet(store).select("folder", "canonical_name", "path").collect()
    assert sorted(map(tuple, stored)) == [
        (folder, "Concentrado_Facturas.xlsx", f"{folder}/Concentrado_Facturas {n}.xlsx") for folder, n in NEWEST.items()]
    by_task = Counter(file.name.split("-")[1] for file in Path(store).rglob("part-*.parquet"))
    assert max(by_task.values()) <= SNAPSHOTS_PER_TASK


def test_intake_writes_snapshots_in_many_tasks(spark, uploads):
    taken = jobs.source_intake(spark, uploads).collect()
    assert {r.folder: r.uploads for r in taken} == {folder: n + 1 for folder, n in NEWEST.items()}
    check_store(spark, uploads)


def test_replacing_writes_snapshots_in_many_tasks(spark, uploads):
    actions = jobs.snapshot_replace(spark, uploads).collect()
    assert {r.folder: (r.action, r.uploads) for r in actions} == {
        folder: ("replaced", n + 1) for folder, n in NEWEST.items()}
    check_store(spark, uploads)
