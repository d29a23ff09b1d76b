"""Check that a reused Python worker releases memory when a task finishes."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from gigboard.llm.memory import releasing_memory

PROC_STATUS_PATH = Path("/proc/self/status")


def resident_mb() -> float:
    return int(re.search(r"RssAnon:\s+(\d+)", PROC_STATUS_PATH.read_text())[1]) / 1024


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="Resident memory is read from /proc."
)
def test_finished_task_releases_memory():
    @releasing_memory
    def allocate_and_measure(sizes):
        for size in sizes:
            arrays = [pa.array(np.arange(size)).cast("string") for _ in range(100)]
            yield sum(map(len, arrays)), resident_mb()

    [(n_values, task_rss_mb)] = allocate_and_measure(iter([100_000]))
    assert n_values == 10_000_000 and resident_mb() < task_rss_mb - 50
