"""Python workers outlive their tasks, so memory that a task has freed goes back to the system."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa

from roastline.llm.stages import BATCH_BYTES, Stages
from roastline.llm.words import by_size


def _resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 2**20


def test_a_new_task_returns_what_earlier_ones_have_freed():
    small = [np.ones(1000) for _ in range(40_000)]
    pin = np.ones(1000)  # lies above the others, so the heap can't shrink from its end
    del small
    before = _resident_mb()
    assert list(by_size([])) == []
    assert _resident_mb() < before - 150 and pin.sum() == 1000


def test_stored_stages_pass_long_rows_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n": pa.array([batch.num_rows]), "size": pa.array([batch.nbytes])})

    long = spark.range(0, 3000, numPartitions=1).selectExpr("repeat('a', 20000) text")
    found = Stages(spark).keep(long.mapInArrow(sizes, "n long, size long")).collect()
    assert sum(r.n for r in found) == 3000
    assert max(r.size for r in found) < 2 * BATCH_BYTES


def test_slices_hold_every_row_once_and_about_the_same_text():
    lengths = [3, 0, 50, 7, 7, 7, 200, 1, 0, 30, 30, 30, 30, 2]
    batches = [pa.record_batch({"i": [i], "text": ["x" * n]}) for i, n in enumerate(lengths)]
    for given in (batches, [pa.concat_batches(batches)], [pa.concat_batches(batches[:8]), *batches[8:]]):
        made = list(by_size(given, most=60))
        assert [i for b in made for i in b["i"].to_pylist()] == list(range(len(lengths)))
        assert all(b.num_rows == 1 or sum(map(len, b["text"].to_pylist())) <= 60 for b in made)
        assert len(made) <= 8
