"""The near-duplicate join deals its buckets of keys evenly, so that no task holds several in memory."""

from __future__ import annotations

import pytest

from yieldstar.llm import near_duplicates as join


@pytest.mark.parametrize("step", ["_shared_keys", "_prefix_groups"])
def test_each_task_gets_one_bucket(spark, monkeypatch, step):
    original = getattr(join, step)

    def watched(*settings):
        run = original(*settings)

        def task(batches):
            buckets = set()

            def seen():
                for batch in batches:
                    buckets.update(batch.column(0).to_pylist())
                    assert len(buckets) == 1, f"one task got buckets {sorted(buckets)}"
                    yield batch

            return run(seen())

        return task

    monkeypatch.setattr(join, step, watched)
    texts = [(i, " ".join(str(i // 2 * 1000 + word) for word in range(100))) for i in range(200)]
    classes = join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in classes.collect()} == {(i, i // 2 * 2) for i in range(200)}
