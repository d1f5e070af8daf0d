"""Generator calls: one for each task that needs a text, also after a stop or in a second run."""

from __future__ import annotations

import os
import uuid

import pytest

from bookpulse.plans import jobs
from bookpulse.sources.standing import StandingTables


@pytest.fixture
def counted(tmp_path):
    """A generator that leaves a file for every call, and the number of calls so far."""
    folder = tmp_path / "calls"
    folder.mkdir()

    def generator(prompt):
        (folder / uuid.uuid4().hex).write_text(prompt, encoding="utf-8")
        if len(prompt) % 7 == 0:
            raise TimeoutError("no answer")
        return {1: None, 2: "生成失败：made up for the test"}.get(len(prompt) % 7, "text for " + prompt[:20])

    return generator, lambda: len(os.listdir(folder))


def test_retries_replace_only_what_failed(spark, data_root, tmp_path, counted, monkeypatch):
    generator, calls = counted
    folder, location = f"{data_root}/sf0.01", str(tmp_path / "results")
    before = {r.task_id: r for r in spark.read.parquet(f"{folder}/generation_results.parquet").collect()}
    commit = StandingTables.commit

    def stopped(self, changes):
        if self.versions():
            raise OSError("the job was stopped")
        return commit(self, changes)

    with monkeypatch.context() as broken:
        broken.setattr(StandingTables, "commit", stopped)
        with pytest.raises(OSError, match="stopped"):
            jobs.retry_generation_job(spark, folder, generator, location)
    made = calls()
    after = {r.task_id: r for r in jobs.retry_generation_job(spark, folder, generator, location).collect()}
    assert calls() == made > 0
    assert after.keys() == before.keys()
    for task_id, r in after.items():
        old = before[task_id]
        bad = old.status != "completed" or not old.content or old.content.startswith(("生成失败：", "生成内容时"))
        assert r.retried == bad
        if not bad:
            assert tuple(r)[:-1] == tuple(old)
            continue
        assert (r.tags, r.tag_infos, r.writing_type, r.created_at, r.user_id) == (old.tags, old.tag_infos, old.writing_type, old.created_at, old.user_id)
        assert r.updated_at >= old.updated_at
        assert (r.status == "completed" and r.content.startswith("text for ") and r.error is None) or (
            r.status == "failed" and r.content is None and r.error)
    assert {r.status for r in after.values() if r.retried} == {"completed", "failed"}


def test_a_second_run_calls_nothing(spark, data_root, tmp_path, counted):
    generator, calls = counted
    folder, location = f"{data_root}/sf0.001", str(tmp_path / "results")
    first = jobs.generate_batch_job(spark, folder, generator, location).count()
    assert calls() == first > 0
    assert jobs.generate_batch_job(spark, folder, generator, location).count() == 0
    assert calls() == first
