from __future__ import annotations

import pytest

from starloom.llm import jobs, tasks


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the slice size so that tasks split even a small table into many slices."""
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4000)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return jobs.get_vocabulary_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")
