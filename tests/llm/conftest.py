from __future__ import annotations

import pytest

from emberwatch.llm import limits


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr(limits, "BROADCAST_BYTES", -1)


@pytest.fixture
def tiny_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the block size so that a few similar texts exercise the code paths for large groups."""
    monkeypatch.setattr(limits, "BLOCK_TEXTS", 6)
