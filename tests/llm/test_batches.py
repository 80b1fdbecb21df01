"""Memory of the workers that run text functions."""

from __future__ import annotations

import re
import sys

import pytest

from cuadro.llm.batches import release_memory


def resident_mb() -> float:
    with open("/proc/self/status") as f:
        return int(re.search(r"VmRSS:\s+(\d+)", f.read())[1]) / 1024


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_freed_memory_goes_back_to_the_system():
    pieces = [bytes(5000) for _ in range(30_000)]
    kept, full = pieces[::1000], resident_mb()
    del pieces
    release_memory()
    assert len(kept) == 30 and resident_mb() < full - 100
