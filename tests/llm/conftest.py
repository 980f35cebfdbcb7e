import pytest

from triplescape.llm.common import batches
from triplescape.llm.common.components import EDGES_PER_TASK_CONF
from triplescape.llm.common.linking import TEXTS_PER_CHUNK_CONF
from triplescape.runtime.session import overridden


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the batch slice size so that small inputs cross slice boundaries."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 3000)


@pytest.fixture
def tiny_groups(spark, tiny_tasks, tiny_slices):
    """Lower the chunk and task limits so that small groups are split and partitioned like very large ones."""
    with overridden(spark, {TEXTS_PER_CHUNK_CONF: 8, EDGES_PER_TASK_CONF: 150}):
        yield
