import pytest

from starsift.llm import frames


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure, monkeypatch):
    """Run a test twice: with default settings and with broadcast joins disabled."""
    if request.param == "shuffled":
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
