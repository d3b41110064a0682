import pytest

from wakeline.operators import skew


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, then with salted joins as if the lookup tables were too large to broadcast."""
    if request.param == "salted":
        monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(skew, "HOT_ROWS", 20)
