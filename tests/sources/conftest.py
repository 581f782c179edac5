import pytest

from tractwise.runtime import BROADCAST_LIMIT_SETTING
from tractwise.sources.scans import PART_BYTES_SETTING


@pytest.fixture
def no_broadcasts(configure) -> None:
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["whole files", "broadcast headers", "joined headers"])
def every_route(request, configure) -> None:
    if request.param != "whole files":
        configure(PART_BYTES_SETTING, 4)
    if request.param == "joined headers":
        request.getfixturevalue("no_broadcasts")
