"""The command-line runner lists every job and runs one over a folder."""

import pytest

from shopwise.__main__ import main


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
