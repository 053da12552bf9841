"""The command-line entry runs a refresh, serves the table and runs named queries."""

from __future__ import annotations

import os
import tempfile

import pytest

from pricelens.__main__ import main


def test_cli_rejects_unknown_query(sf0001):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", sf0001])
