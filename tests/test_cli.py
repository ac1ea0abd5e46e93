from __future__ import annotations

import json

import pytest

from surveymart.catalog import QUERIES
from surveymart.cli import main
from tests.small_district import submissions


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
