"""Tests for reading feed pages. The malformed bodies and the token are synthetic."""

from __future__ import annotations

import io
import json
import re
import urllib.request

import pytest

from surveymart.schemas import FEED_PAGES
from surveymart.sources.fetch import make_http_fetcher
from surveymart.sources.tables import read_table
from tests.small_district import make_page

UNREADABLE_BODIES = [
    None,
    "",
    "null",
    '{"id": "a"}',
    "[1]",
    "[null]",
    '[""]',
    "[[]]",
    '["{}"]',
    '[{"id": "a"}, 2]',
    '[{"id": "a"}',
    '[{"id": "a"}] and more',
    '[{"id": "a"}]]',
    '[{"id": "a"}]}',
    '[{"id": "a"}], []',
    '[{"id":"a"}]],"x":[[1]',
    '[]],"values":[[{}],[{"id":"a"}]',
    "[{'id': 'a'}]",
    '[{"id": NaN}]',
    '[{"id": 01.5}]',
    '[{"id": 1.}]',
    '[{"other": "line\nbreak"}]',
]


def test_http_fetcher_sends_query_params_and_token(monkeypatch):
    def fake_urlopen(request, timeout):
        return io.BytesIO(
            f"{request.full_url} {request.get_header('Authorization')}".encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    body = make_http_fetcher("https://feed.example/answers", "made-up")(
        {"page": "2", "after": "2024-01-29"}
    )
    assert body == "https://feed.example/answers?page=2&after=2024-01-29 token made-up"
