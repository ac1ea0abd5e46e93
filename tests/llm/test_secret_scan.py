"""Tests for secret scanning. All credentials and keys are fake: structurally valid, with placeholder content."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import textwrap

import hypothesis
import pytest
from hypothesis import strategies as st
from surveymart.llm.queries import secret_spans
from surveymart.llm.secret_scan import PLAIN_KINDS, find_secrets


def der(tag: int, *contents: bytes) -> bytes:
    content = b"".join(contents)
    length_bytes = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + content


def ssh_string(content: bytes) -> bytes:
    return len(content).to_bytes(4) + content


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(label: str, data: bytes, headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', FILLER[:signature_bytes]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


FILLER = bytes(range(100, 228))
RSA_ALGORITHM = der(0x30, der(6, bytes.fromhex("2a864886f70d010101")), der(5))
RSA = der(0x30, der(2, b"\0"), *[der(2, FILLER)] * 8)
PKCS8 = der(0x30, der(2, b"\0"), RSA_ALGORITHM, der(4, RSA))
EC = der(0x30, der(2, b"\1"), der(4, FILLER[:32]), der(0xA0, der(6, b"\x2a")))
ENCRYPTED = der(
    0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d"))), der(4, FILLER)
)
PUBLIC = der(0x30, RSA_ALGORITHM, der(3, FILLER))
OPENSSH = (
    b"openssh-key-v1\0"
    + ssh_string(b"none") * 2
    + ssh_string(b"")
    + (1).to_bytes(4)
    + ssh_string(FILLER) * 2
)
CIPHER_HEADERS = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"

CONFIRMED_SECRETS = [
    ("rsa_private_key", encode_pem("RSA PRIVATE KEY", RSA)),
    ("pkcs8_private_key", encode_pem("PRIVATE KEY", PKCS8).replace("\n", "\\n")),
    ("ec_private_key", b64(EC)),
    ("ec_private_key", EC.hex().upper()),
    ("encrypted_private_key", encode_pem("ENCRYPTED PRIVATE KEY", ENCRYPTED)),
    ("encrypted_private_key", encode_pem("RSA PRIVATE KEY", FILLER, CIPHER_HEADERS)),
    ("openssh_private_key", encode_pem("OPENSSH PRIVATE KEY", OPENSSH)),
    ("rsa_private_key", b64(encode_pem("RSA PRIVATE KEY", RSA).encode())),
    ("signed_token", make_jwt({"alg": "HS256"}, 32)),
    ("signed_token", make_jwt({"typ": "JWT", "alg": "RS256"}, 128).encode().hex()),
]
LOOKALIKES = [
    encode_pem("PUBLIC KEY", PUBLIC),
    encode_pem("RSA PRIVATE KEY", RSA[:-1]),
    encode_pem(
        "PRIVATE KEY", der(0x30, der(2, b"\0"), RSA_ALGORITHM, der(4, RSA[:-3]))
    ),
    encode_pem("OPENSSH PRIVATE KEY", OPENSSH + b"x"),
    "-----BEGIN PRIVATE KEY-----\nyour key goes hére\n-----END PRIVATE KEY-----",
    b64(FILLER),
    make_jwt({"alg": "HS256"}, 31),
    make_jwt({"alg": "none"}, 32),
    make_jwt({"alg": ["HS256"]}, 32),
]


def find_confirmed_secrets(text: str) -> list[tuple]:
    return [span for span in find_secrets(text) if span[0] not in PLAIN_KINDS]


def find_plain_spans(text: str, assign_group: int = 2) -> list[tuple]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(assign_group))
        for match in re.finditer(assign_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("text", LOOKALIKES, ids=range(len(LOOKALIKES)))
def test_unparseable_candidates_are_not_reported(text):
    assert find_confirmed_secrets(text) == []


@hypothesis.settings(deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.sampled_from([RSA, PKCS8, EC, ENCRYPTED, OPENSSH]),
    st.integers(0, 40),
    st.binary(max_size=6),
)
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    assert (
        len(find_confirmed_secrets(b64(key[:offset] + replacement + key[offset + 1 :])))
        <= 1
    )
