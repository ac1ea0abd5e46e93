"""Detect credentials in text in a single pass, without a shuffle.

Matches of three plain regex patterns are always reported. PEM blocks, JWT-like tokens and long base64 or hex strings
are only candidates: each is decoded, and reported only if its bytes parse as a private key or a signed token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from surveymart.llm.batches import map_texts
from surveymart.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_type,
)

Span = tuple[str, int, int]

# Maps each plain kind to its pattern and the minimum length of the "value" group.
_PLAIN_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
}
PLAIN_KINDS = tuple(_PLAIN_PATTERNS)

_PEM_BLOCK = re.compile(
    r"-----BEGIN (?P<label>[A-Z0-9 ]+)-----(?P<body>(?:[^-]|-(?!-))*+)-----END (?P=label)-----"
)
# Line breaks may be escaped, e.g. when a key is stored in a JSON string.
_PEM_WHITESPACE = re.compile(r"\s|\\[nr]")
_PEM_ENCRYPTION_HEADER = re.compile(
    r"Proc-Type:4,ENCRYPTEDDEK-Info:(?:DES[\w-]*,[0-9A-F]{16}|[\w-]+,[0-9A-F]{32})"
)
_JWT_CANDIDATE = re.compile(r"(?a)(?<![\w-])(?=(e[wy][\w-]+)\.([\w-]+)\.([\w-]+))")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_HEX = re.compile(r"[0-9A-Fa-f]{40,}")
# Every match of the patterns above contains a match of this one, which Arrow evaluates without backtracking.
_PREFILTER_PATTERN = (
    "(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_-]{40}|-----BEGIN "
)


def scan_secrets(
    documents: DataFrame,
    *,
    text: str = "text",
    max_depth: int = 2,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of every finding in the full text.

    Offsets are zero-based code point positions and span the secret itself, i.e. only the value of an assignment.
    Findings of different kinds may overlap. They are sorted by start offset; on ties, plain kinds come first, in
    ``PLAIN_KINDS`` order, then validated kinds. Null and empty texts have no findings. The row count is preserved.

    Args:
        max_depth: Maximum number of extra base64 or hex layers to decode, e.g. for a key file inside a manifest.
        whole_matches: Whether an assignment's span starts at its keyword instead of its value.
    """

    def scan_batch(texts: pa.Array) -> list[list[Span]]:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return [
            (
                find_secrets(
                    raw.as_py().decode(errors="replace"), max_depth, whole_matches
                )
                if is_candidate
                else []
            )
            for raw, is_candidate in zip(texts, candidate_mask)
        ]

    return documents.withColumn(
        "secrets",
        map_texts(
            text, scan_batch, "array<struct<kind:string,start:bigint,end:bigint>>"
        ),
    )


def find_secrets(
    text: str, max_depth: int = 2, whole_matches: bool = False
) -> list[Span]:
    """Return the findings for a single text. See ``scan_secrets``."""
    plain_spans = [
        (kind, *match.span(0 if whole_matches else "value"))
        for kind, (pattern, min_length) in _PLAIN_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    return sorted(
        [*plain_spans, *_find_validated_secrets(text, max_depth)],
        key=lambda span: span[1],
    )


def _find_validated_secrets(text: str, max_depth: int) -> Iterator[Span]:
    """Yield structurally validated secrets, skipping any nested inside another."""
    max_end = 0
    for kind, start, end in sorted(
        _classify_candidates(text, max_depth), key=lambda span: (span[1], -span[2])
    ):
        if kind and end > max_end:
            max_end = end
            yield kind, start, end


def _classify_candidates(
    text: str, max_depth: int
) -> Iterator[tuple[str | None, int, int]]:
    for match in _PEM_BLOCK.finditer(text):
        yield _classify_pem_body(_PEM_WHITESPACE.sub("", match["body"])), *match.span()
    for match in _JWT_CANDIDATE.finditer(text):
        yield (
            "signed_token" if is_signed_token(*match.groups()) else None
        ), match.start(), match.end(3)
    for match in _BASE64.finditer(text):
        yield _classify_decoded_bytes(decode_base64(match[0]), max_depth), *match.span()
    for match in _HEX.finditer(text):
        if len(match[0]) % 2 == 0:
            yield _classify_decoded_bytes(
                bytes.fromhex(match[0]), max_depth
            ), *match.span()


def _classify_pem_body(body: str) -> str | None:
    if encryption_header := _PEM_ENCRYPTION_HEADER.match(body):
        ciphertext = decode_base64(body[encryption_header.end() :])
        return (
            "encrypted_private_key" if ciphertext and len(ciphertext) % 8 == 0 else None
        )
    return detect_private_key_type(decode_base64(body))


def _classify_decoded_bytes(data: bytes, max_depth: int) -> str | None:
    if max_depth and data.isascii():
        for kind, _, _ in _find_validated_secrets(data.decode(), max_depth - 1):
            return kind
    return detect_private_key_type(data)
