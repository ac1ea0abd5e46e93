"""Detect private keys and signed tokens by their structure. Public keys and certificates are not treated as secrets."""

from __future__ import annotations

import base64
import binascii
import json
import re

_DER_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
# Expected DER field tags for each private key type. The first field is always a one-byte version number.
_DER_KEY_LAYOUTS = {
    "rsa_private_key": re.compile(rb"\x02{9}\x30?"),
    "dsa_private_key": re.compile(rb"\x02{6}"),
    "ec_private_key": re.compile(rb"\x02\x04\xa0?\xa1?"),
    "pkcs8_private_key": re.compile(rb"\x02\x30\x04\xa0?\x81?"),
}
# Valid signature sizes in bytes for each JSON Web Signature algorithm.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes for invalid input."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded.encode() + b"=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except binascii.Error:
        return b""


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if the entire input encodes a private key, otherwise None."""
    if data.startswith(_OPENSSH_MAGIC):
        return (
            "openssh_private_key"
            if _is_openssh_key(data[len(_OPENSSH_MAGIC) :])
            else None
        )
    outer = _parse_der_fields(data) if data[:1] == bytes([_DER_SEQUENCE]) else []
    fields = _parse_der_fields(outer[0][1]) if len(outer) == 1 else []
    tags = bytes(tag for tag, _ in fields)
    if tags == b"\x30\x04":
        return (
            "encrypted_private_key"
            if _parse_algorithm_oid(fields[0][1]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    key_type = next(
        (name for name, layout in _DER_KEY_LAYOUTS.items() if layout.fullmatch(tags)),
        None,
    )
    if key_type == "pkcs8_private_key" and not (
        _parse_algorithm_oid(fields[1][1]) and len(_parse_der_fields(fields[2][1])) == 1
    ):
        return None
    return key_type if key_type and fields[0][1] in (b"\x00", b"\x01") else None


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER values into (tag, content) pairs. Return an empty list unless they consume the input exactly."""
    fields, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length > 0x80:
            length, offset = (
                int.from_bytes(data[offset : offset + length - 0x80]),
                offset + length - 0x80,
            )
        fields.append((tag, data[offset : offset + length]))
        offset += length
    return fields if offset == len(data) else []


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    fields = _parse_der_fields(identifier)
    return fields[0][1] if fields and fields[0][0] == 0x06 else b""


def _is_openssh_key(body: bytes) -> bool:
    """Check for the OpenSSH layout: cipher, KDF, KDF options, a key count of 1, public key and private key."""
    offset = 0
    for field in ("cipher", "derivation", "options", "count", "public", "private"):
        value = int.from_bytes(body[offset : offset + 4])
        offset = offset + 4
        if field != "count":
            offset += value
        elif value != 1:
            return False
    return offset == len(body)


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that the JSON header names a known algorithm, the payload decodes and the signature size matches."""
    try:
        valid_sizes = _SIGNATURE_BYTES[json.loads(decode_base64(header))["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return bool(decode_base64(payload)) and len(decode_base64(signature)) in valid_sizes
