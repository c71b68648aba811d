"""Detect private keys and signed tokens by parsing their structure.

Public keys and certificates also parse, but are not secrets and so are not reported.
"""

from __future__ import annotations

import json
from typing import NamedTuple

# DER tags, and the OID prefixes for password-based encryption (PKCS #5, #12) and PKCS #7.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_ENCRYPTION_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_CONTENT_OID = bytes.fromhex("2a864886f70d0107")
_MAX_NESTING_DEPTH = 32

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, 8037, 8812).
_RSA_SIGNATURE_LENGTHS = range(128, 2049)
_SIGNATURE_LENGTHS = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "RS256": _RSA_SIGNATURE_LENGTHS,
    "RS384": _RSA_SIGNATURE_LENGTHS,
    "RS512": _RSA_SIGNATURE_LENGTHS,
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "PS256": _RSA_SIGNATURE_LENGTHS,
    "PS384": _RSA_SIGNATURE_LENGTHS,
    "PS512": _RSA_SIGNATURE_LENGTHS,
    "EdDSA": (64, 114),
}


class _MalformedDataError(Exception):
    """Raised when the data is truncated, has an invalid length field, or is nested too deeply."""


class _DerElement(NamedTuple):
    tag: int
    content: memoryview
    children: list[_DerElement]
    size: int


def detect_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the type and length in bytes of the private key at the start of `data`, or None if there is none."""
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return "openssh_key", _openssh_key_size(data)
        if data and data[0] == _SEQUENCE:
            root = _parse_der_element(data, depth=0)
            key_type = _classify_der_key(root.children)
            return (key_type, root.size) if key_type else None
    except _MalformedDataError:
        return None
    return None


def is_signed_jwt(header: bytes, signature: bytes) -> bool:
    """Return whether the header is a JSON object with a known `alg` and the signature length is valid for it."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_LENGTHS.get(
        str(fields.get("alg")), ()
    )


def _read_bytes(data: memoryview, start: int, length: int) -> memoryview:
    if start + length > len(data):
        raise _MalformedDataError
    return data[start : start + length]


def _parse_der_element(data: memoryview, depth: int) -> _DerElement:
    """Parse the DER element at the start of `data`. A constructed element's children must fill its content exactly."""
    tag, length = _read_bytes(data, 0, 2)
    if length == 0x80 or depth > _MAX_NESTING_DEPTH:
        raise _MalformedDataError
    num_length_bytes = max(length - 0x80, 0)
    if num_length_bytes:
        length = int.from_bytes(_read_bytes(data, 2, num_length_bytes))
    content = _read_bytes(data, 2 + num_length_bytes, length)
    children, offset = [], 0
    while tag & _CONSTRUCTED and offset < length:
        children.append(_parse_der_element(content[offset:], depth + 1))
        offset += children[-1].size
    return _DerElement(tag, content, children, 2 + num_length_bytes + length)


def _classify_der_key(fields: list[_DerElement]) -> str | None:
    tags = [field.tag for field in fields]
    integers = [
        int.from_bytes(field.content) for field in fields if field.tag == _INTEGER
    ]
    if tags[:9] == [_INTEGER] * 9 and integers[0] <= 1:
        modulus = integers[1]
        prime_product = integers[4] * integers[5]
        return "rsa_key" if prime_product > 1 and modulus % prime_product == 0 else None
    if tags == [_INTEGER] * 6 and integers[0] == 0:
        return "dsa_key"
    if tags[:2] == [_INTEGER, _OCTETS] and integers[0] == 1:
        return "ec_key"
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
        and integers[0] <= 1
        and _get_algorithm_oid(fields[1])
    ):
        return "pkcs8_key"
    if tags == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(fields[0]).startswith(
        _ENCRYPTION_OIDS
    ):
        return "encrypted_key"
    if (
        tags[:2] == [_INTEGER, _SEQUENCE]
        and integers[0] == 3
        and _get_algorithm_oid(fields[1]).startswith(_CONTENT_OID)
    ):
        return "pkcs12_store"
    return None


def _get_algorithm_oid(sequence: _DerElement) -> bytes:
    """Return the OID at the start of a sequence, or empty bytes if it does not start with one."""
    return b"".join(
        child.content for child in sequence.children[:1] if child.tag == _OID
    )


def _openssh_key_size(data: memoryview) -> int:
    """Return the length in bytes of an OpenSSH private key.

    The magic bytes are followed by three strings, a key count, that many public keys, and one string of private keys.
    """

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + len(
                _read_bytes(
                    data, offset + 4, int.from_bytes(_read_bytes(data, offset, 4))
                )
            )
        return offset

    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    return skip_strings(offset + 4, int.from_bytes(_read_bytes(data, offset, 4)) + 1)
