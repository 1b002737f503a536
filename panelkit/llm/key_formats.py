"""Detect private keys in decoded bytes and JWT/JWE tokens in dot-separated strings.

Every length field must match its content exactly, which rejects hashes, images and other random data.
Public keys and certificates are well formed but are not secrets, so they are rejected too.
"""

import base64
import json

# ASN.1 tags.
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_EC_PARAMETERS, _EC_PUBLIC_KEY = 0xA0, 0xA1

# OID prefixes for password-based encryption: PKCS #5 and PKCS #12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature sizes, in bytes, for each JSON Web Signature algorithm.
_RSA_SIZES = range(128, 1025)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{padding}{bits}": _RSA_SIZES
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Raises ValueError on invalid input."""
    normalized = text.rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(normalized + "=" * (-len(normalized) % 4), validate=True)


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the key format if all of ``data`` parses as a private key, otherwise None."""
    try:
        return (
            _detect_openssh_kind(data[len(_OPENSSH_MAGIC) :])
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_kind(data)
        )
    except ValueError:
        return None


def detect_token_kind(token: str) -> str | None:
    """Return ``jwt`` if the signature size matches the header's algorithm, ``jwe`` if encrypted, otherwise None."""
    try:
        header_bytes, *segments = map(from_base64, token.split("."))
        header = json.loads(header_bytes)
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    if len(segments) == 2 and len(segments[1]) in _SIGNATURE_SIZES.get(
        header["alg"], ()
    ):
        return "jwt"
    return (
        "jwe" if len(segments) == 4 and "enc" in header and all(segments[1:]) else None
    )


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse consecutive DER elements into (tag, content) pairs. They must span ``data`` exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            if not 1 <= n_length_bytes <= 4:
                raise ValueError("not a definite length")
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset = offset + n_length_bytes
        if offset + length > len(data):
            raise ValueError("an element runs past its frame")
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements


def _detect_der_kind(data: bytes) -> str | None:
    if not data.startswith(bytes([_SEQUENCE])):
        return None
    ((_, body),) = _parse_der_elements(data)
    tags, values = zip(*_parse_der_elements(body))
    if tags[:9] == (_INTEGER,) * 9 and values[0] in (b"\0", b"\1"):
        return "rsa_key"
    if tags == (_INTEGER,) * 6 and values[0] == b"\0":
        return "dsa_key"
    if tags[:2] == (_INTEGER, _OCTET_STRING) and values[0] == b"\1":
        return (
            "ec_key"
            if set(tags[2:]) <= {_EC_PARAMETERS, _EC_PUBLIC_KEY}
            and len(values[1]) >= 20
            else None
        )
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTET_STRING) and values[0] in (b"\0", b"\1"):
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(values[1])
            and len(_parse_der_elements(values[2])) == 1
            else None
        )
    if tags == (_SEQUENCE, _OCTET_STRING) and _parse_algorithm_oid(
        values[0]
    ).startswith(_PBE_OID_PREFIXES):
        return "encrypted_key"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    """Return the leading OID of an AlgorithmIdentifier, or empty bytes if its first element is not an OID."""
    (tag, value), *_ = _parse_der_elements(identifier)
    return value if tag == _OBJECT_ID else b""


def _read_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    """Read ``count`` strings with 32-bit length prefixes and return them with the remaining bytes."""
    strings = []
    for _ in range(count):
        end = 4 + int.from_bytes(data[:4])
        if end > len(data):
            raise ValueError("a string runs past its frame")
        strings.append(data[4:end])
        data = data[end:]
    return strings, data


def _detect_openssh_kind(data: bytes) -> str | None:
    (cipher, _, _), data = _read_ssh_strings(data, 3)
    n_keys = int.from_bytes(data[:4])
    (public, private), authentication_tag = _read_ssh_strings(data[4:], 2)
    if n_keys != 1 or not private:
        return None
    if cipher != b"none":
        return "encrypted_key" if len(authentication_tag) in (0, 16) else None
    # The private section starts with two equal check integers, followed by the same key type as the public key.
    is_valid = (
        private[:4] == private[4:8]
        and _read_ssh_strings(private[8:], 1)[0] == _read_ssh_strings(public, 1)[0]
    )
    return "openssh_key" if is_valid and not authentication_tag else None
