"""Tests for pattern-based and structural secret detection. All keys, tokens and passwords are fake and grant no access."""

import base64
import json
import random
import re
import textwrap
from hashlib import sha256

from panelkit.llm import queries
from panelkit.llm.key_formats import detect_private_key_kind
from panelkit.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
)


def random_bytes(size):
    return random.Random(size).randbytes(size)


def encode_der(tag, *contents):
    body = b"".join(contents)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data):
    return base64.b64encode(data).decode()


def armoured(data, label="PRIVATE KEY", headers=""):
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def encode_jwt(header, *parts):
    encoded = map(base64.urlsafe_b64encode, (json.dumps(header).encode(), *parts))
    return ".".join(part.decode().rstrip("=") for part in encoded)


ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(size)) for size in range(60, 68)),
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(size)) for size in range(60, 65)),
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ED25519,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(64)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", random_bytes(32)),
        b"samesame"
        + encode_ssh_strings(b"ssh-ed25519", random_bytes(32), random_bytes(64)),
    ),
}
TOKEN = encode_jwt({"alg": "HS256"}, b'{"sub": "nobody"}', random_bytes(32))


def by_pattern(text, whole=False):
    rules = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_confirmed_secrets(spark, texts):
    rows = collect_sorted_by_id(
        find_secrets(make_documents(spark, [f"é🙂 ({text}). Next" for text in texts]))
    )
    return [
        [
            (span.kind, row.text[span.start : span.end])
            for span in row.secrets
            if span.kind not in PATTERN_KINDS
        ][:1]
        for row in rows
    ]


def test_patterns_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "PassWord",
        "api_key",
        "token",
        "ſecret",
        "to\u212aen",
        "=",
        ": ",
        "'",
        " ",
    ]
    fragments += ["AKIA", "ABCD1234", "0123abcd", "🙂"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
    ]
    actual = [
        list(map(tuple, row.secrets))
        for row in collect_sorted_by_id(find_secrets(make_documents(spark, texts)))
    ]
    assert actual == list(map(by_pattern, texts))
    assert {span[0] for spans in actual for span in spans} == set(PATTERN_KINDS)


def test_sample_corpus_findings_match_reference(spark, corpus_folder, sample_texts):
    def expected_summary(doc_id, text):
        spans = by_pattern(text, whole=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = ([span[0] for span in spans].count(kind) for kind in PATTERN_KINDS)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = collect_sorted_by_id(queries.secret_findings(spark, corpus_folder))
    assert list(map(tuple, rows)) == [
        expected_summary(*item) for item in sorted(sample_texts.items())
    ]


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    docs = make_documents(spark, ['🙂 Token = "0123456789abcdef", secret=short'])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:27,hex:11:27"
    actual = queries.secret_findings(spark, str(tmp_path)).drop("doc_id").collect()
    assert actual == [
        (1, 0, 1, sha256(serialized_spans.encode()).hexdigest(), serialized_spans)
    ]
    assert redact_secrets(docs).first().text == '🙂 Token = "[REDACTED]", secret=short'


def test_keys_and_tokens_are_confirmed_in_every_encoding(spark):
    def to_json_escaped_pem(key):
        return json.dumps(armoured(key))[1:-1]

    def to_base64_pem(key):
        return b64(armoured(key).encode())

    encoders = (
        armoured,
        to_json_escaped_pem,
        to_base64_pem,
        b64,
        lambda key: key.hex().upper(),
    )
    cases = [(kind, encode(key)) for kind, key in KEYS.items() for encode in encoders]
    cases += [
        ("jwt", TOKEN),
        ("jwt", b64(TOKEN.encode())),
        (
            "jwe",
            encode_jwt(
                {"alg": "dir", "enc": "A128GCM"},
                b"",
                random_bytes(12),
                random_bytes(20),
                random_bytes(16),
            ),
        ),
        (
            "encrypted_key",
            armoured(
                random_bytes(128),
                headers="Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A\n\n",
            ),
        ),
    ]
    assert scan_confirmed_secrets(spark, [text for _, text in cases]) == [
        [case] for case in cases
    ]


def test_line_wrapped_keys_are_found_once_with_or_without_pem_armour(spark):
    line_aligned_key = encode_der(
        0x30, encode_der(2, b"\1"), encode_der(4, random_bytes(89))
    )
    cases = [
        *KEYS.items(),
        ("ec_key", line_aligned_key),
        ("rsa_key", armoured(KEYS["rsa_key"]).encode()),
    ]
    wrapped_cases = [
        (kind, "\r\n    ".join(textwrap.wrap(b64(key), 64))) for kind, key in cases
    ]
    wrapped_cases += [(kind, armoured(key)) for kind, key in KEYS.items()]
    rows = collect_sorted_by_id(
        find_secrets(
            make_documents(
                spark, [f"key: |\n    {lines}\nport: 1" for _, lines in wrapped_cases]
            )
        )
    )
    actual = [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]
    assert actual == [[case] for case in wrapped_cases]


def test_pem_keys_are_confirmed_in_comments_quotes_code_and_markup(spark):
    separators = [
        "\n# ",
        "\n> ",
        "\n// ",
        "\n-- ",
        "\n+",
        "\n-",
        '\\n" +\n  "',
        "<br>",
        "<br />\n",
        "&#10;",
        " ",
        "\nREM ",
    ]
    cases = [
        (kind, armoured(key).replace("\n", separator))
        for kind, key in KEYS.items()
        for separator in separators
    ]
    assert scan_confirmed_secrets(spark, [text for _, text in cases]) == [
        [case] for case in cases
    ]


def test_key_is_found_in_deeply_nested_encodings(spark):
    layers = [armoured(KEYS["ec_key"])]
    for encode in (
        b64,
        b64,
        bytes.hex,
        b64,
        b64,
        lambda data: textwrap.fill(b64(data), 76),
        b64,
    ):
        layers.append(encode(layers[-1].encode()))
    assert scan_confirmed_secrets(spark, layers) == [
        [("ec_key", text)] for text in layers
    ]


def test_long_numbers_and_commit_hashes_are_redacted_only_on_request(spark):
    text = f"3.14159265358979323846 in {random_bytes(20).hex()}"
    assert redact_secrets(make_documents(spark, [text])).first().text == text
    assert (
        redact_secrets(make_documents(spark, [text]), spared_kinds=()).first().text
        == "3.[REDACTED] in [REDACTED]"
    )


def test_no_false_positives_on_secret_like_text(spark):
    texts = [
        b64(random_bytes(300)),
        textwrap.fill(b64(random_bytes(30_000)), 76),
        armoured(random_bytes(300)),
        armoured(KEYS["rsa_key"][:-1]),
        armoured(
            encode_der(0x30, ED25519, encode_der(3, random_bytes(33))), "PUBLIC KEY"
        ),
        armoured(KEYS["openssh_key"].replace(b"samesame", b"sameelse")),
        TOKEN[:-4],
        encode_jwt({"alg": "none"}, b"{}", b""),
        encode_jwt({"type": "no algorithm"}, b"{}", random_bytes(32)),
        "-----BEGIN A-----" * 20_000 + armoured(b"x"),
        "eyJhbGciOiJub25lIn0." * 20_000,
    ]
    assert scan_confirmed_secrets(spark, texts) == [[]] * len(texts)
    assert not any(
        detect_private_key_kind(key[:length])
        for key in KEYS.values()
        for length in range(len(key))
    )


def test_redaction_only_modifies_secrets(spark):
    padding = "word " * 200_000
    text_with_secrets = f"é token = '{'0123abcd' * 3}', {armoured(KEYS['ec_key'])} {padding}secret={TOKEN}"
    docs = with_conflicting_columns(
        make_documents(spark, [text_with_secrets, text_with_secrets, *EDGE_CASE_TEXTS]),
        "secrets",
    )
    rows = collect_sorted_by_id(redact_secrets(docs))
    redacted = f"é token = '[REDACTED]', [REDACTED] {padding}secret=[REDACTED]"
    assert [row.text for row in rows] == [redacted, redacted, *EDGE_CASE_TEXTS]
    assert {row.secrets for row in rows} == {"mine"}
    assert not any(row.secrets for row in find_secrets(redact_secrets(docs)).collect())
    assert find_secrets(docs.limit(0)).collect() == []
