"""All keys, tokens and passwords in this module are fake test data."""

import base64
import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pytest

from tastegrid.llm.queries import secret_spans
from tastegrid.llm.secret_scan import (
    RANDOM,
    VOCABULARY,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tastegrid.llm.tables import read_tokenizer_file
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    read_rows,
    write_corpus_tables,
)
from tests.support.compare import assert_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_API_KEY = "q7Zk2VxN9bWp4LtR8yHc3MfJ"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(read_tokenizer_file(VOCABULARY))


def reference_base_spans(text):
    matches = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = sorted(
        ((kind, *m.span()) for kind in matches for m in matches[kind]),
        key=lambda s: s[1],
    )
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    return (
        *map(len, matches.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def find_flagged_strings(scanner, strings):
    results = scanner.scan(pa.array([f"see {text} here" for text in strings]))
    return [
        text
        for text, spans in zip(strings, results)
        if any(s.kind == RANDOM for s in spans)
    ]


def test_secret_spans_detects_known_patterns_and_ignores_prose(spark, sample, tmp_path):
    edge_cases = [
        '🙂é Api_Key\' :  "0123456789abcdef" PASSWD=elevenchars secret=twelve_chars',
        "token=token=abcde token\n=abcdefghijklmn toKen=abcdefghijklmn ſecret=abcdefghijklmn",
        "AKIA" + "A" * 13 + " AKIAAKIA" + "1" * 16 + " " + "f" * 15,
    ]
    rows = [
        *read_rows(sample, "documents", "doc_id", "text"),
        *make_edge_case_documents(),
        *enumerate(edge_cases),
    ]
    result = secret_spans(spark, write_corpus_tables(tmp_path, documents=rows))
    assert_rows(result, [(i, *reference_base_spans(text or "")) for i, text in rows])


@pytest.mark.parametrize(
    ("prefix", "alphabet", "length"),
    [
        ("", string.ascii_letters + string.digits, 20),
        ("", string.ascii_letters + string.digits + "+/", 40),
        ("", string.ascii_letters, 32),
        ("", string.ascii_uppercase + "234567", 32),
        ("key_live_", string.ascii_lowercase + string.digits, 32),
        ("", string.ascii_letters + string.digits + "-_", 5_000),
    ],
)
def test_flags_random_strings(scanner, prefix, alphabet, length):
    rng = random.Random(16)
    keys = [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(200)]
    assert len(find_flagged_strings(scanner, keys)) >= 0.95 * len(keys)


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
@pytest.mark.parametrize("form", ["{}", "key_live_{}", "7{}42"])
def test_flags_most_single_case_keys(scanner, alphabet, form):
    rng = random.Random(16)
    # The keys are fake. About 10% of the lowercase ones tokenise as efficiently as a rare word.
    keys = [form.format("".join(rng.choices(alphabet, k=32))) for _ in range(200)]
    assert len(find_flagged_strings(scanner, keys)) >= 0.85 * len(keys)


def test_ignores_long_words_but_flags_keys_prefixed_by_them(scanner):
    words = [
        "internationalization",
        "ELECTROENCEPHALOGRAPHICALLY",
        "getelementsbytagname2",
    ]
    keys = [f"{word}_{FAKE_API_KEY}" for word in words]
    assert find_flagged_strings(scanner, words + keys) == keys


def test_ignores_digests_and_identifiers(scanner):
    digest = hashlib.sha256(b"public")
    non_secrets = [
        str(uuid.UUID(bytes=digest.digest()[:16])),
        f"request-{uuid.UUID(bytes=digest.digest()[16:])}".upper(),
        digest.hexdigest().upper(),
        f"commit/{digest.hexdigest()[:40]}/files",
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameNS_v2",
        "MAX_RETRIES_PER_EXECUTOR_2",
        "usr/lib/x86_64-linux-gnu/libssl3",
        "2024-01-31T10-15-00_backup",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 40,
        "a1" * 40,
    ]
    assert find_flagged_strings(scanner, non_secrets) == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'é🙂 token = "0123456789abcdef01" and {FAKE_API_KEY}.': 'é🙂 token = "[SECRET]" and [SECRET].',
        f"{FAKE_API_KEY} password:{FAKE_API_KEY}": "[SECRET] password:[SECRET]",
    }
    df = documents(spark, [*enumerate(cases), *make_edge_case_documents()])
    redacted = redact_secrets(df)
    assert redacted.columns == df.columns
    assert_rows(
        redacted.select("doc_id", "text"),
        [*enumerate(cases.values()), *make_edge_case_documents()],
    )
    assert find_secrets(redacted).where("size(secrets) > 0").isEmpty()


def test_empty_input(spark, no_rows):
    assert_rows(secret_spans(spark, no_rows), [])
