import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_documents
from tillworks.llm.credentials import (
    STRONG_KINDS,
    credential_findings,
    redact_credentials,
)
from tillworks.llm.queries import secret_findings

# All keys, passwords and hosts in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "TESTONLY" * 2
HIGH_ENTROPY_TOKEN = "q7Zk2LmW9xPa4RtB8vNc3YhD6sJf"
CASES = {
    "pwd=abc": [],
    "user: ann host=db.example.test": [],
    f"see https://example.test/x {HIGH_ENTROPY_TOKEN}": [],
    "user=ann pwd=abc": [("account", "ann", 0), ("password", "abc", 0)],
    "pwd=abc\nhost: db.test:54": [("password", "abc", 0), ("host", "db.test:54", 0)],
    "user=ann\n\npwd=abc": [],
    "user=ann\r\n\r\npwd=abc": [],
    "user=ann\n[other]\npwd=abc": [],
    f"user=ann {'x ' * 120}pwd=abc": [],
    f"é🙂 {FAKE_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}": [
        ("access", FAKE_ACCESS_KEY, 0),
        ("opaque", HIGH_ENTROPY_TOKEN, 0),
    ],
    f"{FAKE_ACCESS_KEY} internationalisationalism": [("access", FAKE_ACCESS_KEY, 0)],
    "db://ann:abc@db.test": [
        ("url_user", "ann", 0),
        ("url_password", "abc", 0),
        ("url", "db.test", 0),
    ],
    "login=bo token=abcdefg\n\nuser=cy pin=12": [
        ("account", "bo", 0),
        ("assign", "abcdefg", 0),
        ("account", "cy", 1),
        ("password", "12", 1),
    ],
}


def collect_findings(spark, texts):
    docs = documents(spark, list(enumerate(texts)))
    return dict(docs.select("text", credential_findings()).collect())


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_findings(spark, CASES)


@pytest.mark.parametrize("text", CASES)
def test_weak_findings_require_nearby_complementary_match(scanned, text):
    actual = [
        (part.kind, text[part.start : part.end], part.credential)
        for part in scanned[text]
    ]
    assert actual == CASES[text]


def test_strong_findings_match_brute_force_in_any_context(spark):
    rng = random.Random(0)
    fragments = [
        *"=:'\" \né🙂",
        "Password",
        "toKEN",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "user",
        "AKIA",
    ]
    fragments += ["0123456789ab", "ABCDEFGH", "abc", "://", "@", "=", " = "]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    findings = collect_findings(
        spark, texts + [text for _, text in edge_case_documents()]
    )
    assert {part.kind for parts in findings.values() for part in parts} > set(
        STRONG_KINDS
    )
    for text, parts in findings.items():
        strong = [
            (part.kind, part.start, part.end)
            for part in parts
            if part.kind in STRONG_KINDS
        ]
        assert strong == brute_force.find_strong_secrets(text)


def test_assignments_are_reported_and_sorted_by_full_match_span(spark, tmp_path):
    texts = [
        f'🙂 Token = "{"ab" * 12}"',
        "user=token=abcdef pin=12",
        "token=abcde",
        None,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = sorted(secret_findings(spark, str(tmp_path)).collect())
    strong_spans = ["assign:2:35,hex:11:35", "assign:5:17", "", ""]
    assert [row.base_sha256 for row in findings] == list(
        map(brute_force.sha256, strong_spans)
    )
    all_spans = [strong_spans[0], "assign:5:17,account:5:17,password:22:24", "", ""]
    assert [row.spans for row in findings] == all_spans


def test_redaction_merges_overlapping_findings_and_removes_all_credentials(spark):
    texts = [
        f'é token = "{"ab" * 15}" ok',
        f"db://ann:abc@db.test {FAKE_ACCESS_KEY}",
        "pwd=abc",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    redacted = [row[0] for row in docs.select(redact_credentials()).collect()]
    assert redacted == [
        'é token = "[REDACTED]" ok',
        "db://[REDACTED]:[REDACTED]@[REDACTED] [REDACTED]",
        "pwd=abc",
        "",
    ]
    assert not any(collect_findings(spark, redacted).values())
    assert collect_findings(spark, []) == {}
