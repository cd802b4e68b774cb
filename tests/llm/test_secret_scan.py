"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
from dataclasses import replace
from grantlens.llm.secret_scan import (
    BASE_RULES,
    REDACTED,
    RULES,
    SCANS_TABLE,
    find_secrets,
    redact_secrets,
)
from grantlens.storage.store import Store
from tests.llm.corpora import documents, with_clashing_columns

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
SAMPLES = {
    "private_key": (
        "",
        "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        "\n",
    ),
    "github_token": ("use ", "ghp_" + "Madeup" * 6, "."),
    "slack_token": ("(", "xoxb-made-up-for-tests", ")"),
    "google_key": ("key ", "AIza" + "Mmade" * 7, ""),
    "stripe_key": ("", "sk_live_" + "Madeup" * 4, ""),
    "web_token": ("jwt ", "eyJmadeup00.eyJmadeup00.madeup000", " "),
    "bearer": ("Authorization: Bearer ", "Madeup" * 4, "\n"),
    "url_password": ("postgres://user:", "mädeup", "@host.example/db"),
}


def find_base_spans(text: str) -> list[str]:
    """Reference implementation of the base rules: find all regex matches, then filter by minimum length."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_each_extended_rule_detects_and_redacts_its_format(spark, tmp_path):
    assert list(SAMPLES) == [rule.kind for rule in RULES[len(BASE_RULES) :]]
    texts = [
        *map("".join, SAMPLES.values()),
        f'😀 token = "x{HEX}", {ACCESS}',
        "clean",
        None,
    ]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    scan_store = Store(spark, str(tmp_path))

    results = find_secrets(docs, scan_store).orderBy("doc_id").collect()[: len(SAMPLES)]
    secrets = [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in results
    ]
    assert secrets == [[(kind, secret)] for kind, (_, secret, _) in SAMPLES.items()]

    redacted = redact_secrets(docs, scan_store)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == [
        *(prefix + REDACTED + suffix for prefix, _, suffix in SAMPLES.values()),
        f'😀 token = "{REDACTED}", {REDACTED}',
        "clean",
        None,
    ]


def test_private_keys_are_fully_redacted_across_formats(spark, tmp_path):
    def make_key(kind: str, body: str) -> str:
        return f"-----BEGIN {kind}-----{body}-----END {kind}-----"

    keys = [
        make_key(
            "RSA PRIVATE KEY",
            "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\nTUFERSBVUA==\n",
        ),
        make_key("PRIVATE KEY", r"\nTUFERSBVUA\nTUFERSBVUA==\n"),
        make_key("OPENSSH PRIVATE KEY", "\n    TUFERSBVUA\n    "),
        make_key(
            "PGP PRIVATE KEY BLOCK", "\nVersion: made-up 1.0\n\nTUFERSBVUA\n=TUFE\n"
        ),
        make_key("PRIVATE KEY", "\nTUFE-RSBVUA" * 50_000),
        r"-----BEGIN PRIVATE KEY-----\nTUFERSBVUA" + "\n  TUFE" * 50_000,
    ]
    texts = [
        *(f'"{key}", kept' for key in keys),
        f'"{keys[-1]}", kept, "{keys[0]}"',
        "redis://:madeup@host",
    ]
    redacted = redact_secrets(
        documents(spark, enumerate(texts)), Store(spark, str(tmp_path))
    ).orderBy("doc_id")
    assert [row.text for row in redacted.collect()] == [
        *[f'"{REDACTED}", kept'] * len(keys),
        f'"{REDACTED}", kept, "{REDACTED}"',
        f"redis://:{REDACTED}@host",
    ]


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    def run_scan(history, rules):
        revisions = spark.createDataFrame(
            history, "path string, revision int, text string"
        )
        scan_store = Store(spark, str(tmp_path))
        results = find_secrets(revisions, scan_store, rules).collect()
        latest_scans = scan_store.read(
            SCANS_TABLE, skip=len(scan_store.parts(SCANS_TABLE)) - 1
        ).collect()
        return sorted(len(row.versions) for row in latest_scans), {
            (row.path, row.revision) for row in results if row.secrets
        }

    history = [
        ("a.env", 1, HEX),
        ("a.env", 2, "removed"),
        ("copy.env", 1, HEX),
        ("b.env", 1, "token=12345"),
    ]
    assert run_scan(history, BASE_RULES) == ([3, 3, 3], {("a.env", 1), ("copy.env", 1)})
    assert run_scan(history, BASE_RULES) == ([], {("a.env", 1), ("copy.env", 1)})

    history += [("moved.env", 1, HEX), ("c.env", 1, ACCESS)]
    assert run_scan(history, BASE_RULES) == (
        [3],
        {("a.env", 1), ("copy.env", 1), ("moved.env", 1), ("c.env", 1)},
    )
    updated_rules = (
        replace(BASE_RULES[0], min_length=5),
        BASE_RULES[1],
        replace(BASE_RULES[2], min_length=40),
    )
    assert run_scan(history, updated_rules) == (
        [2, 2, 2, 2],
        {("b.env", 1), ("c.env", 1)},
    )


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert (
        find_secrets(documents(spark, []), Store(spark, str(tmp_path))).collect() == []
    )
