"""Tests for secret scanning and redaction with `BlobLedger`. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

from tastemesh.llm import documents, queries
from tastemesh.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule
from tastemesh.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    docs_table,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key

HEX = "0123456789abcdef"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_findings(text):
    findings = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[0])


def test_findings_match_reference_regexes(spark, location):
    rng = random.Random(10)
    fragments = [
        "Token",
        "API_KEY",
        "ſecret",
        "secret",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "é",
        "\n",
        "AKIA",
    ]
    fragments += ["MADEUP1", HEX[:8], HEX[:15], HEX]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(200)),
    ]
    texts += [f"token=secret = {HEX}", f"é {HEX} " * 20_000, texts[-1]]
    rows = [*enumerate(texts), (9, texts[9])]
    findings_df = BlobLedger(spark, location, BASE_RULES).find(
        with_conflicting_columns(docs_table(spark, rows))
    )
    assert sorted(
        (row.doc_id, row.findings) for row in findings_df.collect()
    ) == sorted((doc_id, reference_findings(text)) for doc_id, text in rows)


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, location, monkeypatch):
    monkeypatch.setattr(documents, "MAX_BROADCAST_BYTES", 0)
    schema = "path string, revision int, text string"
    history = [
        ("a", 1, f"key {HEX}"),
        ("a", 2, "clean"),
        ("b", 1, f"key {HEX}"),
        (None, None, ""),
    ]
    rules = [SecretRule("hex", "[0-9a-f]{16,}"), SecretRule("word", "key")]
    ledger = BlobLedger(spark, location, rules)
    assert ledger.update(literal_table(spark, history, schema)) == 3 * 2
    versions = literal_table(
        spark, [*history, ("c", 1, "clean"), ("b", 2, "new key")], schema
    )
    assert ledger.update(versions) == 1 * 2

    revised_ledger = BlobLedger(spark, location, [rules[0], SecretRule("word", "new")])
    assert revised_ledger.update(versions) == 4 * 1
    findings = collect_by_key(
        revised_ledger.find(versions).drop("text").filter("size(findings) > 0")
    )
    assert findings == {
        ("a", 1): [(4, 20, "hex")],
        ("b", 1): [(4, 20, "hex")],
        ("b", 2): [(0, 3, "word")],
    }
    assert len(location.children()) == 3


def test_redaction_covers_overlapping_and_formatted_secrets(spark, location):
    cases = [
        (f'😀 token = "{HEX}" é {HEX}', '😀 #" é #'),
        (
            "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY----- x",
            "# x",
        ),
        ("see db://user:made-up@host", "see db#host"),
        ("eyJmadeupmade.upmadeupmade.upmadeupmade!", "#!"),
        (f"Bearer {'made-up' * 4}, ghp_{'MadeUp' * 6}.", "#, #."),
        *((text, text) for text in ("the token is short: x", "", None)),
    ]
    input_df, expected_df = (
        with_conflicting_columns(docs_table(spark, enumerate(texts)))
        for texts in zip(*cases, strict=True)
    )
    redacted_df = BlobLedger(spark, location).redact(input_df, "#")
    assert redacted_df.dtypes == input_df.dtypes
    assert sorted(redacted_df.collect()) == expected_df.collect()


def test_find_handles_empty_input(spark, location):
    assert BlobLedger(spark, location).find(docs_table(spark, [])).isEmpty()


def test_sample_corpus_findings_match_reference(spark, larger_sample_dir):
    expected = {}
    for doc in read_stored_rows(larger_sample_dir, "documents"):
        findings = reference_findings(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in findings)
        counts = (
            sum(finding[2] == kind for finding in findings) for kind in REFERENCE_RULES
        )
        expected[doc["doc_id"]] = (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
    assert (
        collect_by_key(
            queries.secret_findings(spark, larger_sample_dir).drop("spans"), 1
        )
        == expected
    )
