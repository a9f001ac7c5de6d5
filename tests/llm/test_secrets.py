"""Tests for secret scanning and the scan ledger. All credentials are synthetic."""

import random
import re
from dataclasses import replace

import pytest

from skysift.llm.secret_ledger import SecretLedger
from skysift.llm.secret_rules import BASE_RULES, FORMAT_RULES, RULES, Rule
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
HEX = "0123456789abcdef"
LOCATION_COLUMNS = ("path", "commit")


def reference_findings(text: str | None, assign_group: int = 2) -> list[tuple]:
    text = text or ""
    findings = [
        ("assign", *m.span(assign_group))
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def make_commit_history(spark, rows):
    return make_df(spark, rows, "path string, commit int, text string")


@pytest.fixture
def ledger(tmp_path):
    return SecretLedger(str(tmp_path / "ledger"))


def test_findings_match_reference_regexes(spark, ledger):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_key",
        "toKen",
        "ſecret",
        "=",
        " : '",
        "AKIA",
        "X" * 7,
        HEX[8:],
        "😀",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=14)) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    texts.append("filler " * 100_000 + HEX)
    actual = ledger.scan(make_documents(spark, list(enumerate(texts)))).collect()
    assert sorted(actual) == [
        (n, reference_findings(text)) for n, text in enumerate(texts)
    ]
    kinds = {finding.kind for row in actual for finding in row.findings}
    assert kinds == {"assign", "access", "hex"}


def test_detects_known_credential_formats():
    samples = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "jwt": f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20}",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 24,
        "google": "AIza" + "x" * 35,
        "url_password": "made-up",
    }
    text = " ".join(samples.values()).replace(
        "made-up", "https://me:made-up@host.example/"
    )
    actual = {
        rule.kind: [text[start:end] for start, end in rule.spans(text)]
        for rule in FORMAT_RULES
    }
    assert actual == {kind: [sample] for kind, sample in samples.items()}


def test_incremental_scan_processes_only_new_blobs_and_changed_rules(spark, ledger):
    initial_rows = [
        ("a", 1, HEX),
        ("copy", 1, HEX),
        ("copy", 1, HEX),
        ("b", 1, "clean"),
    ]
    updated_df = make_commit_history(
        spark, [*initial_rows, ("a", 2, "clean"), (None, 2, HEX), ("c", 2, "pin 1234")]
    )
    assert ledger.update(
        make_commit_history(spark, initial_rows), LOCATION_COLUMNS
    ) == 2 * len(RULES)
    assert ledger.update(updated_df, LOCATION_COLUMNS) == len(RULES)
    assert ledger.update(updated_df, LOCATION_COLUMNS) == 0
    assert ledger.entries(spark).count() == 3
    flagged_locations = [
        row[:2]
        for row in ledger.scan(updated_df, LOCATION_COLUMNS)
        .sort(*LOCATION_COLUMNS)
        .collect()
        if row.findings
    ]
    assert flagged_locations == [(None, 2), ("a", 1), ("copy", 1), ("copy", 1)]

    updated_rules = [
        *BASE_RULES[:2],
        replace(BASE_RULES[2], min_length=17),
        Rule("pin", r"pin (\d+)", 1),
    ]
    updated_ledger = replace(ledger, rules=updated_rules)
    assert updated_ledger.update(updated_df, LOCATION_COLUMNS) == 3 * 2
    actual = (
        updated_ledger.scan(updated_df, LOCATION_COLUMNS)
        .filter("size(findings) > 0")
        .collect()
    )
    assert actual == [("c", 2, [("pin", 4, 8)])]
    assert ledger.update(updated_df, LOCATION_COLUMNS) == 0


def test_scan_deduplicates_ledger_entries(spark, ledger):
    docs = make_documents(spark, [(1, HEX)])
    ledger.update(docs)
    ledger.entries(spark).write.parquet(ledger.path, mode="append")
    assert ledger.scan(docs).collect() == [(1, [("hex", 0, 16)])]


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark, ledger):
    rows = [(1, f"😀 token='X{HEX}X' and {HEX}"), (2, "clean"), (3, None), (4, HEX)]
    docs = make_documents(spark, rows)
    redacted_df = ledger.redact(docs, mark="#")
    assert redacted_df.columns == docs.columns
    expected = [(1, "😀 token='#' and #"), (2, "clean"), (3, None), (4, "#")]
    assert sorted(row[:2] for row in collect_rows(redacted_df)) == expected


def test_redacts_all_secrets_in_large_document(spark, ledger):
    line_numbers = range(50_000)
    docs = make_documents(
        spark, [(1, "".join(f"é{n} {n:032x}\n" for n in line_numbers))]
    )
    assert ledger.redact(docs, mark="#").first().text == "".join(
        f"é{n} #\n" for n in line_numbers
    )


def test_scan_handles_empty_input(spark, ledger):
    assert ledger.scan(make_documents(spark, [])).count() == 0
