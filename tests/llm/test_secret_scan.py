import hashlib
import random
import re
from collections import Counter

from marketloom.llm.queries import secret_findings
from marketloom.llm.secret_scan import scan_secrets
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns

# All keys and passwords in this file are fake test values.
TUTORIAL = "Zq81Lm4Tx90b"
LEAKED = "h7Gk2Pz9Qw4e"
BARE = "v3Xp9Lq2Zt7Rk5Nw8Ys4Hm6J"
COMMON = "Qm8Zr2Kx6Vt4Lw9Np3Js7Yh5"


def reference_spans(text):
    name_pattern = r"(password|passwd|secret|token|api_?key)"
    assignments = re.finditer(
        name_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text,
        re.I | re.A,
    )
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 8]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_findings_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "secret",
        "to\u212aen",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "😀",
    ]
    fragments += ["AKIA", "B2C3D4", "0a1b2c3d4e5f6789"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1000)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = secret_findings(spark, str(tmp_path)).collect()
    assert len(result) == len(texts) and all(
        sum(row[column] for row in result) > 2 for column in (1, 2, 3)
    )
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        counts = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("opaque")
        ] == expected


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    spans_by_text = {
        f"😀\0\r\n token = '{'ab' * 16}'": "assign:5:46,hex:14:46",
        "AKIA0123456789TOKEN=abcdefgh": "access:0:19,assign:14:28",
        "\ufeffapi_key:abcdefgh token: token: abcdefgh": "assign:1:17",
    }
    documents(spark, list(spans_by_text)).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_rows(
        secret_findings(spark, str(tmp_path)).orderBy("doc_id"), "spans", "base_sha256"
    )
    assert result == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in spans_by_text.values()
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark, as_if_large):
    rows = [
        (doc_id, f"token={TUTORIAL} {COMMON}", "en", f"owner{doc_id % 5}")
        for doc_id in range(300)
    ]
    rows += [
        (doc_id, f"token={LEAKED}", "en", "careless") for doc_id in range(300, 340)
    ]
    rows += [(400, f"é {BARE}", "en", None)] * 2 + [
        (401, "password: your-password-1a2b3c", "en", "careless")
    ]
    findings = dict(
        collect_rows(scan_secrets(documents(spark, rows), "doc_id", "source"))
    )

    def summarize_findings(doc_id):
        return [
            tuple(
                finding[field]
                for field in ("kind", "start", "repositories", "owners", "verdict")
            )
            for finding in findings[doc_id]
        ]

    assert summarize_findings(0) == [("assign", 6, 300, 5, "example")]
    assert summarize_findings(300) == [("assign", 6, 40, 1, "live")]
    assert summarize_findings(400) == [("opaque", 2, 1, 1, "live")]
    assert summarize_findings(401) == [("assign", 10, 1, 1, "placeholder")]
    assert LEAKED not in str(findings)


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (None, "word " * 300_000 + f"secret={LEAKED}")]
    result = collect_rows(
        scan_secrets(with_clashing_columns(documents(spark, rows)), "doc_id", "source")
    )
    expected = [(row[0], 0) for row in EDGE_CASE_ROWS] + [(None, 1)]
    assert Counter((doc_id, len(findings)) for doc_id, findings in result) == Counter(
        expected
    )
    assert scan_secrets(documents(spark, []), "doc_id", "source").count() == 0
