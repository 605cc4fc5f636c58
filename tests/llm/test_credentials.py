from __future__ import annotations

import re
from hashlib import sha256

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    generate_text,
    read_sample_texts,
    write_tables,
)
from tests.support import rows
from waybill.llm.credentials import credential_spans, redact_credentials
from waybill.llm.queries import secret_scan

# All credentials in this file are fake test values.
FAKE_ACCESS_KEY = "AKIA" + "TESTONLY00000000"
HIGH_ENTROPY_SECRET = "zX9/qL2mVb7Tn4Rk8Yw1Hs6Dp3Gj5Fc0+NeUaOiE"
HEX_SECRET = "0123456789abcdef" * 2


def find_credential_parts(
    spark, texts: list[str | None]
) -> list[list[tuple[str, str]]]:
    scanned = (
        documents(spark, enumerate(texts))
        .select("doc_id", credential_spans("text"))
        .collect()
    )
    return [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in sorted(scanned)
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"see {HIGH_ENTROPY_SECRET}": [],
        "user = robin at 10.1.2.3": [],
        f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("random_secret", HIGH_ENTROPY_SECRET),
        ],
        f"{HIGH_ENTROPY_SECRET} pwd=opensesame": [],
        "DB_USER=robin\nDB_PASS=opensesame": [
            ("account", "robin"),
            ("named_secret", "opensesame"),
        ],
        "pg://robin:tiger@db.example.invalid:5432/x": [
            ("url_user", "robin"),
            ("url_password", "tiger"),
            ("url_host", "db.example.invalid:5432"),
        ],
        "😀 Token: 'abcdef' for 10.1.2.3": [
            ("assign", "abcdef"),
            ("address", "10.1.2.3"),
        ],
        "host: db.example.invalid " + "a" * 20 + "z" * 20: [],
    }
    assert find_credential_parts(spark, list(cases)) == list(cases.values())


def test_matches_link_only_within_scope_and_max_distance(spark):
    gaps = ["\n", " " * 200, " " * 201, "\n \n", "\n[other]\n"]
    actual = find_credential_parts(
        spark,
        [HIGH_ENTROPY_SECRET + gap + FAKE_ACCESS_KEY for gap in gaps]
        + [FAKE_ACCESS_KEY + gap + HIGH_ENTROPY_SECRET for gap in gaps],
    )
    assert [len(parts) for parts in actual] == [2, 2, 1, 1, 1] * 2


def reference_secret_scan(text: str) -> tuple:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assign_pattern, text, re.ASCII | re.IGNORECASE)
            if len(m[2]) >= 6
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        ((kind, *span) for kind, spans in spans_by_kind.items() for span in spans),
        key=lambda span: span[1],
    )
    return (
        *map(len, spans_by_kind.values()),
        sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest(),
    )


def test_strong_matches_agree_with_reference_scan(spark, sample_data, tmp_path):
    tricky_texts = [
        f'é😀 API_KEY" : "{HEX_SECRET}" {FAKE_ACCESS_KEY}{HEX_SECRET}',
        "token=token:abcdefgh secret=short ſecret=abcdefgh",
        f"{FAKE_ACCESS_KEY[:-1]} {HEX_SECRET[:23]}",
        generate_text(0, 300_000) + f" passwd={HEX_SECRET}",
    ]
    texts = [
        *tricky_texts,
        *EDGE_CASE_TEXTS,
        *read_sample_texts(sample_data / "sf0.01").values(),
    ]
    scan_df = secret_scan(
        spark, write_tables(tmp_path, documents=make_document_table(enumerate(texts)))
    )
    expected = [
        (doc_id, *reference_secret_scan(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(scan_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )


def test_assignment_spans_start_at_key_and_sort_by_start_offset(spark, tmp_path):
    texts = [
        "é token = 'abcdef'",
        f"{FAKE_ACCESS_KEY}TOKEN={HEX_SECRET}",
        f"user=token:{HEX_SECRET}",
    ]
    strong_spans = [
        "assign:2:17",
        "access:0:25,assign:20:58,hex:26:58",
        "assign:5:43,hex:11:43",
    ]
    scan_df = secret_scan(
        spark, write_tables(tmp_path, documents=make_document_table(enumerate(texts)))
    )
    _, digests, spans = zip(*rows(scan_df, "doc_id", "base_sha256", "spans"))
    assert digests == tuple(
        sha256(serialized.encode()).hexdigest() for serialized in strong_spans
    )
    assert spans == (*strong_spans[:2], "assign:5:43,account:5:43,hex:11:43")


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    unredacted = f"{FAKE_ACCESS_KEY} é token={HEX_SECRET}x, end"
    docs = documents(
        spark,
        [
            (1, unredacted),
            (1, unredacted),
            (None, unredacted),
            *enumerate(EDGE_CASE_TEXTS, 2),
        ],
    )
    redacted = "[REDACTED] é token=[REDACTED], end"
    assert rows(redact_credentials(docs)) == rows(
        docs.toArrow().set_column(1, "text", [[redacted] * 3 + EDGE_CASE_TEXTS])
    )
