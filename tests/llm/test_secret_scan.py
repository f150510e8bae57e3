"""Test that pattern and random-token detection find secrets but ignore digests, identifiers and prose.

All keys, passwords and digests in this file are synthetic test data.
"""

import hashlib
import re
import string
from random import Random

import pyarrow as pa

from creditloom.llm.queries import secret_spans
from creditloom.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    prose,
    with_conflicting_columns,
    make_docs_df,
)
from tests.support import index_by_key, write_tables

FRAGMENTS = (
    *(
        "password",
        "PassWD",
        "secret",
        "ſecret",
        "to\u212aen",
        "token",
        "api_key",
        "APIKEY",
    ),
    *(
        "=",
        ": ",
        ' = "',
        "':'",
        " ",
        "\n",
        "é🚚",
        "short",
        "long.enough/1",
        "AKIA",
        "akia",
    ),
    *("AKIA" + "X7" * 6, "AKIA" + "X" * 11, "0123456789abcdef", "f" * 31),
)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_pattern_spans_match_reference_regex_search(spark, tmp_path):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)),
    ]
    texts.append(prose(rng, 250_000) + " token=at.the.very.end")
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    rows_by_id = index_by_key(
        secret_spans(spark, write_tables(tmp_path, documents=table)), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        row, spans = rows_by_id[doc_id], find_pattern_spans(text or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"])
            == formatted_spans
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_detects_random_keys_without_keyword_prefix(spark):
    rng = Random(2)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(200)]
    actual_spans = collect_in_id_order(
        find_secrets(documents(spark, [f"é {key}." for key in keys])), "secrets"
    )
    expected_spans = [
        [{"kind": "random", "start": 2, "end": 2 + len(key)}] for key in keys
    ]
    assert (
        sum(
            actual == expected for actual, expected in zip(actual_spans, expected_spans)
        )
        >= 197
    )


def test_ignores_digests_identifiers_and_prose(spark):
    non_secrets = [
        "9E107D9D372BB6826BD81D3542A419D6",
        "sha384-oqVuAfXRKap7fdgcCY5uykM6R9GqQ8Kuxy9rx7HNQlGYl1kPzQho1wx4JwY8wC",
        "checksum: Zx8Qw1Lp0Vb7Nm3Kj6Hg9Fd2",
        "data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAEAAAABCAYAAAAfFcSJ",
        "id=123e4567-e89b-12d3-a456-426614174000 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "4929173650284617 2025-03-01T120000Z ------------------------",
        "getUserAccountBalance MAX_TX_RX_QUEUE_SZ /usr/lib/x86/gcc_v12/ld",
        prose(Random(3), 5000).upper().replace(" ", "", 3000),
    ]
    assert collect_in_id_order(
        find_secrets(documents(spark, non_secrets)), "secrets"
    ) == [[]] * len(non_secrets)


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    text_with_secrets = f'ü token = "{"ab12" * 10}" and Zx8Qw1Lp0Vb7Nm3Kj6Hg9Fd2!'
    rows = [
        (-1, text_with_secrets),
        (-1, text_with_secrets),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "plain"),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "secrets")
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    expected_text = 'ü [REDACTED]" and [REDACTED]!'
    assert collect_in_id_order(redacted, "text") == [
        expected_text,
        expected_text,
        *EDGE_CASE_TEXTS,
        "plain",
    ]
    assert not any(collect_in_id_order(find_secrets(redacted), "secrets"))


def test_handles_very_long_token_and_empty_input(spark):
    long_token = "".join(Random(4).choices(string.ascii_letters, k=300_000))
    assert find_secrets(documents(spark, [long_token])).first().secrets == [
        ("random", 0, 300_000)
    ]
    assert find_secrets(documents(spark, [])).collect() == []
