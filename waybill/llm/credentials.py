"""Detect and redact credentials in text, including those recognisable only from related parts nearby.

A credential has up to three parts: an identifier, a secret and an endpoint. *Strong* patterns are reported wherever
they match. *Weak* patterns produce too many false positives, so they are reported only when an interval join finds a
complementary part nearby in the same scope: a secret for an identifier or endpoint, and either of those for a secret.
A scope ends at a blank line or a ``[section]`` header and never spans documents, so the join needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from waybill.llm.batches import as_bytes, make_text_udf
from waybill.llm.documents import unwrap_documents, wrap_documents

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """A detection rule whose pattern captures a credential part in its only group.

    Matches are leftmost and non-overlapping. Those below the length or entropy threshold are discarded.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    min_chars: int = 1
    min_bits_per_char: float = 0.0


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_PORT = r"(?::\d{1,5})?"
_URL_USER = r"[^\s/:@]{1,64}"
_URL_PASSWORD = r"[^\s/@]{1,128}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"


def _build_setting_pattern(
    key_pattern: str, value_pattern: str = r"""[^\s"',;<>]{3,128}"""
) -> str:
    return rf"(?:\b|_)(?i:{key_pattern}){_ASSIGNMENT}({value_pattern})"


# Spans with the same start offset are returned in rule order.
RULES = (
    CredentialRule(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    CredentialRule("access", IDENTIFIER, True, r"(AKIA[A-Z0-9]{16,})"),
    CredentialRule("hex", SECRET, True, r"([0-9a-f]{24,})"),
    CredentialRule(
        "named_secret",
        SECRET,
        False,
        _build_setting_pattern("key|pass|pwd|passphrase|auth|credentials?"),
        6,
    ),
    CredentialRule(
        "random_secret",
        SECRET,
        False,
        r"([A-Za-z0-9+/_-]{32,}={0,2})",
        min_bits_per_char=4.2,
    ),
    CredentialRule(
        "url_password", SECRET, False, rf"://{_URL_USER}:({_URL_PASSWORD})@"
    ),
    CredentialRule(
        "account",
        IDENTIFIER,
        False,
        _build_setting_pattern("user(?:name)?|login|uid|(?:user|client|app|key)_?id"),
    ),
    CredentialRule(
        "url_user", IDENTIFIER, False, rf"://({_URL_USER}):{_URL_PASSWORD}@"
    ),
    CredentialRule(
        "url_host",
        ENDPOINT,
        False,
        rf"://(?:{_URL_USER}(?::{_URL_PASSWORD})?@)?([\w.-]{{0,252}}\w{_PORT})",
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        False,
        _build_setting_pattern(
            "host(?:name)?|server|endpoint", rf"[\w-]+(?:\.[\w-]+)+{_PORT}"
        ),
    ),
    CredentialRule(
        "address", ENDPOINT, False, rf"\b((?:{_OCTET}\.){{3}}{_OCTET}{_PORT})\b"
    ),
)

# Every finding matches this pattern or is linked to a match. Arrow evaluates it in one linear pass per batch.
_PREFILTER_PATTERN = "|".join(
    rule.pattern for rule in RULES if rule.strong or rule.role == SECRET
)
_SCOPE_BREAK = r"\n(?=[\t\r\x20]*\n|\[[^\]\n]{1,80}\][\t\r\x20]*\n)"

SPAN_SCHEMA = (
    "array<struct<kind string, role string, start bigint, end bigint, scope bigint, linked boolean,"
    " match_start bigint>>"
)
_SPAN_FIELDS = dict(
    kind="string",
    role="string",
    start="int64",
    end="int64",
    scope="int64",
    linked="bool",
    match_start="int64",
)


class _CredentialPart(NamedTuple):
    start: int
    end: int
    scope: int
    rule: CredentialRule
    match_start: int


def _shannon_entropy(value: str) -> float:
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    ) / len(value)


def _parts(text: str) -> list[_CredentialPart]:
    scope_ends = [match.start() for match in re.finditer(_SCOPE_BREAK, text)]
    parts = (
        _CredentialPart(
            *match.span(1),
            bisect_right(scope_ends, match.start(1)),
            rule,
            match.start(),
        )
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.min_chars
        and _shannon_entropy(match[1]) >= rule.min_bits_per_char
    )
    return sorted(parts, key=lambda part: part.start)


def _flag_linked_parts(parts: list[_CredentialPart], reach: int) -> Iterator[bool]:
    """Yield whether each part has a complementary part within ``reach`` characters.

    Uses a sort-merge interval semi-join between secrets and non-secrets, in both directions within each scope.
    """
    groups = defaultdict(list)
    for part in parts:
        groups[part.scope, part.rule.role == SECRET].append(part)
    running_max_ends = {
        key: list(accumulate((part.end for part in group), max))
        for key, group in groups.items()
    }
    for part in parts:
        complement_key = part.scope, part.rule.role != SECRET
        n_candidates = bisect_right(
            groups[complement_key],
            part.end + reach,
            key=lambda candidate: candidate.start,
        )
        yield n_candidates > 0 and running_max_ends[complement_key][
            n_candidates - 1
        ] >= part.start - reach


def _find_spans(text: str, reach: int) -> list[tuple]:
    parts = _parts(text)
    return [
        (
            part.rule.kind,
            part.rule.role,
            part.start,
            part.end,
            part.scope,
            linked,
            part.match_start,
        )
        for part, linked in zip(parts, _flag_linked_parts(parts, reach))
        if linked or part.rule.strong
    ]


def _scan_batch(texts: pa.Array, reach: int) -> pa.Array:
    texts_with_flags = zip(
        as_bytes(texts), pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    )
    spans = [
        _find_spans(text.decode(errors="replace"), reach) if is_candidate else []
        for text, is_candidate in texts_with_flags
    ]
    return pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS.items())))


def credential_spans(text: Column | str, reach: int = 200) -> Column:
    """Return all credential spans in the text as ``SPAN_SCHEMA``, sorted by start offset.

    Offsets are zero-based, end-exclusive and counted in code points. ``linked`` is true if a complementary part is
    within ``reach`` characters. Spans of different kinds may overlap. Null or empty text yields no spans.
    ``match_start`` is the start of the full regex match, including any key name or other identifying prefix.
    """
    return make_text_udf(partial(_scan_batch, reach=reach), SPAN_SCHEMA)(text)


def _mask(text: str, spans: list[dict], mask: str) -> str:
    unmasked_segments, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not unmasked_segments:
            unmasked_segments.append(text[cursor : span["start"]])
        cursor = max(cursor, span["end"])
    return mask.join([*unmasked_segments, text[cursor:]])


def _redact_batch(texts: pa.Array, reach: int, mask: str) -> pa.Array:
    texts_with_spans = zip(as_bytes(texts), _scan_batch(texts, reach).to_pylist())
    return pa.array(
        [
            _mask(text.decode(errors="replace"), spans, mask)
            for text, spans in texts_with_spans
        ],
        pa.string(),
    )


def redact_credentials(
    docs: DataFrame, *, reach: int = 200, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace credential spans in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows and columns of ``docs`` are preserved. Null text stays null.
    """
    redact_udf = make_text_udf(partial(_redact_batch, reach=reach, mask=mask), "string")
    return unwrap_documents(wrap_documents(docs).withColumn("text", redact_udf("text")))
