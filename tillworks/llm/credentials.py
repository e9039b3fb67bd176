"""Detect leaked credentials, including multi-part ones whose parts look harmless in isolation.

A credential has up to three kinds of part: an identifier, a secret and an endpoint. Some patterns
are strong evidence on their own. A username, short password, host or high-entropy string is weak
evidence, and is reported only if an interval join finds a complementary part nearby in the same
scope. Scopes never span documents, so the join needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillworks.llm.text import text_udf, sanitize_text
from tillworks.operators.components import merge_roots

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum number of characters between two linked parts.
MAX_LINK_DISTANCE = 200


def _has_high_entropy(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_char_classes = all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return has_all_char_classes and -sum(p * math.log2(p) for p in probabilities) >= 3.5


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one credential part.

    The part is group 1 of each leftmost, non-overlapping match, provided it satisfies ``accepts``.
    A secret links to parts whose role is in its ``complements``.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    accepts: Callable[[str], bool] = bool
    complements: tuple[str, ...] = (IDENTIFIER, ENDPOINT)


def _assignment_pattern(key_pattern: str, value: str) -> str:
    return rf"""(?i)(?:{key_pattern})["']?\x20*[:=]\x20*["']?({value})"""


_VALUE_PATTERN = r"""[^\s"',;\[]+"""
_HOST_PATTERN = r"[A-Za-z0-9.-]+(?::[0-9]+)?"
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        strong=True,
        accepts=lambda value: len(value) >= 6,
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", strong=True),
    Detector("hex", SECRET, "([0-9a-f]{24,})", strong=True),
    Detector(
        "password",
        SECRET,
        _assignment_pattern(
            r"pass(?:word|wd|phrase)|\b(?:pass|pwd|pin)", _VALUE_PATTERN
        ),
    ),
    Detector(
        "key",
        SECRET,
        _assignment_pattern(
            "(?:secret|secret_?access|private|account)_?key", _VALUE_PATTERN
        ),
    ),
    Detector("url_password", SECRET, r"://[^\s:/@]+:([^\s/@\[]+)@"),
    Detector("url_user", IDENTIFIER, r"://([^\s:/@\[]+):[^\s/@]+@"),
    Detector("session_access", IDENTIFIER, "(ASIA[A-Z0-9]{16,})"),
    Detector(
        "account",
        IDENTIFIER,
        _assignment_pattern(
            r"user(?:name)?|login|\buid|(?:user|client|key|app)_?id|account_?name",
            _VALUE_PATTERN,
        ),
    ),
    # URLs often contain high-entropy strings, so a nearby endpoint is not evidence of a secret.
    Detector(
        "opaque",
        SECRET,
        "([A-Za-z0-9+/_-]{20,}={0,2})",
        accepts=_has_high_entropy,
        complements=(IDENTIFIER,),
    ),
    Detector("url", ENDPOINT, rf"://(?:[^\s/@]+@)?({_HOST_PATTERN})"),
    Detector(
        "host", ENDPOINT, _assignment_pattern("host(?:name)?|server", _HOST_PATTERN)
    ),
)
KINDS = tuple(detector.kind for detector in DETECTORS)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.strong)

# A scope ends at a blank line, a [section] header or a YAML document separator (---).
_SCOPE_BREAK = re.compile(r"\n[\t ]*(?:\[[^\]\n]*\][\t ]*|-{3,}[\t ]*)?\r?(?=\n)")
_FINDINGS_SCHEMA = """array<struct<
    kind: string, role: string, start: bigint, end: bigint, credential: int, match_start: bigint
>>"""
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "credential": pa.int32(),
        "match_start": pa.int64(),
    }
)


class _Candidate(NamedTuple):
    start: int
    end: int
    detector: Detector
    match_start: int


def credential_findings(
    column: str = "text", max_distance: int = MAX_LINK_DISTANCE
) -> Column:
    """Return an array of credential findings, sorted by start offset and then ``DETECTORS`` order.

    Each has a ``kind``, a ``role``, and ``start`` and exclusive ``end`` in code points. Directly or
    transitively linked findings share a ``credential`` ID. ``match_start`` is the start of the full
    regex match, including any prefix such as ``token = ``. Null or empty text has no findings.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [findings for _, findings in _scan(texts, max_distance)],
            pa.list_(_FINDING_ARROW_TYPE),
        )

    return text_udf(scan_batch, _FINDINGS_SCHEMA)(sanitize_text(column))


def redact_credentials(
    column: str = "text",
    max_distance: int = MAX_LINK_DISTANCE,
    mask: str = "[REDACTED]",
) -> Column:
    """Replace each finding with ``mask``, merging overlaps. Null text becomes an empty string."""

    def redact(text: str, findings: list[tuple]) -> str:
        fragments, cursor = [], 0
        for _, _, start, end, *_ in findings:
            if start >= cursor:
                fragments += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*fragments, text[cursor:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [redact(*result) for result in _scan(texts, max_distance)], pa.string()
        )

    return text_udf(redact_batch, "string")(sanitize_text(column))


def _scan(texts: pa.Array, max_distance: int) -> Iterator[tuple[str, list[tuple]]]:
    # Arrow's regex matcher is much faster than Python's but returns no offsets, so it only prefilters.
    match_masks = [
        pc.match_substring_regex(texts, detector.pattern).to_pylist()
        for detector in DETECTORS
    ]
    for text, *match_flags in zip(texts.to_pylist(), *match_masks):
        candidates = _find_candidates(
            text,
            [detector for detector, matched in zip(DETECTORS, match_flags) if matched],
        )
        yield text, (
            _build_findings(text, candidates, max_distance) if candidates else []
        )


def _find_candidates(text: str, detectors: list[Detector]) -> list[_Candidate]:
    """Return candidates sorted by start, skipping weak ones whose exact span was already matched."""
    candidates, seen_spans = [], set()
    for detector in detectors:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            if detector.accepts(match[1]) and (
                detector.strong or match.span(1) not in seen_spans
            ):
                candidates.append(_Candidate(*match.span(1), detector, match.start()))
                seen_spans.add(match.span(1))
    return sorted(candidates, key=lambda candidate: candidate.start)


def _build_findings(
    text: str, candidates: list[_Candidate], max_distance: int
) -> list[tuple]:
    scope_ends = [*(match.start() for match in _SCOPE_BREAK.finditer(text)), len(text)]
    edges = np.array(
        list(_interval_join(candidates, scope_ends, max_distance)), np.int64
    ).reshape(-1, 2)
    linked_indices = set(edges.ravel().tolist())
    roots = merge_roots(np.arange(len(candidates)), *edges.T).tolist()
    credential_ids = {}
    return [
        (
            detector.kind,
            detector.role,
            *span,
            credential_ids.setdefault(root, len(credential_ids)),
            match_start,
        )
        for i, ((*span, detector, match_start), root) in enumerate(
            zip(candidates, roots)
        )
        if detector.strong or i in linked_indices
    ]


def _interval_join(
    candidates: list[_Candidate], scope_ends: list[int], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of complementary, same-scope candidates within ``max_distance`` characters."""
    starts = [candidate.start for candidate in candidates]
    for i, candidate in enumerate(candidates):
        max_start = min(
            candidate.end + max_distance,
            scope_ends[bisect_left(scope_ends, candidate.end)],
        )
        for j in range(
            bisect_left(starts, candidate.end), bisect_right(starts, max_start)
        ):
            pair = candidate.detector, candidates[j].detector
            if any(
                a.role == SECRET and b.role in a.complements
                for a, b in (pair, pair[::-1])
            ):
                yield i, j
