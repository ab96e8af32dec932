"""Detect credentials and distinguish live secrets from examples by how many owners share them.

A key from a tutorial appears in the repositories of many owners, whereas a leaked key is confined to one owner,
however often they copy it. Each candidate is therefore hashed on detection, and distinct repositories and owners are
counted per hash across the whole corpus. Raw values never leave the task that read them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from marketloom.llm.documents import limit_arrow_batch_size, text_or_empty
from marketloom.sources.scratch import store

# Kinds that are always reported, mapped to (regex whose last group captures the value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# Any other long, random-looking string is also a candidate, but is reported only if classified as live.
OPAQUE = "opaque"
KINDS = [*PATTERNS, OPAQUE]

_OPAQUE_PATTERN = r"[A-Za-z0-9+_-]{20,}"
# Matches every text that contains a candidate, and runs much faster than the full patterns.
_PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|[A-Za-z0-9+_-]{20}"
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your|xxxx|12345678"
)
# Minimum entropy of a random value, as a fraction of the maximum for its length (capped at 16 symbols).
_MIN_ENTROPY_RATIO = 0.8
_CANDIDATES_SCHEMA = "array<struct<start: long, kind: int, end: long, digest: string, random: boolean, match_start: long>>"


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start, then by ``KINDS`` order.

    Each finding holds its ``kind``, the value's ``start`` and ``end`` offsets in code points (end exclusive), its
    SHA-256 ``digest``, the counts of distinct ``repositories`` and ``owners`` containing it across ``docs``, and a
    ``verdict``. The verdict is 'example' if the value has at least ``min_example_owners`` owners, or multiple owners
    and at least ``min_example_repositories`` repositories. Otherwise it is 'live' if the value looks random and
    'placeholder' if not. ``match_start`` is the offset of the full match: the name for an assignment, else the value.

    ``repository`` and ``owner`` are column names; null counts as a distinct value in both. Texts are scanned in full,
    and null or empty texts have no findings. Rows with null or duplicate ids are preserved, and duplicates do not
    inflate the counts. Other columns are ignored, and empty input returns an empty result.
    """
    columns = [
        col(repository).alias("repository"),
        col(owner).alias("owner"),
        _candidates_column().alias("found"),
    ]
    scanned = store(
        limit_arrow_batch_size(docs)
        .select("doc_id", *columns)
        .withColumn("row", monotonically_increasing_id())
    )
    candidates = scanned.select("row", "doc_id", "repository", "owner", inline("found"))

    # Aggregate in stages to avoid skew: a value found in every repository never forms a single group of raw rows.
    per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_counts = per_owner.groupBy("digest").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )

    owner_count = col("owners")
    is_example = (owner_count >= min_example_owners) | (
        (owner_count > 1) & (col("repositories") >= min_example_repositories)
    )
    verdict = (
        when(is_example, "example").when(col("random"), "live").otherwise("placeholder")
    )
    kind = lit(KINDS)[col("kind")]
    finding_fields = [
        "start",
        "end",
        "digest",
        "repositories",
        "owners",
        verdict.alias("verdict"),
        "match_start",
    ]
    finding = struct(kind.alias("kind"), *finding_fields)
    reported_finding = when(
        (kind != OPAQUE) | (verdict == "live"),
        struct("start", "kind", finding.alias("finding")),
    )
    doc_findings = candidates.join(store(digest_counts), "digest").groupBy(
        "row", "doc_id"
    )
    doc_findings = doc_findings.agg(
        sort_array(collect_list(reported_finding))["finding"].alias("findings")
    ).drop("row")
    return doc_findings.union(
        scanned.filter(size("found") == 0).select("doc_id", array())
    )


def _candidates_column() -> Column:
    @arrow_udf(_CANDIDATES_SCHEMA)
    def find_candidates(texts: pa.Array) -> pa.Array:
        fields = dict(
            start="int64",
            kind="int32",
            end="int64",
            digest="string",
            random="bool",
            match_start="int64",
        )
        candidates = [[] for _ in range(len(texts))]
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            candidates[row_index] = _find_secret_candidates(texts[row_index].as_py())
        return pa.array(candidates, pa.list_(pa.struct(fields)))

    return find_candidates(make_valid_utf8(text_or_empty()))


def _find_secret_candidates(text: str) -> list[tuple]:
    def build_candidate(kind: str, match: re.Match) -> tuple:
        start, end = match.span(match.lastindex or 0)
        value = text[start:end]
        digest = hashlib.sha256(value.encode()).hexdigest()
        return (
            start,
            KINDS.index(kind),
            end,
            digest,
            _looks_random(value),
            match.start(),
        )

    candidates = []
    matched_mask = bytearray(len(text))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                candidates.append(build_candidate(kind, match))
                matched_mask[start:end] = b"\1" * (end - start)
    for match in re.finditer(_OPAQUE_PATTERN, text):
        if matched_mask.find(1, *match.span()) < 0 and _looks_random(match[0]):
            candidates.append(build_candidate(OPAQUE, match))
    return candidates


def _looks_random(value: str) -> bool:
    """Return whether the value interleaves letters and digits, has high entropy and has no placeholder marker."""
    if len(re.findall(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])", value)) < 3 or re.search(
        _PLACEHOLDER_PATTERN, value
    ):
        return False
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= _MIN_ENTROPY_RATIO * math.log2(min(len(value), 16))
