"""Detect credentials and classify them by their owner count across the corpus, using only built-in functions.

A key from a tutorial looks exactly like a real one, but it appears under many unrelated owners, whereas a real
key is confined to its owner. The scan has three steps:

1. Extract each text's candidate positions and hashes in one projection, so no text or raw secret is shuffled.
2. Count distinct repositories and owners per hash, using partial aggregates to avoid skew from hot keys.
3. Attach the counts to the candidates with a salted join and assign each a verdict.

``mask_secrets`` redacts live secrets from the texts, and ``find_exposed_credentials`` lists them for revocation.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.frames import (
    unused_column_name,
    selective_lookup_join,
    salted_lookup_join,
)
from tallymap.llm.text import let, text_or_empty
from tallymap.storage.scratch import stage_table

# Verdicts: EXAMPLE has many owners, PLACEHOLDER is too simple to be real, LIVE has few owners,
# and REUSED is a live secret found in several repositories of the same owner.
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
LIVE = "live"
REUSED = "reused"


@dataclass(frozen=True)
class SecretDetector:
    """Detects secrets as the leftmost non-overlapping matches of ``pattern``.

    The pattern must have exactly one capture group, which holds the secret and ends the match. Matches are dropped
    if the secret is shorter than ``min_chars`` or fails the ``shape`` predicate. Matches from a ``base`` detector
    are always reported; other matches are reported only if classified as live or reused.
    """

    kind: str
    pattern: str
    min_chars: int
    base: bool = False
    shape: Callable[[Column], Column] | None = None


def _looks_random(secret: Column) -> Column:
    """Check for frequent switches between lowercase, uppercase and digits, which are rare in names and paths."""
    n_runs = F.regexp_count(secret, F.lit("[a-z]++|[A-Z]++|[0-9]++"))
    return (
        secret.rlike("[a-z]")
        & secret.rlike("[A-Z]")
        & (n_runs >= 0.4 * F.length(secret))
    )


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
        12,
        base=True,
    ),
    SecretDetector("access", "(AKIA[A-Z0-9]++)", 18, base=True),
    SecretDetector("hex", "([0-9a-f]{16,}+)", 16, base=True),
    SecretDetector(
        "private_key",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=]++(?:\s++[A-Za-z0-9+/=]++)*+)(?=\s*+-----END)",
        40,
    ),
    SecretDetector("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 8),
    SecretDetector(
        "token", r"(?<![\w+/-])([\w+/-]{20,}+={0,2})", 20, shape=_looks_random
    ),
)

# Words and character sequences used as placeholder secrets in documentation.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxxxx|000000|1234567|abcdefg"
_MIN_DISTINCT_CHARS = 6
_UTF32_BYTES = 4


def scan_secrets(
    docs: DataFrame,
    repository: str = "source",
    owner: str | None = None,
    example_owners: int = 5,
    detectors: Sequence[SecretDetector] = DETECTORS,
    identity: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, sorted by start offset and then by ``detectors`` order.

    Each secret has a ``start`` and exclusive ``end`` (zero-based code point offsets), a ``kind``, a ``base`` flag,
    a SHA-256 ``fingerprint``, ``n_owners`` and ``n_repositories`` counts, and a ``verdict``. ``match_start`` is the
    offset of the detector's full match, such as an assignment including its name.
    A secret with at least ``example_owners`` owners is classified as an example. If no ``owner`` column is given,
    the owner is the part of ``repository`` before the first slash. Spans contained in another span are dropped
    unless they come from a base detector. If ``identity`` is given, it is returned in place of the row's id.

    Null and empty texts have no secrets, and text is never truncated. Null owners and repositories are not
    counted, so they never make a secret look public. Duplicate rows and rows with a null or duplicate id each
    get their own result. Empty input returns no rows. Other columns are ignored.
    """
    owner_col = (
        F.col(owner)
        if owner
        else F.substring_index(F.col(repository).cast("string"), "/", 1)
    )
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id" if identity is None else identity.alias("doc_id"),
        owner_col.alias("owner"),
        F.col(repository).alias("repository"),
        _find_candidate_spans(text_or_empty(), detectors).alias("candidates"),
    )
    scanned = stage_table(scanned, "secret-candidates")
    candidates = scanned.select(
        "row", "doc_id", "owner", "repository", F.inline("candidates")
    )
    joined = salted_lookup_join(
        candidates,
        F.col("fingerprint"),
        stage_table(ownership(candidates), "ownership"),
        "held",
        F.col("row"),
    )

    n_owners = F.col("held.n_owners")
    n_repositories = F.col("held.n_repositories")
    verdict = (
        F.when(n_owners >= example_owners, EXAMPLE)
        .when(~F.col("looks_live"), PLACEHOLDER)
        .when(n_repositories > F.greatest(n_owners, F.lit(1)), REUSED)
        .otherwise(LIVE)
    )
    kind = F.lit([detector.kind for detector in detectors])[F.col("rank")].alias("kind")
    verdict_fields = [n_owners, n_repositories, verdict.alias("verdict")]
    secret = F.struct(
        "start", "end", kind, "base", "fingerprint", *verdict_fields, "match_start"
    )
    finding = F.when(
        F.col("base") | verdict.isin(LIVE, REUSED),
        F.struct("start", "rank", secret.alias("secret")),
    )
    classified = joined.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(finding))["secret"].alias("secrets")
    )
    return classified.drop("row").union(
        scanned.where(F.size("candidates") == 0).select("doc_id", F.array())
    )


def mask_secrets(
    docs: DataFrame,
    verdicts: Sequence[str] = (LIVE, REUSED),
    max_broadcast_bytes: int = 64 << 20,
    **options
) -> DataFrame:
    """Replace each secret whose verdict is in ``verdicts`` with a mask naming its kind, such as ``<token>``.

    Overlapping secrets share the first one's mask. ``options`` are passed to ``scan_secrets``. Identical texts have
    identical secrets, so the join key is the text's hash: ids are ignored and duplicate rows are preserved.
    No text is shuffled if the spans fit in ``max_broadcast_bytes``; above that, very few texts without secrets are.

    Null, empty and secret-free texts are unchanged, as are all other columns. Text is never truncated,
    and empty input returns no rows.
    """
    text_hash = F.sha2("text", 256)
    lookup_col = unused_column_name(docs)
    to_mask = F.filter("secrets", lambda secret: secret["verdict"].isin(*verdicts))
    spans = F.transform(
        to_mask,
        lambda s: F.struct(*(s[name].alias(name) for name in ("start", "end", "kind"))),
    )
    scanned = scan_secrets(docs, identity=text_hash, **options).select(
        F.col("doc_id").alias("key"), spans.alias("spans")
    )
    joined = selective_lookup_join(
        docs,
        text_hash,
        scanned.where(F.size("spans") > 0).distinct(),
        lookup_col,
        max_broadcast_bytes,
    )
    masked = F.when(F.isnull(lookup_col), F.col("text")).otherwise(
        _mask_spans(F.col("text"), F.col(lookup_col)["spans"])
    )
    return joined.withColumn("text", masked).drop(lookup_col)


def find_exposed_credentials(scanned: DataFrame) -> DataFrame:
    """Return one row per live or reused credential in the output of ``scan_secrets``, if there are any.

    Each row has the ``fingerprint``, ``verdict``, owner and repository counts, the ``kinds`` it was detected as,
    the number of distinct non-null document ids (``n_documents``), and the smallest of those ids (``first_doc_id``).
    """
    secrets = scanned.select("doc_id", F.inline("secrets")).where(
        F.col("verdict").isin(LIVE, REUSED)
    )
    return secrets.groupBy("fingerprint", "verdict", "n_owners", "n_repositories").agg(
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.count_distinct("doc_id").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct owners, distinct repositories and occurrences (``n_rows``) per ``fingerprint`` (as ``key``)."""
    occurrences = F.sum("n_rows").alias("n_rows")
    return (
        candidates.groupBy(F.col("fingerprint").alias("key"), "owner", "repository")
        .agg(F.count("*").alias("n_rows"))
        .groupBy("key", "owner")
        .agg(F.count("repository").alias("n_repositories"), occurrences)
        .groupBy("key")
        .agg(
            F.count("owner").alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
            occurrences,
        )
    )


def _find_candidate_spans(text: Column, detectors: Sequence[SecretDetector]) -> Column:
    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda s, i: s["base"]
                | (s["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))),
            )

        return let(_prefix_scan(spans["end"], F.greatest), filter_spans)

    sorted_spans = F.sort_array(
        F.concat(
            *(
                _find_matches(text, detector, rank)
                for rank, detector in enumerate(detectors)
            )
        )
    )
    return let(
        sorted_spans,
        lambda spans: F.when(F.size(spans) > 1, drop_nested_spans(spans)).otherwise(
            spans
        ),
    )


def _find_matches(text: Column, detector: SecretDetector, rank: int) -> Column:
    """Return the candidate spans that ``detector`` finds in ``text``.

    No built-in function returns all match positions, so they are computed as a cumulative sum of gap and match lengths.
    """
    pattern = F.lit(detector.pattern)

    def is_candidate(secret: Column) -> Column:
        return (F.length(secret) >= detector.min_chars) & (
            detector.shape(secret) if detector.shape else F.lit(True)
        )

    def build_span(secret: Column, match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(secret),
            "brevity": -F.length(secret),
            "rank": F.lit(rank),
            "end": end,
            "match_start": end - F.length(match),
            "base": F.lit(detector.base),
            "fingerprint": F.sha2(secret, 256),
            "looks_live": _looks_live(secret),
        }
        return F.when(
            is_candidate(secret),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    def locate_secrets(secrets: Column) -> Column:
        gaps = F.split(text, pattern)
        matches = F.regexp_extract_all(text, pattern, 0)
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        matches_with_ends = F.zip_with(
            matches, ends, lambda m, end: F.struct(m.alias("match"), end.alias("end"))
        )
        spans = F.zip_with(
            secrets,
            matches_with_ends,
            lambda secret, m: build_span(secret, m["match"], m["end"]),
        )
        return F.when(F.exists(secrets, is_candidate), F.array_compact(spans))

    return F.coalesce(
        let(F.regexp_extract_all(text, pattern, 1), locate_secrets), F.array()
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its ``<kind>`` mask.

    Slicing a string rescans it from the start for every span, so this slices its fixed-width UTF-32 bytes instead.
    """

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substr(
                utf32, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def build_masked_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            mask = F.concat(F.lit("<"), span["kind"], F.lit(">"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), (F.length(utf32) / _UTF32_BYTES).cast("int")
        )
        return F.concat_ws("", F.transform(spans, build_masked_segment), suffix)

    ends = _prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(ends, lambda max_ends: build_masked_text(utf32, max_ends)),
    )


def _looks_live(secret: Column) -> Column:
    is_varied = F.size(F.array_distinct(F.split(secret, ""))) >= _MIN_DISTINCT_CHARS
    return (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & is_varied
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride costs O(n log n), versus O(n²) for repeated appends."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1))),
            initial,
            apply_step,
        )

    return let(values, scan)
