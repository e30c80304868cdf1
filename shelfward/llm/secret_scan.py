"""Detect credentials in documents and distinguish live ones from widely copied examples.

Candidates are extracted with regular expressions and classified using corpus-wide counts. A value
that appears under several owners was copied from documentation or a test suite. A value with a
single owner may be live, however often that owner repeats it. Only DataFrame operations are used,
and values leave the task that found them only as SHA-256 digests.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfward.functions.sql import identifier, literal, record
from shelfward.operators.relational import attach, derive, derive_once, aggregate_by
from shelfward.sources.folders import materialize


@dataclass(frozen=True)
class SecretType:
    """A detection rule. Matches are leftmost and non-overlapping; short ones are then dropped."""

    name: str
    # A Java regular expression. The secret is captured by ``group`` and must end the match.
    pattern: str
    group: int = 0
    min_length: int = 1
    # Whether matches are reported even when classified as examples or placeholders.
    is_base: bool = False


SECRET_TYPES = (
    SecretType(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        is_base=True,
    ),
    SecretType("access", r"AKIA[A-Z0-9]+", min_length=20, is_base=True),
    SecretType("hex", r"[0-9a-f]{24,}", is_base=True),
    # Documented token prefixes of common code hosting, chat, payment and cloud services.
    SecretType(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_)[\w-]{16,}",
    ),
    SecretType("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretType("bearer", r"Bearer +([\w.~+/-]{20,}=*)", group=1),
    SecretType("url", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    SecretType(
        "pem", r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{63,}[A-Za-z0-9+/=])", group=1
    ),
)

# Substrings that indicate a placeholder rather than a real secret.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|password|secret"
    r"|12345678|abcdefg|x{5}|0{8}|[<{*]|^\$"
)
_MIN_DISTINCT_CHARACTERS = 5


def find_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 20,
    secret_types: tuple[SecretType, ...] = SECRET_TYPES,
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``secrets``, sorted by start and then by type order.

    Each secret has a ``start`` and exclusive ``end`` in code points, its ``kind`` and ``is_base``
    flag, the ``digest`` of its value, the number of distinct ``owners`` and ``repositories`` that
    contain the value across the corpus, and a ``status``:

    - ``example``: it has at least ``min_example_owners`` owners, or has multiple owners and at
      least ``min_example_repositories`` repositories.
    - ``placeholder``: it matches a placeholder pattern or has too few distinct characters.
    - ``live``: anything else.

    ``match_start`` is the start of the full match, such as the variable name in an assignment.

    Base types are reported regardless of status, and other types only when live. Nulls in
    ``owner_column`` or ``repository_column`` count as a single unknown owner or repository. A null
    text has no secrets. Duplicate rows get identical results and do not inflate the counts. Texts
    of any length are scanned in full, and all of their secrets are reported.
    """
    scanned = materialize(
        _scan_documents(docs, owner_column, repository_column, secret_types),
        "secret-candidates",
    )
    exploded = scanned.selectExpr(
        "row_key", "owner", "repository", "inline(candidates)"
    )
    end = "sum(advance) OVER (PARTITION BY row_key, rank ORDER BY number ROWS UNBOUNDED PRECEDING)"
    candidates = derive(exploded, end=end).filter("is_long_enough")

    # Aggregate in steps to limit skew: each one reduces a hot value or owner before its shuffle.
    locations = (
        exploded.filter("is_long_enough")
        .select("digest", "owner", "repository")
        .distinct()
    )
    by_owner = aggregate_by(locations, ["digest", "owner"], "count(*) AS repositories")
    by_digest = aggregate_by(
        by_owner, ["digest"], "count(*) AS owners", "sum(repositories) repositories"
    )

    status = (
        f"CASE WHEN owners >= {int(min_example_owners)}"
        f" OR owners > 1 AND repositories >= {int(min_example_repositories)} THEN 'example'"
        " WHEN looks_live THEN 'live' ELSE 'placeholder' END"
    )
    start_offsets = {"start": "end - size", "match_start": "end - match_size"}
    classified = derive(
        attach(candidates, by_digest, ["digest"]), **start_offsets, status=status
    )
    fields = (
        "start, end, kind, is_base, digest, owners, repositories, status, match_start"
    )
    secret_struct = f"struct({fields}) AS secret"
    secrets_by_row = aggregate_by(
        classified.filter("is_base OR status = 'live'"),
        ["row_key"],
        f"sort_array(collect_list(struct(start, rank, {secret_struct}))).secret AS secrets",
    )
    return scanned.join(secrets_by_row, "row_key", "left").selectExpr(
        "doc_id", "coalesce(secrets, array()) AS secrets"
    )


def _scan_documents(
    docs: DataFrame,
    owner_column: str,
    repository_column: str,
    secret_types: tuple[SecretType, ...],
) -> DataFrame:
    """Extract each row's ``candidates``, with a ``row_key`` that is stable once materialized."""
    texts = docs.selectExpr(
        "doc_id",
        f"{identifier(owner_column)} AS owner",
        f"{identifier(repository_column)} AS repository",
        "coalesce(string(text), '') AS text",
    )
    value_exprs = {
        f"values_{rank}": f"regexp_extract_all(text, {literal(secret_type.pattern)}, {secret_type.group})"
        for rank, secret_type in enumerate(secret_types)
    }
    candidate_arrays = ", ".join(
        _extract_candidates(secret_type, rank)
        for rank, secret_type in enumerate(secret_types)
    )
    return derive_once(texts, **value_exprs).selectExpr(
        "monotonically_increasing_id() AS row_key",
        "doc_id",
        "owner",
        "repository",
        f"concat({candidate_arrays}) AS candidates",
    )


def _extract_candidates(secret_type: SecretType, rank: int) -> str:
    """Build a SQL expression for the array of matches of one secret type.

    Each match's ``advance`` is the distance from the end of the previous match to its own end.
    """
    pattern = literal(secret_type.pattern)
    value = f"values_{rank}[number]"
    length_struct = record(gap="length(gap)", whole="length(whole)")
    gap_and_match_lengths = (
        f"zip_with(slice(split(text, {pattern}), 1, size(values_{rank})), "
        f"regexp_extract_all(text, {pattern}, 0), (gap, whole) -> {length_struct})"
    )
    candidate = record(
        kind=literal(secret_type.name),
        rank=rank,
        is_base=str(secret_type.is_base),
        number="number",
        advance="step.gap + step.whole",
        match_size="step.whole",
        size=f"length({value})",
        is_long_enough=f"length({value}) >= {secret_type.min_length}",
        digest=f"sha2({value}, 256)",
        looks_live=f"size(array_distinct(split({value}, ''))) >= {_MIN_DISTINCT_CHARACTERS}"
        f" AND {value} NOT RLIKE {literal(_PLACEHOLDER_PATTERN)}",
    )
    candidates = f"transform({gap_and_match_lengths}, (step, number) -> {candidate})"
    return f"if(size(values_{rank}) = 0, array(), {candidates})"
