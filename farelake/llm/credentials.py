"""Detect and redact credentials in text using only Spark built-in functions.

A credential often has several parts: an identifier, a secret, and the endpoint they grant access to.
Strong matches are unambiguous and always reported. Weak matches, such as a username, a host or a
random-looking string, are reported only if a complementary part occurs nearby in the same scope.
A scope is a block of consecutive non-blank lines.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.batches import sanitize_text
from farelake.operators.joins import fits_broadcast, join_null_safe
from farelake.sources.scratch import snapshot

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A regex rule that detects one part of a credential.

    The part is group 1 of a leftmost, non-overlapping match of ``pattern``, and must end where the
    match ends. Parts shorter than ``min_length`` characters are dropped. If ``hints`` is non-empty,
    only texts containing at least one of those substrings are searched.
    """

    name: str
    role: str
    pattern: str
    weak: bool = False
    min_length: int = 1
    hints: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_SETTING, _URL = (":", "="), ("://",)

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        hints=_SETTING,
    ),
    CredentialPattern("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", hints=("AKIA",)),
    CredentialPattern("hex", SECRET, "([0-9a-f]{24,})"),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})"
        rf"(?={_BASE64}*[0-9])(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z])({_BASE64}+=?=?)",
        weak=True,
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd?){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        weak=True,
        hints=_SETTING,
    ),
    CredentialPattern(
        "url_password", SECRET, r"://[^\s/:@]+:([^\s/@]+)(?=@)", weak=True, hints=_URL
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        weak=True,
        hints=_SETTING,
    ),
    CredentialPattern(
        "url_user", IDENTIFIER, r"://([^\s/:@]+)(?=:[^\s/@]+@)", weak=True, hints=_URL
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]++(?::[0-9]+)?)(?!://)",
        weak=True,
        hints=_SETTING,
    ),
    CredentialPattern(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]+@)?([\w.-]*\w(?::[0-9]+)?)",
        weak=True,
        hints=_URL,
    ),
)

_SCOPE_END = CredentialPattern("scope_end", "scope_end", r"(\n[\x20\t\r]*+\n)")
# Texts are keyed by id and hash, so different texts that share an id keep their own spans.
_TEXT_KEY = ["doc_id", "text_hash"]
_SPAN_COLUMNS = ["start", "precedence", "end", "kind", "role", "weak", "match_start"]


def find(
    documents: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_distance: int = 300,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per span: ``doc_id``, ``text_hash``, ``start``, ``end``, ``kind``, ``role``, ``weak``.

    Offsets are zero-based, end-exclusive and measured in code points. ``precedence`` is the index
    of the matching rule in ``patterns``. A secret complements an identifier or an endpoint, and vice
    versa, if the two do not overlap and are at most ``max_distance`` characters apart. Texts are
    searched in full. Null and empty texts have no spans, spans from duplicate rows are
    deduplicated, and other columns are ignored.

    A span covers only the credential part. The full match, including any prefix such as ``token=``,
    begins at ``match_start``.
    """
    parts_df = snapshot(
        _parts(
            documents.select(
                F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
            ),
            patterns,
        )
    )

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first = F.floor((F.col("start") - margin) / max_distance)
        last = F.floor((F.col("end") + margin) / max_distance)
        return df.withColumn("stretch", F.explode(F.sequence(first, last)))

    # Range join on bins of max_distance characters, which bounds the number of parts per join key.
    strong_df = parts_df.filter("NOT weak")
    weak_df = join_null_safe(
        parts_df.filter("weak"), strong_df, [*_TEXT_KEY, "start", "end"], "left_anti"
    )
    same_bin = " AND ".join(
        f"own.{key} <=> other.{key}" for key in (*_TEXT_KEY, "scope", "stretch")
    )
    join_condition = F.expr(
        f"""{same_bin} AND (own.role = '{SECRET}') != (other.role = '{SECRET}')
        AND greatest(own.start - other.end, other.start - own.end) BETWEEN 0 AND {max_distance}"""
    )
    left = explode_bins(weak_df, max_distance).alias("own")
    right = explode_bins(parts_df, 0).alias("other")
    paired_df = left.join(right, join_condition, "left_semi")
    return strong_df.select(*_TEXT_KEY, *_SPAN_COLUMNS).union(
        paired_df.select(*_TEXT_KEY, *_SPAN_COLUMNS).distinct()
    )


def annotate(
    documents: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_distance: int = 300,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``spans`` array column with the results of :func:`find`, sorted by start and precedence.

    The array is empty for rows without spans, and any existing ``spans`` column is replaced.
    Duplicate rows and rows with a null id are annotated too.
    """
    spans_df = find(documents, patterns, max_distance, id_col=id_col, text_col=text_col)
    joined_df, spans = _join_spans(documents, spans_df, id_col, text_col)
    return joined_df.select(*_columns(documents, without="spans"), spans.alias("spans"))


def redact(
    documents: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    max_distance: int = 300,
    *,
    placeholder: str = "<redacted>",
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace the secrets and identifiers reported by :func:`find` with ``placeholder``.

    Overlapping or adjacent spans are merged into one placeholder, and ``length_col`` is updated to
    the new length. Endpoints, rows without spans (including null texts) and all other columns are
    unchanged. In texts with spans, invalid UTF-8 is replaced with U+FFFD. Runtime is linear in the
    text length, regardless of the number of spans.
    """
    spans_df = find(
        documents, patterns, max_distance, id_col=id_col, text_col=text_col
    ).filter(F.col("role") != ENDPOINT)
    preceding = (
        Window.partitionBy(*_TEXT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = spans_df.select(
        *_TEXT_KEY, "start", "end", F.max("end").over(preceding).alias("covered")
    )
    joined_df, spans = _join_spans(documents, offsets_df, id_col, text_col)
    redacted = F.array_join(
        _split_around_spans(sanitize_text(documents[text_col]), spans), placeholder
    )
    updates = {text_col: redacted, length_col: F.length(redacted)}
    columns = (
        (
            F.when(F.size(spans) > 0, updates[name]).otherwise(column).alias(name)
            if name in updates
            else column
        )
        for name, column in zip(documents.columns, _columns(documents), strict=True)
    )
    return joined_df.select(*columns)


def _columns(documents: DataFrame, without: str | None = None) -> list[Column]:
    return [
        documents[f"`{name.replace('`', '``')}`"]
        for name in documents.columns
        if name != without
    ]


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments outside the sorted ``spans``.

    Each span's ``covered`` field is the maximum end offset of the preceding spans. Spark scans a
    string from the start to locate a character, so the text is encoded as UTF-32 for direct indexing.
    """
    disjoint = F.filter(
        spans, lambda span: span["covered"].isNull() | (span["start"] > span["covered"])
    )

    def slice_before(span: Column, utf32: Column) -> Column:
        start = F.coalesce(span["covered"], F.lit(0))
        segment = F.substring(utf32, 4 * start + 1, 4 * (span["start"] - start))
        # Decoding strips one leading BOM, so prepend one to preserve a BOM in the segment itself.
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

    encoded_once = F.array(F.encode(text, "UTF-32"))
    segments = F.transform(
        encoded_once,
        lambda utf32: F.transform(disjoint, lambda span: slice_before(span, utf32)),
    )[0]
    return F.concat(segments, F.array(F.substr(text, F.array_max(spans["end"]) + 1)))


def _join_spans(
    documents: DataFrame, spans_df: DataFrame, id_col: str, text_col: str
) -> tuple[DataFrame, Column]:
    spans_df = snapshot(spans_df)
    span = F.struct(*spans_df.drop(*_TEXT_KEY).columns)
    grouped_df = spans_df.groupBy(*_TEXT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    if fits_broadcast(spans_df.count()):
        grouped_df = F.broadcast(grouped_df)
    # Hash before the join so Spark can prune the text column if it is unused. The temporary column
    # name is longer than any existing one to avoid collisions.
    hash_col = "_" * max(map(len, documents.columns)) + "hash"
    hashed_df = documents.withColumn(hash_col, F.xxhash64(sanitize_text(text_col)))
    same_text = documents[id_col].eqNullSafe(grouped_df["doc_id"]) & (
        F.col(hash_col) == grouped_df["text_hash"]
    )
    return hashed_df.join(grouped_df, same_text, "left"), F.coalesce(
        grouped_df["spans"], F.array()
    )


def _parts(texts_df: DataFrame, patterns: Sequence[CredentialPattern]) -> DataFrame:
    """Extract all candidate parts with their offsets and scope, without shuffling the text."""
    candidates = F.concat(
        *(_extract_matches(rule, index) for index, rule in enumerate(patterns))
    )
    scope_ends = _extract_matches(_SCOPE_END, len(patterns))

    def append_scope_ends(matches: Column) -> Column:
        return F.when(F.size(matches) > 1, F.concat(matches, scope_ends)).otherwise(
            matches
        )

    # Bind the candidates to a lambda variable so they are evaluated once; most texts need no scopes.
    exploded = F.inline(F.transform(F.array(candidates), append_scope_ends)[0])
    hashed_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
    matches_df = (
        hashed_df.select(*_TEXT_KEY, exploded).repartition(*_TEXT_KEY).distinct()
    )

    def get_rule_field(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in (*patterns, _SCOPE_END)])[
            F.col("precedence")
        ]

    end = (
        F.sum("advance")
        .over(Window.partitionBy(*_TEXT_KEY, "precedence").orderBy("number"))
        .cast("int")
    )
    offsets_df = matches_df.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    is_scope_end = F.col("precedence") == len(patterns)
    scoped_df = offsets_df.withColumn(
        "scope",
        F.count_if(is_scope_end).over(Window.partitionBy(*_TEXT_KEY).orderBy("start")),
    )
    return scoped_df.filter(
        ~is_scope_end & (F.col("length") >= get_rule_field("min_length"))
    ).select(
        *_TEXT_KEY,
        "scope",
        "start",
        "precedence",
        "end",
        get_rule_field("name").alias("kind"),
        get_rule_field("role").alias("role"),
        get_rule_field("weak").alias("weak"),
        (F.col("end") - F.col("match_length")).alias("match_start"),
    )


def _extract_matches(rule: CredentialPattern, precedence: int) -> Column:
    """For each match in ``text``, return its length, part length and end offset from the previous match's end."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("part"),
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: F.struct(
            F.lit(precedence).alias("precedence"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            F.length(segment["part"]).alias("length"),
            F.length(segment["match"]).alias("match_length"),
        ),
    )
    passes_prefilter = reduce(
        lambda acc, hint: acc | text.contains(hint), rule.hints, F.lit(not rule.hints)
    )
    return F.when(passes_prefilter & text.rlike(rule.pattern), matches).otherwise(
        F.array()
    )
