"""Detect and redact secrets using only DataFrame operations.

A usable credential often has several parts: an identifier, a secret and an endpoint. Strong matches
are reported on their own. Weak matches, such as a username, a short password or a database address,
are reported only if an interval join finds a complementary match nearby in the same scope. A scope
is a paragraph or a ``[section]`` of a config file.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tallymark.functions.columns import column
from tallymark.llm.rows import document_key, pack_row, unpack_rows
from tallymark.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A detection regex and the role of its matches in a credential.

    A match is dropped if capture group ``group`` has fewer than ``shortest`` characters. If set,
    ``cues`` are substrings of which every match contains at least one. They act as a prefilter
    that is much cheaper than the regex.
    """

    name: str
    role: str
    pattern: str
    weak: bool = False
    group: int = 0
    shortest: int = 1
    cues: tuple[str, ...] = ()

    def occurs_in(self, text: Column) -> Column:
        prefilter = (
            reduce(or_, map(text.contains, self.cues)) if self.cues else lit(True)
        )
        return prefilter & text.rlike(self.pattern)


_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_SECRET_CHARACTER = "[A-Za-z0-9+/_.=-]"
_URL_SCHEMES = "postgres|postgresql|mysql|mariadb|sqlserver|mongodb|rediss?|amqps?|s?ftp|ssh|smtp|s3"

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        f"(?i)({_SECRET_NAMES}){_ASSIGNMENT_PATTERN}({_SECRET_CHARACTER}+)",
        group=2,
        shortest=12,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    SecretPattern("access", "identifier", "AKIA[A-Z0-9]{14,}", cues=("AKIA",)),
    SecretPattern("hex", "secret", "[0-9a-f]{16,}"),
    SecretPattern(
        "password",
        "secret",
        rf"(?i)(?:(?:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}(?!{_SECRET_CHARACTER}{{12}})|(?:pwd|passphrase){_ASSIGNMENT_PATTERN})"
        r"""[^\s"',;]{4,}""",
        weak=True,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    SecretPattern(
        "key",
        "secret",
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/]))"
        r"(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z]).{40}",
        weak=True,
    ),
    SecretPattern(
        "url_password", "secret", r"://[^\s:/@]*:[^\s/@]+@", weak=True, cues=("://",)
    ),
    SecretPattern(
        "account",
        "identifier",
        rf"(?i)(?:user(?:_?name|_?id)?|login|account|(?:client|key)_?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
        weak=True,
        cues=_ASSIGNMENT_OPERATORS,
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        rf"(?i)(?<![a-z])(?:(?:{_URL_SCHEMES})://|https?://(?=api\.|[^\s/@]+@|[^\s/]+\.amazonaws\.com)"
        rf"""|(?:host|hostname|endpoint|server|url){_ASSIGNMENT_PATTERN})[^\s"',;<>]{{3,}}""",
        weak=True,
        cues=_ASSIGNMENT_OPERATORS,
    ),
)

_SCOPE_BOUNDARY = SecretPattern(
    "border", "border", r"\n[\x20\t\r]*+(?:\n|\[[\w\x20.-]++\](?=\r?\n))"
)

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def scan_secrets(
    documents: DataFrame,
    max_gap: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    Offsets are zero-based, in code points and end-exclusive. Findings are sorted by start, then by
    :data:`SECRET_PATTERNS` order; findings from different patterns may overlap. Within ``max_gap``
    characters, a weak secret requires an identifier or endpoint, and a weak identifier or endpoint
    requires a secret.

    Null and empty texts have no findings. Each row gets the findings for its own text, even if its
    id is null or duplicated. Other columns are preserved, except an existing ``secrets`` column.
    """
    packed_df = _with_findings(documents, max_gap, id_column, text_column)
    return unpack_rows(
        packed_df, {"secrets": coalesce("secrets", array().cast(_SPANS_TYPE))}
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[REDACTED]",
    max_gap: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Redact the findings of :func:`scan_secrets`; overlapping findings share one placeholder.

    All rows and columns are preserved, and texts without findings, including nulls, are unchanged.
    If given, ``length_column`` is updated to the new character count for each redacted text.
    """
    packed_df = _with_findings(documents, max_gap, id_column, text_column)
    text = col("row")[text_column]
    secrets = col("secrets")
    redacted = when(secrets.isNull(), text).otherwise(
        _redact_spans(text, secrets, placeholder)
    )
    updates = {text_column: col("text")}
    if length_column:
        length = when(secrets.isNull(), col("row")[length_column])
        updates[length_column] = length.otherwise(F.length("text"))
    return unpack_rows(packed_df.withColumn("text", redacted), updates)


def _with_findings(
    documents: DataFrame, max_gap: int, id_column: str, text_column: str
) -> DataFrame:
    """Return packed rows with a ``secrets`` column, which is null if there are no findings."""
    key = document_key(id_column, text_column).alias("key")
    matches_df = materialize(
        _extract_matches(documents.select(key, column(text_column).alias("text")))
    )
    confirmed_df = matches_df.filter(~col("weak")).unionByName(
        _pair_weak_matches(matches_df, max_gap)
    )
    sorted_matches = array_sort(collect_set(struct("start", "order", "kind", "end")))
    spans = transform(
        sorted_matches, lambda match: struct(match.kind, match.start, match.end)
    )
    findings_df = confirmed_df.groupBy("key").agg(
        spans.cast(_SPANS_TYPE).alias("secrets")
    )
    # Materialize the findings so Spark knows their size. If they are small, it can broadcast them
    # and avoid shuffling the texts.
    return documents.select(key, pack_row(documents)).join(
        materialize(findings_df), "key", "left"
    )


def _extract_matches(texts_df: DataFrame) -> DataFrame:
    """Return one row per match, with its ``start`` and ``end`` offsets and ``scope`` index."""
    text = col("text")
    matches_df = (
        texts_df.filter(reduce(or_, (kind.occurs_in(text) for kind in SECRET_PATTERNS)))
        .select(
            "key",
            inline(concat(*map(_match_pattern, (*SECRET_PATTERNS, _SCOPE_BOUNDARY)))),
        )
        .distinct()
        .repartition("key")
    )
    end = F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("number"))
    is_boundary = col("role") == _SCOPE_BOUNDARY.role
    return (
        matches_df.withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .filter("passes")
        .withColumn(
            "scope",
            count_if(is_boundary).over(Window.partitionBy("key").orderBy("start")),
        )
        .filter(~is_boundary)
        .select("key", "scope", "kind", "order", "role", "weak", "start", "end")
    )


def _match_pattern(kind: SecretPattern) -> Column:
    """Return a pattern's matches, each with its end offset relative to the previous match's end.

    Spark doesn't expose match offsets, so they are derived from the gap and match lengths.
    """
    text, pattern = col("text"), lit(kind.pattern)
    raw_matches = arrays_zip(
        split(text, kind.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, kind.group).alias("value"),
    )

    def build_match_struct(entry: Column, index: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"),
            lit((*SECRET_PATTERNS, _SCOPE_BOUNDARY).index(kind)).alias("order"),
            lit(kind.role).alias("role"),
            lit(kind.weak).alias("weak"),
            index.alias("number"),
            F.length(entry.match).alias("length"),
            (F.length(entry.gap) + F.length(entry.match)).alias("advance"),
            (F.length(entry.value) >= kind.shortest).alias("passes"),
        )

    matches = transform(
        F.filter(raw_matches, lambda entry: entry.match.isNotNull()), build_match_struct
    )
    return when(kind.occurs_in(text), matches).otherwise(array())


def _pair_weak_matches(matches_df: DataFrame, max_gap: int) -> DataFrame:
    """Return weak matches near a complementary match, once per offset bin they share.

    Joining on bins of ``max_gap`` characters keeps the cost linear for credential-dense texts.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = floor((col("start") - margin) / max(max_gap, 1))
        last_bin = floor((col("end") + margin) / max(max_gap, 1))
        return df.withColumn("stretch", explode(sequence(first_bin, last_bin)))

    weak_df = explode_bins(matches_df.filter("weak"), max_gap).alias("own")
    candidates_df = explode_bins(matches_df, 0).alias("other")
    join_conditions = [
        *(
            col(f"own.{name}") == col(f"other.{name}")
            for name in ("key", "scope", "stretch")
        ),
        (col("own.role") == "secret") != (col("other.role") == "secret"),
        col("other.start") <= col("own.end") + max_gap,
        col("own.start") <= col("other.end") + max_gap,
    ]
    return weak_df.join(candidates_df, join_conditions, "left_semi").drop("stretch")


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each region of text covered by the spans with a placeholder.

    With starts and ends sorted independently, the text to keep is between an end and the next start.
    """
    segments_struct = struct(
        split(text, "").alias("characters"),
        array_prepend(array_sort(spans.end), lit(0).cast("bigint")).alias("after"),
        array_append(spans.start, F.length(text).cast("bigint")).alias("until"),
    )

    def join_segments(segments: Column) -> Column:
        def extract_segment(start: Column, index: Column) -> Column:
            end = segments.until[index]
            characters = transform(
                sequence(start, end - 1), lambda i: segments.characters[i]
            )
            is_first_or_last = (index == 0) | (index == size(segments.after) - 1)
            return when(start < end, array_join(characters, "")).when(
                is_first_or_last, ""
            )

        return array_join(transform(segments.after, extract_segment), placeholder)

    # Bind the struct to a lambda argument so the text is split once rather than once per segment.
    return transform(array(segments_struct), join_segments)[0]
