"""Secret scanning with a trigram inverted index.

Each rule's pattern is compiled to a Boolean trigram query. Postings are 64-document bitmaps, so
queries are evaluated with bitwise AND and OR, and a trigram found in every document is spread over
all blocks. The regex runs only on candidate documents, or on every text if it requires no trigrams.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from sendtally.llm.frames import bind, doc_id, text_or_empty
from sendtally.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_of,
)

_SPANS_SCHEMA = "array<struct<start:int,rule:int,end:int,kind:string>>"
_SUM_CHUNK_SIZE = 256


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost non-overlapping matches of ``pattern``.

    The secret is capture group ``group``, which must end where the match ends; put trailing context
    in a lookahead. Matches whose secret is shorter than ``min_length`` are dropped. The pattern
    must not match the empty string. The span covers the secret, or the entire match if
    ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules, followed by well-known credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"(?i)\bbearer ([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{3,128})(?=@)", group=1),
    SecretRule("repository_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of the lower-cased texts: ``trigram``, ``block`` and ``members``.

    A trigram is three UTF-8 bytes. Bit i of ``members`` represents document id 64 * ``block`` + i.
    Store the full index to run new rules later. For a single scan, pass ``trigrams`` to index only
    those that its rules need.
    """
    texts = docs.select(
        _block(), _doc_bitmask(), lower(text_or_empty()).cast("binary").alias("bytes")
    )
    starts = when(length("bytes") >= 3, sequence(lit(1), length("bytes") - 2))
    postings = texts.select("*", explode(starts).alias("at")).select(
        "block", "bit", substring("bytes", col("at"), 3).alias("trigram")
    )
    if trigrams is not None:
        postings = postings.filter(col("trigram").cast("string").isin(sorted(trigrams)))
    return postings.groupBy("trigram", "block").agg(bit_or("bit").alias("members"))


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that contains a candidate, with one bitmap per query in ``candidates``."""
    trigram = col("trigram").cast("string")
    postings = map_from_entries(collect_list(struct(trigram, "members")))

    def evaluate_query(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(col("postings")[query], lit(0))
        bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
        return reduce(
            lambda a, b: getattr(a, bitwise_op)(b), map(evaluate_query, query.parts)
        )

    return (
        index.filter(trigram.isin(sorted(_collect_trigrams(queries))))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", array(*map(evaluate_query, queries)).alias("candidates"))
        .filter(exists("candidates", lambda bitmap: bitmap != 0))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are zero-based code point positions with an exclusive end. Spans are ordered by start,
    then by rule; spans from different rules may overlap. Null or empty text has no spans. Rows with
    a duplicate or null id share a posting bit but are verified separately, so each gets its own
    spans. Other columns are ignored. ``index`` is an optional precomputed ``build_trigram_index``
    result for the same documents.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {
        rule: query for rule, query in queries.items() if query != MATCH_ALL
    }
    texts = docs.select(doc_id(), text_or_empty(), _block(), _doc_bitmask())
    if indexed_queries:
        if index is None:
            index = build_trigram_index(
                docs, _collect_trigrams(indexed_queries.values())
            )
        blocks = find_candidate_blocks(index, list(indexed_queries.values()))
        texts = texts.join(blocks.hint("shuffle_hash"), "block", "left")
    is_candidate = {
        rule: col("candidates")[query_idx].bitwiseAND(col("bit")) != 0
        for query_idx, rule in enumerate(indexed_queries)
    }
    verified_spans = (
        when(
            is_candidate.get(rule, lit(True)), _match_spans(col("text"), rule, rule_idx)
        ).otherwise(array().cast(_SPANS_SCHEMA))
        for rule_idx, rule in enumerate(rules)
    )
    spans = transform(
        sort_array(concat(array().cast(_SPANS_SCHEMA), *verified_spans)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return texts.select("doc_id", spans.alias("spans"))


def _collect_trigrams(queries: Collection[Query]) -> set[str]:
    return set().union(*map(trigrams_of, queries))


def _block() -> Column:
    return shiftright(coalesce(doc_id(), lit(0)), 6).alias("block")


def _doc_bitmask() -> Column:
    position = coalesce(doc_id(), lit(0)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position).alias("bit")


def _match_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the spans in ``text`` that match ``rule``.

    Spark does not report match offsets, so they are computed by summing match and gap lengths.
    """
    pattern = lit(rule.pattern)
    matches, secrets = (
        regexp_extract_all(text, pattern, group) for group in (0, rule.group)
    )
    segment_lengths = zip_with(
        split(text, pattern), matches, lambda gap, match: length(gap) + length(match)
    )
    spans = zip_with(
        bind(segment_lengths, _cumulative_sums),
        matches if rule.whole_match else secrets,
        lambda end, match: struct(
            end - length(match), lit(rule_idx), end, lit(rule.kind)
        ),
    ).cast(_SPANS_SCHEMA)
    valid_spans = array_compact(
        zip_with(
            spans,
            secrets,
            lambda span, secret: when(length(secret) >= rule.min_length, span),
        )
    )
    return when(text.rlike(rule.pattern), valid_spans).otherwise(
        array().cast(_SPANS_SCHEMA)
    )


def _cumulative_sums(values: Column) -> Column:
    """Compute the cumulative sums of an array.

    Appending copies the array, so sums are built in chunks to stay fast on texts with many matches,
    such as key dumps.
    """

    def append_sum(acc: Column, value: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + value)

    def append_chunk(acc: Column, start: Column) -> Column:
        chunk = aggregate(
            F.slice(values, start, _SUM_CHUNK_SIZE), F.slice(acc, -1, 1), append_sum
        )
        return concat(acc, F.slice(chunk, 2, _SUM_CHUNK_SIZE))

    chunk_starts = sequence(lit(1), size(values), lit(_SUM_CHUNK_SIZE))
    initial = array(lit(0)).cast("array<int>")
    return F.slice(aggregate(chunk_starts, initial, append_chunk), 2, size(values))
