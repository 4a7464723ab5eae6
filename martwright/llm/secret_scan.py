"""Detect and mask credentials with a trigram index, using only built-in Spark functions.

Each rule's pattern is compiled into a Boolean trigram query. The index returns the candidate
documents that satisfy the query, and the regex is evaluated only on those. A rule with no required
trigrams falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    concat,
    decode,
    encode,
    flatten,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from martwright.llm.documents import text_or_empty, join_results
from martwright.llm.expressions import let, prefix_sums
from martwright.llm.trigram_index import (
    posting_block,
    build_index,
    is_in_bitmap,
    search_index,
)
from martwright.llm.trigram_query import MATCH_ALL, trigram_query
from martwright.storage.workspace import materialize

# Number of trigrams indexed per required word when building an index for a single scan. The more
# frequent trigrams would dominate indexing time while pruning very few additional documents.
_TRIGRAMS_PER_WORD = 3


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. `pattern` is matched left to right without overlap.

    The pattern must not match the empty string. `group` is the capture group containing the secret
    and must end where the match ends. Secrets shorter than `min_chars` are skipped. With
    `whole_match`, the span covers the full match, including any key name before the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False


# Password and token assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of other common credentials.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)authorization: bearer ([A-Za-z0-9._~+/=-]{16,})", group=1
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@<>]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add an `output` column with the `kind`, `start` and `end` of each secret in the full `text`.

    Offsets are zero-based code point positions, and `end` is exclusive. Secrets are sorted by
    start, then by rule; spans from different rules may overlap. `index` may be a persisted full
    index of these documents. If omitted, one is built from the rarer trigrams the rules query.

    All input rows and columns are preserved, including rows with duplicate or null IDs. An existing
    `output` column is overwritten. Null or empty text yields no secrets.
    """
    if not rules:
        raise ValueError("give at least one rule")
    rules_by_name = {f"rule_{rule_id}": rule for rule_id, rule in enumerate(rules)}
    queries = {
        name: trigram_query(rule.pattern) for name, rule in rules_by_name.items()
    }
    queries = {name: query for name, query in queries.items() if query != MATCH_ALL}

    def verify_candidates(candidates: Column | None) -> dict[str, Column]:
        rule_matches = []
        for rule_id, (name, rule) in enumerate(rules_by_name.items()):
            is_candidate = (
                is_in_bitmap(candidates[name]) if name in queries else lit(True)
            )
            has_match = is_candidate & text_or_empty().rlike(rule.pattern)
            rule_matches.append(when(has_match, _match_rule(rule, rule_id)))
        spans = flatten(transform(array_compact(array(*rule_matches)), _compute_spans))
        return {output: transform(sort_array(spans), label_span)}

    def label_span(span: Column) -> Column:
        kind = lit([rule.kind for rule in rules])[span["rule"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    if not queries:
        return docs.withColumns(verify_candidates(None))
    if index is None:
        queries = {
            name: query.relaxed(_TRIGRAMS_PER_WORD) for name, query in queries.items()
        }
        index = build_index(
            docs, set().union(*(query.trigrams() for query in queries.values()))
        )
    return join_results(
        docs,
        posting_block(),
        materialize(search_index(index, queries)),
        verify_candidates,
    )


def masked(text: Column, secrets: Column, mask: str = "<SECRET>") -> Column:
    """Return `text` with each run of overlapping or adjacent secrets replaced by one `mask`."""
    # With starts and ends sorted independently, a gap exists exactly where end[n] < start[n + 1].
    gaps = arrays_zip(
        array_prepend(sort_array(secrets["end"]), 0).alias("from"),
        array_append(sort_array(secrets["start"]), F.length(text) + 1).alias("to"),
    )
    gaps = F.filter(gaps, lambda gap, i: (i == 0) | (gap["from"] < gap["to"]))

    def apply_masks(utf32_text: Column) -> Column:
        def prepend_mask(gap: Column) -> Column:
            gap_bytes = substring(
                utf32_text, 4 * gap["from"] + 1, 4 * (gap["to"] - gap["from"])
            )
            return decode(concat(lit(mask.encode("utf-32-be")), gap_bytes), "UTF-32")

        return substr(array_join(transform(gaps, prepend_mask), ""), lit(len(mask) + 1))

    # UTF-32 uses a fixed four bytes per character, so slicing avoids a scan from the start.
    return when(size(secrets) > 0, let(encode(text, "UTF-32"), apply_masks)).otherwise(
        text
    )


def _match_rule(rule: SecretRule, rule_id: int) -> Column:
    text = text_or_empty()
    pattern = lit(rule.pattern)
    return struct(
        lit(rule_id).alias("rule"),
        lit(rule.min_chars).alias("min_chars"),
        lit(rule.whole_match).alias("whole_match"),
        split(text, pattern).alias("between"),
        regexp_extract_all(text, pattern, 0).alias("matches"),
        regexp_extract_all(text, pattern, rule.group).alias("secrets"),
    )


def _compute_spans(found: Column) -> Column:
    """Compute spans from cumulative gap and match lengths, as Spark reports no match offsets."""

    def get_segment_length(preceding_text: Column, match: Column) -> Column:
        return F.length(preceding_text) + coalesce(F.length(match), lit(0))

    def get_span_length(match: Column, secret: Column) -> Column:
        span_text = when(found["whole_match"], match).otherwise(secret)
        return when(F.length(secret) >= found["min_chars"], F.length(span_text))

    def build_span(length: Column, end: Column) -> Column:
        return struct(
            (end - length).alias("start"), found["rule"].alias("rule"), end.alias("end")
        )

    ends = prefix_sums(zip_with(found["between"], found["matches"], get_segment_length))
    spans = zip_with(
        zip_with(found["matches"], found["secrets"], get_span_length), ends, build_span
    )
    return F.filter(spans, lambda span: span["start"].isNotNull())
