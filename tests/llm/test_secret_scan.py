"""All credentials in these tests are fake."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from martwright.llm.queries import document_secrets
from martwright.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
    masked,
)
from martwright.llm.trigram_index import build_index, search_index
from martwright.llm.trigram_query import MATCH_ALL, trigram_query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, rows

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PLAIN_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force_secret_scan(text, whole_match=False):
    matches = (
        (match.start(0 if whole_match else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(PLAIN_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def satisfies(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(part, text) for part in query.parts
    )


PATTERNS = st.recursive(
    st.sampled_from(["a", "Ab", "abc", "cab", "[ab]", "[^a]", ".", r"\d", "[a-c]"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    query = trigram_query(pattern)
    text = data.draw(st.from_regex(pattern, fullmatch=True))
    assert satisfies(query, text) and satisfies(query.relaxed(1), text)


def test_trigram_query_requires_trigrams_or_falls_back_to_match_all():
    query = trigram_query("(?i)(Foo|bar)+.*ba[zq]")
    assert [
        text for text in ("baq foo", "foo bar", "baz") if satisfies(query, text)
    ] == ["baq foo"]
    for pattern in (
        "[0-9a-f]{24,}",
        "ab",
        "abc|d",
        r"\p{L}abc",
        "[a[bc]]def",
        "(abc)?",
    ):
        assert trigram_query(pattern) == MATCH_ALL
    rules = BASE_RULES + FORMAT_RULES
    assert [
        rule.kind for rule in rules if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_relaxed_query_keeps_rarest_trigrams_of_each_alternative():
    relaxed = trigram_query("authorization|token|abc").relaxed(2)
    assert relaxed.trigrams() == {"riz", "iza", "ken", "tok", "abc"}


def test_partial_index_matches_filtered_full_index(spark):
    rng, alphabet = random.Random(2), "ekz-]^&\\ "
    texts = ["".join(rng.choices(alphabet + "EKZ🙂é\n", k=n % 40)) for n in range(600)]
    docs = make_documents(spark, enumerate(texts + EDGE_CASE_TEXTS))
    trigrams = {"".join(rng.choices(alphabet, k=3)) for _ in range(300)}
    all_rows = rows(build_index(docs))
    assert (
        rows(build_index(docs, trigrams))
        == [row for row in all_rows if row[0] in trigrams]
        != []
    )
    assert build_index(docs, []).collect() == []


def test_full_index_matches_custom_pattern_across_window_boundaries(spark):
    texts = ["xABCDx", "abc bcd", "abc", None, "-" * (256 * 1024 - 2) + "abcd"]
    docs = make_documents(spark, [*enumerate(texts), (-1, "abcd")])
    index = build_index(docs)
    assert rows(search_index(index, {"found": trigram_query("abcd")})) == [
        (-1, -(2**63)),
        (0, 19),
    ]
    result_df = find_secrets(docs, [SecretRule("own", "abcd")], index).where(
        size("secrets") > 0
    )
    assert rows(result_df, "doc_id") == [(-1,), (4,)]


def test_scan_matches_brute_force_on_random_edge_case_and_long_texts(spark, any_scale):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "🙂",
        "\n",
        "x",
    ]
    parts += ["0123456789ab", "ABCDEFGH"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(parts, k=40)) for _ in range(1_500)]
    texts += ["token=token:abcdefg", "é token=abcdef " * 20_000]
    records = [
        *enumerate(texts),
        (9, texts[9]),
        (0, "secret: 'abcdef'"),
        (None, "passwd=123456"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, records), "secrets block bit window rule_0 docs"
    )
    actual = rows(find_secrets(docs, BASE_RULES), "doc_id", "secrets")
    assert actual == sort_rows(
        (doc_id, brute_force_secret_scan(text)) for doc_id, text in records
    )


def test_detects_known_formats_and_masks_overlapping_secrets_once(spark):
    cases = {
        "ghp_" + "x" * 36: "<SECRET>",
        "\ufeff🙂 token="
        + "ab" * 20
        + "\ufeff end": "\ufeff🙂 token=<SECRET>\ufeff end",
        "see ftp://kim:pa55@host and xoxb-"
        + "x" * 10: "see ftp://kim:<SECRET>@host and <SECRET>",
        "a" * 24 + "AKIA" + "X" * 16 + ".": "<SECRET>.",
        "-----BEGIN PRIVATE KEY-----\nxxxx\n-----END PRIVATE KEY-----\n": "<SECRET>\n",
        "nothing here": "nothing here",
        None: None,
    }
    result_df = find_secrets(make_documents(spark, enumerate(cases)))
    assert (
        dict(result_df.select("text", masked(col("text"), col("secrets"))).collect())
        == cases
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_assignment_span_starts_at_keyword_and_requires_min_value_length(
    spark, tmp_path
):
    texts = ['🙂 Token = "' + "ab" * 12 + '"', "password = short", "AKIA" + "X" * 16]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_spans = ["assign:2:35,hex:11:35", "", "access:0:20"]
    assert rows(
        document_secrets(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected_spans)
    ]


def test_sample_scan_matches_brute_force_without_python_udfs(spark, sample, capsys):
    def build_expected_row(doc_id, text):
        spans = brute_force_secret_scan(text, whole_match=True)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = ([span[0] for span in spans].count(kind) for kind, *_ in PLAIN_RULES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    result_df = document_secrets(spark, sample)
    assert rows(result_df) == sort_rows(
        build_expected_row(*row) for row in sample_rows(sample)
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
