import random

import pytest

from martwright.llm.line_dedup import dedup_lines
from martwright.llm.queries import texts_without_repeated_lines
from tests.llm.corpus import make_documents, sample_rows, with_conflicting_columns
from tests.support.compare import sort_rows, rows
from tests.support.settings import LARGE_SCALE, overridden


def is_within_edit_distance(left, right, max_edits):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or not max_edits:
        return max(len(left), len(right)) <= max_edits
    suffix_pairs = (left[1:], right), (left, right[1:]), (left[1:], right[1:])
    return any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)


def brute_force_line_dedup(input_rows, max_edits, min_chars):
    seen = set()
    for doc_id, text in sorted(input_rows):
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            candidates = (
                prev for prev in seen if min(len(prev), len(stripped)) >= min_chars
            )
            if not stripped or not (
                stripped in seen
                or any(
                    is_within_edit_distance(stripped, prev, max_edits)
                    for prev in candidates
                )
            ):
                retained_lines.append(line)
            seen.add(stripped)
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "edits, settings", [(0, {}), (1, {}), (1, LARGE_SCALE), (2, {})]
)
def test_randomly_edited_lines_match_brute_force(spark, edits, settings):
    rng = random.Random(edits)
    originals = [
        "".join(rng.choices("abé🙂 ", k=rng.randint(1, 24))) for _ in range(120)
    ]

    def apply_random_edits(line):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos] + rng.choice(["", "a", "é"]) + line[pos + rng.randrange(2) :]
            )
        return line

    input_rows = [
        (n, "\n".join(map(apply_random_edits, rng.choices(originals, k=6))))
        for n in range(90)
    ]
    with overridden(spark, settings):
        actual = rows(
            dedup_lines(make_documents(spark, input_rows), edits, min_fuzzy_chars=5)
        )
    assert actual == list(brute_force_line_dedup(input_rows, edits, 5))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    line = "a line that is long enough"
    input_rows = [
        (None, f"{line}\nown"),
        (1, None),
        (2, ""),
        (3, f"{line}\n\n\nshort\nshort"),
    ]
    input_rows += [(4, f"  {line}!\r\nshirt")] * 2 + [
        (5, f"{line}!?"),
        (6, "tie\none"),
        (6, "tie\ntwo"),
    ]
    deduped_df = dedup_lines(
        with_conflicting_columns(
            make_documents(spark, input_rows), "doc line lines own n_removed"
        )
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "doc",
        "line",
        "lines",
        "own",
        "n_removed",
        "a.b",
    ]
    actual = rows(deduped_df, "doc_id", "text", "n_removed")
    assert actual[:7] == [
        (None, "own", 1),
        (1, None, 0),
        (2, "", 0),
        (3, f"{line}\n\n\nshort", 1),
        (4, "shirt", 1),
        (4, "shirt", 1),
        (5, "", 1),
    ]
    assert [text for _, text, _ in actual[7:]] in (
        ["one", "tie\ntwo"],
        ["tie\none", "two"],
    )


def test_handles_long_lines_and_large_line_counts(spark):
    line = "".join(random.Random(1).choices("abcdefgé", k=200_000))
    one_edit = line[:150_000] + line[150_001:]
    two_edits = f"{line[:-9]}X{line[-9:]}X"
    input_rows = enumerate([line, one_edit, two_edits, "\n".join(["again"] * 100_000)])
    assert rows(dedup_lines(make_documents(spark, input_rows))) == [
        (0, line, 0),
        (1, "", 1),
        (2, two_edits, 0),
        (3, "again", 99_999),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []


def test_removes_only_previously_seen_lines_from_sample(spark, sample):
    actual = rows(texts_without_repeated_lines(spark, sample))
    seen = {}
    for (_, text), (_, deduped, _) in zip(
        sort_rows(sample_rows(sample)), actual, strict=True
    ):
        deduped = deduped.split("\n")
        for line in text.split("\n"):
            candidates = seen.get(line[:10], set()) | seen.get(line[-9:], set())
            is_duplicate = line in candidates or any(
                is_within_edit_distance(line, prev, len(line) >= 20)
                for prev in candidates
            )
            assert is_duplicate or deduped.pop(0) == line
            for blocking_key in line[:10], line[-9:]:
                seen.setdefault(blocking_key, set()).add(line)
        assert deduped in ([], [""])
