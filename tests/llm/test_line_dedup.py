import random
import re
from collections import Counter

import pytest

from tests.helpers import row_multiset, create_df
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sample_words,
    vocabulary,
)
from tremorwatch.llm import line_dedup
from tremorwatch.llm.line_dedup import remove_repeated_lines
from tremorwatch.session import materialize, stored


def reference_line_dedup(texts, threshold_pct):
    seen_word_sets = []
    for doc_id, text in enumerate(texts):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            words = set(re.findall("[^ \t\r]+", line.lower()))
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if words and any(
                100 * shared >= threshold_pct * (total - shared)
                for shared, total in overlaps
            ):
                removed.append(line_no)
            seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, text and deduped_text, len(lines), removed


def make_near_duplicate_texts():
    """Build texts with varied line lengths, borderline pairs and a large near-duplicate cluster."""
    rng, words, lines = random.Random(4), vocabulary(400), []
    for length in [*range(1, 30), 60, 200]:
        original = sample_words(rng, words, length)
        lines += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 5), words)
            for _ in range(12)
        ]
    cluster_base = sample_words(rng, words, 25)
    long_line = vocabulary(20_000, "klmnopq")
    lines += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 4), words)
        for _ in range(200)
    ]
    lines += [sample_words(rng, words[:12], rng.randint(0, 9)) for _ in range(200)]
    lines += [long_line, long_line[:15_999], long_line[4000:]]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[n : n + 7])) for n in range(0, len(lines), 7)
    ]
    return texts + EDGE_CASE_TEXTS * 2 + ["Z y\tx\r\nx  y z z\n\nw"]


@pytest.mark.parametrize(
    ("session", "percent", "block"), [("spark", 80, 4096), ("strained", 60, 40)]
)
def test_removed_lines_match_brute_force(request, session, percent, block):
    texts = make_near_duplicate_texts()
    docs = documents(request.getfixturevalue(session), texts)
    result = remove_repeated_lines(docs, percent / 100, block_lines=block)
    assert sorted(map(tuple, result.collect())) == list(
        reference_line_dedup(texts, percent)
    )


def test_handles_edge_case_ids_short_lines_and_column_name_collisions(spark):
    rows = [(1, "a b\nc"), (1, "a b\nc"), (None, "a b"), (2, "b a\nc"), (2, "b a\nc")]
    docs = create_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "7 AS doc", "8 AS removed", "9 AS n_lines"
    )
    result = remove_repeated_lines(docs, min_words=2)
    assert result.columns == [
        "doc_id",
        "text",
        "doc",
        "removed",
        "n_lines",
        "removed_lines",
    ]
    assert row_multiset(result.drop("removed_lines")) == Counter(
        [(1, "a b\nc", 7, 8, 2), (2, "c", 7, 8, 2)] * 2 + [(None, "a b", 7, 8, 1)]
    )


def test_removes_duplicates_within_and_across_documents_ignoring_case_and_spacing(
    spark,
):
    texts = ["\n".join(["a b c"] * 300), "A  b C\nd", "a b c"]
    result = remove_repeated_lines(documents(spark, texts), block_lines=64)
    assert sorted(map(tuple, result.collect())) == [
        (0, "a b c", 300, list(range(1, 300))),
        (1, "d", 2, [0]),
        (2, "", 1, [0]),
    ]


def test_prefix_join_reuses_shuffle_exchange(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        result = materialize(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    remove_repeated_lines(documents(spark, ["a b c d e", "a b c d"]))
    assert any(
        re.search(r"ReusedExchange .*hashpartitioning\(key#", plan) for plan in plans
    )
    assert not any(re.search("Python|Pandas", plan) for plan in plans)


def test_prefix_join_runs_once_without_shuffling_candidate_pairs(spark, monkeypatch):
    plans = []

    def capture_plans(func):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return func(df, *args)

        return wrapper

    monkeypatch.setattr(line_dedup, "materialize", capture_plans(materialize))
    monkeypatch.setattr(line_dedup, "stored", capture_plans(stored))
    texts = ["a b c d e\nv w x y", "a b c d\nv w x y z"]
    result = remove_repeated_lines(documents(spark, texts))
    assert sorted(map(tuple, result.collect())) == [
        (0, texts[0], 2, []),
        (1, "", 2, [0, 1]),
    ]
    join_plans = [plan for plan in plans if "Join [key#" in plan]
    assert len(join_plans) == 1
    assert "Exchange" not in join_plans[0].partition("Join [key#")[0]


def test_near_duplicate_cluster_is_not_expanded_into_all_pairs(spark, monkeypatch):
    row_counts = []

    def capture_row_counts(func):
        def wrapper(pairs_df, *args):
            row_counts.append(pairs_df.count())
            return func(pairs_df, *args)

        return wrapper

    for name in ("_paired_entries", "_verified"):
        monkeypatch.setattr(
            line_dedup, name, capture_row_counts(getattr(line_dedup, name))
        )
    # Each shared word first appears in a line outside the near-duplicate cluster.
    texts = [*"abcdefgh", *(f"a b c d e f g h {number}" for number in range(1500))]
    result = remove_repeated_lines(documents(spark, texts)).where("text != ''")
    assert sorted(row.text for row in result.collect()) == sorted(texts[:9])
    assert sum(row_counts) < 10 * len(texts)


def test_finds_matches_among_near_threshold_candidates_with_string_ids(spark):
    # Every pair is near the similarity threshold, and the lines are too long for bitmap pruning.
    rng, words = random.Random(7), vocabulary(1200)
    texts = [" ".join(rng.sample(words, 1060)) for _ in range(30)]
    expected = [
        (f"{doc_id:02}", *rest) for doc_id, *rest in reference_line_dedup(texts, 80)
    ]
    assert 5 < sum(bool(removed) for *_, removed in expected) < 25
    rows = [(f"{doc_id:02}", text) for doc_id, text in enumerate(texts)]
    result = remove_repeated_lines(create_df(spark, rows, "doc_id string, text string"))
    assert sorted(map(tuple, result.collect())) == expected


def test_rarity_table_is_not_inlined_in_query_plan(spark, monkeypatch):
    plan_sizes = {}

    def stored_spy(df, label):
        plan_sizes[label] = len(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    original_settings = spark.conf.getAll
    remove_repeated_lines(documents(spark, ["a b c d e", "a b c d"]))
    assert plan_sizes["line-summaries"] < 50_000
    assert spark.conf.getAll == original_settings


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
