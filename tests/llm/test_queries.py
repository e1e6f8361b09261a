"""Tests for the built-in queries on a sample corpus and for behaviour shared by all annotators."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.comparison import assert_same_table, connect
from tests.helpers import create_df, collect_rows
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS
from tremorwatch.llm import queries
from tremorwatch.llm.corpus import Corpus, tokenizer_file
from tremorwatch.llm.language_id import fit_languages
from tremorwatch.llm.licenses import scan_licenses
from tremorwatch.llm.quality import fit_quality
from tremorwatch.llm.token_counts import TokenCounter, count_tokens
from tremorwatch.llm.toxicity import fit_toxicity


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(captured):
    return read_column_by_id(captured, "documents", "text")


@pytest.mark.parametrize(
    "query", [queries.embedding_near_dedup, queries.minhash_near_dedup]
)
def test_near_duplicate_groups_match_reference_sql(spark, captured, query):
    expected = connect(captured).sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
    assert_same_table(query(spark, captured).toArrow(), expected.to_arrow_table())


def test_language_id_is_accurate_on_held_out_documents(spark, captured):
    labels = read_column_by_id(captured, "documents", "lang")
    rows = collect_rows(
        queries.language_id(spark, captured), "doc_id", "held_out", "lang_pred"
    )
    assert dict(row[:2] for row in rows) == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean([lang == labels[doc_id] for doc_id, held_out, lang in rows if held_out])
        > 0.99
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_scores_are_accurate_and_calibrated(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", label)
    if label == "toxic":
        # Some low-quality texts inherit a toxic label but no longer contain the toxic words.
        is_prose = read_column_by_id(data_dir, "labels", "quality")
        labels = {
            doc_id: toxic
            for doc_id, toxic in labels.items()
            if is_prose[doc_id] or not toxic
        }
    rows = collect_rows(
        query(spark, data_dir).filter("held_out"), "doc_id", "score", "predicted"
    )
    actual, score, predicted = np.array(
        [(labels[n], *rest) for n, *rest in rows if n in labels]
    ).T
    assert (predicted == (score >= 0.5)).all()
    assert predicted[actual == 1].mean() > 0.97 and predicted[actual == 0].mean() < 0.01
    assert np.mean((score - actual) ** 2) < 0.005


def test_token_counts_match_sentencepiece(spark, captured, texts):
    model = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(queries.COUNTING_MODEL)
    )
    counts = dict(
        collect_rows(queries.token_counts(spark, captured), "doc_id", "n_tokens")
    )
    assert counts == {doc_id: len(model.encode(text)) for doc_id, text in texts.items()}


def test_packed_piece_checksums_match_token_ids(spark, captured, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    token_ids = {
        n: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for n, text in texts.items()
    }
    pieces = collect_rows(queries.best_fit_packing(spark, captured))
    for doc_id, _, start, length, checksum, _, _ in pieces:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece[3] for piece in pieces) == total_tokens
    assert len({piece[5] for piece in pieces}) < 1.01 * total_tokens / 1024


def test_license_scan_counts_every_base_phrase(spark, captured, texts):
    labels = dict(zip(queries.BASE_PHRASES, ["cc-by", "gpl", "reserved"]))
    for doc_id, *summary, all_labels, score, _ in collect_rows(
        queries.license_scans(spark, captured)
    ):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", texts[doc_id].encode().lower())
        matches = {
            n: label
            for phrase, label in labels.items()
            for n in range(len(words))
            if words[n : n + phrase.count(" ") + 1] == phrase.encode().split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert summary == [
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted({*matches.values()})),
        ]
        assert {*matches.values()} <= {*all_labels.split(",")} and (score > 0) == bool(
            all_labels
        )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, captured, texts):
    items = [
        item.casefold()
        for item in read_column_by_id(captured, "benchmark", "text").values()
    ]
    flags = collect_rows(
        queries.benchmark_decontamination(spark, captured), "doc_id", "contaminated"
    )
    assert dict(flags) == {
        n: any(i in text.casefold() for i in items) for n, text in texts.items()
    }


def test_line_dedup_removes_duplicates_across_corpus(spark, captured, texts):
    rows = collect_rows(queries.line_dedup(spark, captured), "text")
    lines = [line for (text,) in rows for line in text.split("\n") if line.strip()]
    distinct_input_lines = {
        line for text in texts.values() for line in text.split("\n")
    }
    assert len(rows) == len(texts) and len(lines) == len(set(lines)) > 0.9 * len(
        distinct_input_lines
    )


def counting(_):
    counter = TokenCounter.from_model(tokenizer_file(queries.COUNTING_MODEL))
    return lambda docs: count_tokens(docs, counter)


@pytest.mark.parametrize(
    "prepare",
    [
        lambda corpus: fit_languages(corpus.documents).identify,
        lambda corpus: fit_toxicity(corpus.documents, corpus.labels).score,
        lambda corpus: fit_quality(corpus.documents, corpus.labels).score,
        lambda corpus: scan_licenses,
        counting,
    ],
    ids=["language", "toxicity", "quality", "licences", "tokens"],
)
def test_annotators_handle_edge_cases_column_collisions_and_empty_input(
    spark, data_root, prepare
):
    annotate = prepare(Corpus(spark, str(data_root / "sf0.001")))
    docs = create_df(
        spark,
        [(None, text) for text in [*EDGE_CASE_TEXTS, "long " * 300_000]] * 2,
        DOCS_SCHEMA,
    )
    # Add a synthetic row containing invalid UTF-8.
    docs = docs.union(spark.sql("SELECT 1L, string(X'61FF62')")).coalesce(1)
    baseline_df = annotate(docs)
    rows = collect_rows(baseline_df.drop("text"))
    added_columns = baseline_df.columns[2:]
    rows_per_copy = len(EDGE_CASE_TEXTS) + 1
    assert len(rows) == 2 * rows_per_copy + 1
    for first, second in zip(rows[:rows_per_copy], rows[rows_per_copy:]):
        assert first == second or first == pytest.approx(second)

    colliding_df = docs.selectExpr(
        "*", "'x' AS `odd.name`", *(f"'x' AS {n.upper()}" for n in added_columns)
    )
    assert annotate(colliding_df).columns == [
        "doc_id",
        "text",
        "odd.name",
        *added_columns,
    ]
    assert collect_rows(annotate(colliding_df), "doc_id", *added_columns) == rows
    assert collect_rows(annotate(docs.filter("length(text) < 0"))) == []
