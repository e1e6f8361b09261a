import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import create_df, collect_rows
from tests.llm.samples import sample_words, vocabulary
from tremorwatch.llm.corpus import Corpus
from tremorwatch.session import stored

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
        yield docs


def test_each_stage_removes_only_expected_documents(spark, captured):
    rng, words = random.Random(13), vocabulary(3000)
    first, second, third, fourth = (sample_words(rng, words, 120) for _ in range(4))
    benchmark_text = pq.read_table(f"{captured}/benchmark.parquet")["text"][0].as_py()
    # All documents, including the insults, are synthetic test data.
    texts = {
        1: " ".join(first),
        2: " ".join(second) + " stupid worthless idiot",
        3: " ".join(first),
        4: " ".join(first[1:]) + "\n" + " ".join(third),
        5: " ".join(first[:60]) + "\n" + " ".join(first[60:]),
        6: " ".join(fourth) + " " + benchmark_text,
        7: None,
        8: "",
        None: "no id",
    }
    rows = [
        (n, text, None, None, text and len(text) or None) for n, text in texts.items()
    ]
    extra_columns = [
        f"0 AS {name}" for name in ("score", "predicted", "kept", "n_lines", "others")
    ]
    docs = create_df(spark, [*rows, rows[0]], DOCS_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    *filtered, packed = run_stages(spark, docs, captured)

    remaining_ids = [*texts, 1]
    for result, removed_id in zip(filtered, (2, 3, 5, 6), strict=True):
        remaining_ids.remove(removed_id)
        assert result.dtypes == docs.dtypes
        assert sorted(
            (n for (n,) in collect_rows(result, "doc_id")), key=str
        ) == sorted(remaining_ids, key=str)
    assert collect_rows(filtered[-1].where("doc_id = 4"), "text", "n_chars") == [
        (" ".join(third), len(" ".join(third)))
    ]
    assert {n for (n,) in collect_rows(packed, "doc_id")} == set(remaining_ids)


def test_all_stages_handle_empty_corpus(spark, captured):
    assert all(
        df.isEmpty()
        for df in run_stages(spark, create_df(spark, [], DOCS_SCHEMA), captured)
    )


def test_pipeline_retains_most_documents_and_packs_efficiently(spark, captured):
    pieces = corpus_pipeline.run(spark, captured).toArrow().to_pandas()
    assert (
        0.7 < pieces.doc_id.nunique() / Corpus(spark, captured).documents.count() < 0.85
    )
    assert pieces.groupby("sequence_id").length.sum().mean() == pytest.approx(
        1024, rel=0.01
    )
