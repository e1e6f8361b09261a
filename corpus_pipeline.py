"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing the labels and the benchmark. Every stage except
the last returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.llm.corpus import Corpus
from tremorwatch.llm.decontamination import (
    find_leaks,
    with_item_lines,
    drop_leaked_documents,
)
from tremorwatch.llm.line_dedup import remove_repeated_lines
from tremorwatch.llm.minhash_dedup import near_duplicate_documents
from tremorwatch.llm.queries import packed_pieces
from tremorwatch.llm.toxicity import fit_toxicity
from tremorwatch.session import prepare_lookup, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model fit on the corpus labels. Keep empty documents."""
    corpus = Corpus(spark, sf_dir)
    model = fit_toxicity(corpus.documents, corpus.labels)
    return docs.filter(model.verdict("text")["predicted"] == 0)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result.

    Documents that were already null or blank are kept. ``n_chars`` is recomputed for changed text.
    """
    metadata = F.struct(*docs.drop("text").columns).alias("others")
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", metadata))
    has_removed_lines = F.size("removed_lines") > 0
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(has_removed_lines, F.length("text")).otherwise(
            F.col("others.n_chars")
        ),
    }
    return deduped_df.filter(~has_removed_lines | F.col("text").rlike(r"\S")).select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster, plus documents with no words or a null ID."""
    clusters_df = near_duplicate_documents(docs, shingle_words=5, threshold=0.8)
    duplicates_df = prepare_lookup(clusters_df.filter("NOT kept").select("doc_id"))
    return docs.join(duplicates_df, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or one of its lines.

    Lines are also matched individually because line deduplication may leave only part of an item.
    """
    benchmark = with_item_lines(Corpus(spark, sf_dir).benchmark)
    return drop_leaked_documents(docs, find_leaks(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token IDs and position.

    An empty document is encoded as a single end-of-text token.
    """
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
