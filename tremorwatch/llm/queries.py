"""Queries that run each operator with its standard parameters, given ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.llm.corpus import Corpus, in_fold, tokenizer_file
from tremorwatch.llm.decontamination import find_leaks, mark_leaks
from tremorwatch.llm.embedding_dedup import near_duplicate_vectors
from tremorwatch.llm.language_id import fit_languages
from tremorwatch.llm.licenses import scan_licenses
from tremorwatch.llm.line_dedup import remove_repeated_lines
from tremorwatch.llm.minhash_dedup import near_duplicate_documents
from tremorwatch.llm.packing import pack_documents
from tremorwatch.llm.quality import fit_quality
from tremorwatch.llm.token_counts import TokenCounter, count_tokens
from tremorwatch.llm.toxicity import fit_toxicity

COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 2
# Notice phrases whose exact matches are counted in the licence report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine >= 0.95, component and ``kept`` flag."""
    return near_duplicate_vectors(Corpus(spark, folder).embeddings, threshold=0.95)


EMBEDDING_NEAR_DEDUP_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95
), reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reach r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reach r GROUP BY vec_id
"""


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = Corpus(spark, folder).documents.withColumn("held_out", in_fold(2, 4))
    model = fit_languages(docs.filter("NOT held_out"))
    return model.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with evidence. A fifth of the labels are held out."""
    corpus = Corpus(spark, folder)
    held_out = in_fold(0, 5)
    model = fit_toxicity(corpus.documents, corpus.labels.filter(~held_out))
    docs = corpus.documents.select("doc_id", held_out.alias("held_out"), "text")
    return model.score(docs).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being good prose. A third of the labels are held out."""
    corpus = Corpus(spark, folder)
    held_out = in_fold(1, 3)
    model = fit_quality(corpus.documents, corpus.labels.filter(~held_out))
    docs = corpus.documents.select("doc_id", held_out.alias("held_out"), "text")
    return model.score(docs).drop("text")


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those over the context limit."""
    counter = TokenCounter.from_model(tokenizer_file(COUNTING_MODEL, tokenizers))
    docs = Corpus(spark, folder).documents.select("doc_id", "text")
    return count_tokens(docs, counter, CONTEXT_LIMIT).drop("text")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, and report the removed lines."""
    cleaned = remove_repeated_lines(
        Corpus(spark, folder).documents.select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by two-word shingles, and flag the one kept per cluster."""
    return near_duplicate_documents(
        Corpus(spark, folder).documents, shingle_words=2, threshold=0.8
    )


_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

MINHASH_NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT doc_id, unnest(w[:-2]) || ' ' || unnest(w[2:]) AS shingle FROM worded WHERE len(w) > 1
    UNION SELECT doc_id, w[1] FROM worded WHERE len(w) = 1
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT p.doc_id, p.other
    FROM (SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) p
    JOIN sizes x ON x.doc_id = p.doc_id JOIN sizes y ON y.doc_id = p.other
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def packed_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``docs`` into standard training sequences, with a checksum of each piece's token ids."""
    path = tokenizer_file(PACKING_TOKENIZER, tokenizers)
    pieces = pack_documents(docs, path, SEQUENCE_LENGTH, END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    span_columns = ("piece", "start", "length")
    slot_columns = ("sequence_id", "offset")
    return pieces.select("doc_id", *span_columns, checksum, *slot_columns, "ids")


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in sequences of at most 1,024 tokens."""
    return packed_pieces(Corpus(spark, folder).documents, tokenizers).drop("ids")


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence notices, with a summary of exact ``BASE_PHRASES`` matches."""

    def concat_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    notices = F.col("notices")
    base_matches = F.filter(
        notices, lambda n: (n["edits"] == 0) & n["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(
        Corpus(spark, folder).documents.select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        concat_labels(base_matches).alias("base_labels"),
        concat_labels(notices).alias("labels"),
        F.coalesce(F.array_max(notices["score"]), F.lit(0.0)).alias("score"),
        "notices",
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark items, with each leak's item, position and edit count."""
    corpus = Corpus(spark, folder)
    leaks = find_leaks(corpus.documents, corpus.benchmark)
    flagged = mark_leaks(corpus.documents.select("doc_id"), leaks)
    return flagged.select(
        "doc_id", "contaminated", F.size("leaks").alias("n_leaks"), "leaks"
    )
