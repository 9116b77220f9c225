"""Queries that run each corpus operator on a directory of tables and return one audit row per document or piece.

The directory holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``labels.parquet`` (``doc_id``, ``quality``,
``toxic``) and ``benchmark.parquet`` (``item_id``, ``text``). Large outputs are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size

from tripstrata.llm.decontamination import find_contamination
from tripstrata.llm.jaccard_join import find_similarity_components
from tripstrata.llm.language_id import fit_language_model, identify_languages
from tripstrata.llm.licenses import FAMILY_MENTIONS, scan_licenses
from tripstrata.llm.packing import tokenize_and_split_documents, pack
from tripstrata.llm.quality import fit_quality_model, grade_quality
from tripstrata.llm.suffix_dedup import remove_repeated_substrings
from tripstrata.llm.token_records import read_token_records, write_token_records
from tripstrata.llm.tokenizing import Encoder, get_vocabulary_path
from tripstrata.llm.toxicity import fit_toxicity_model, score_toxicity
from tripstrata.sources import storage
from tripstrata.sources.scratch import ScratchFolder

POOR, OFFENSIVE, GOOD = range(3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{storage.escape_pattern(data_dir)}/{name}.parquet")


def load_packing_encoder() -> Encoder:
    return Encoder(get_vocabulary_path("word_bpe_49k.json"), end_id=2)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Folds are stable as the corpus grows; null ids are in no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return the placement of each piece."""
    pieces = tokenize_and_split_documents(
        read_corpus_table(spark, data_dir), load_packing_encoder()
    )
    return pack(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return find_similarity_components(
        read_corpus_table(spark, data_dir), width=3, percent=90
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more and report removal statistics per document."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir), window=200
    ).selectExpr(
        "doc_id",
        "n_removed + length(kept) AS n_bytes",
        "n_removed",
        "CAST(size(removed_spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", size("lang_spans").alias("n_spans")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score all documents."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram and flag documents with at least 5% overlap."""
    annotated = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return annotated.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents as poor (0), well written but toxic (1) or good (2), and flag those likely to be good."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    grade = f"CASE quality WHEN 0 THEN {POOR} WHEN 1 THEN CASE toxic WHEN 1 THEN {OFFENSIVE} WHEN 0 THEN {GOOD} END END"
    ratings = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", f"{grade} AS label")
    )
    graded = grade_quality(docs, fit_quality_model(docs, ratings), min_grade=GOOD)
    is_selected = (col("tail_probability") >= 0.5).alias("selected")
    return graded.select(
        "doc_id", held_out, "expected_grade", "tail_probability", is_selected
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license families that each document mentions and the licenses whose text it contains."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir))
    mentions = F.filter(
        "license_matches", lambda match: match["label"].isin(*FAMILY_MENTIONS)
    )
    return scanned.withColumn("mentions", mentions).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS bigint) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(license_matches.label)), ',') AS labels",
        "coverage AS score",
    )


def stored_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, read them back, and return each record's offset and checksum."""
    output_dir = ScratchFolder(spark, "tokens").path
    encoder = Encoder(get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    write_token_records(read_corpus_table(spark, data_dir), encoder, output_dir)
    return read_token_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
