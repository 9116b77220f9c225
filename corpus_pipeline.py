"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. The first four preserve the input schema. The last returns
tokenized chunks, which ``tripstrata.llm.packing.assemble_sequences`` concatenates into padded sequences.
Null IDs and extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from tripstrata.llm.decontamination import find_contamination
from tripstrata.llm.jaccard_join import drop_near_duplicates
from tripstrata.llm.language_id import fit_language_model, identify_languages
from tripstrata.llm.packing import tokenize_and_split_documents, pack
from tripstrata.llm.queries import load_packing_encoder, read_corpus_table
from tripstrata.llm.suffix_dedup import remove_repeated_substrings
from tripstrata.llm.workspace import Workspace

MIN_LANGUAGE_SCORE = 0.3


def _pack_non_text_columns(docs: DataFrame) -> DataFrame:
    """Nest all non-text columns in a struct so that operator output columns cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_non_text_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(
        [
            col("text") if name == "text" else df["others"][name].alias(name)
            for name in docs.columns
        ]
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the ``lang`` labels and drop documents scoring below ``MIN_LANGUAGE_SCORE``.

    Documents whose text is null or has no letters are always dropped. If there are no labels, all others are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return _unpack_non_text_columns(
        identify_languages(_pack_non_text_columns(docs), model).filter(
            col("score") >= MIN_LANGUAGE_SCORE
        ),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per connected component.

    Two documents are connected if the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of repeated substrings of 200 bytes or more, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts. Documents without such substrings, including those with null or
    empty text, are returned unchanged.
    """
    deduped_df = remove_repeated_substrings(
        _pack_non_text_columns(docs), window=200, whole_characters=True
    )
    is_modified = col("n_removed") > 0
    deduped_text = col("kept").cast("string")
    updates = {"text": when(is_modified, deduped_text).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length(deduped_text)).otherwise(
            col("others.n_chars")
        )
        updates["others"] = col("others").withField("n_chars", n_chars)
    return _unpack_non_text_columns(
        deduped_df.filter(~is_modified | deduped_text.rlike(r"\S")).withColumns(
            updates
        ),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with null or empty text are kept."""
    flagged_df = find_contamination(
        _pack_non_text_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_non_text_columns(flagged_df.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into 4,096-token sequences. Null text is treated as empty."""
    return pack(
        tokenize_and_split_documents(docs, load_packing_encoder()).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized, then deleted once the next stage's output has been written.
    """
    workspace = Workspace("corpus")
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(previous_df)
    return docs
