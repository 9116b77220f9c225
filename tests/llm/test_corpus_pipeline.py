from collections import Counter

import corpus_pipeline
from tests.llm.corpus import PASSAGE, ROWS_WITH_DUPLICATE_IDS, documents
from tripstrata.llm.queries import read_corpus_table


def test_each_stage_processes_previous_stage_output(spark, unruly_corpus, tmp_path):
    docs = read_corpus_table(spark, unruly_corpus)
    schema, results = docs.schema, [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        stage(spark, docs, unruly_corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    id_counts = [Counter(row.doc_id for row in rows) for rows in results]

    assert id_counts[0] - id_counts[1] == Counter([-5, 0, 1, 2])
    assert id_counts[1] - id_counts[2] == Counter([4, 5, 6, 9, 20, None])
    assert id_counts[2] - id_counts[3] == Counter([15, 16, 21])
    assert id_counts[3] - id_counts[4] == Counter([13])
    cleaned, chunks = results[4], results[5]
    assert all(
        PASSAGE not in row.text
        and row.n_chars == len(row.text)
        and row.score == "extra"
        for row in cleaned
    )
    assert {
        row.doc_id
        for row in cleaned
        if (row.doc_id, row.text) not in ROWS_WITH_DUPLICATE_IDS
    } == {10, 11, 12}
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == id_counts[4]
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in chunks)


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "123"), (3, None)]).selectExpr(
        "*", "CAST(NULL AS string) AS lang"
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]


def test_preserves_columns_with_special_characters_in_names(spark, odd_corpus):
    docs = documents(spark, [(1, "clean words")]).selectExpr(
        "*", "1 AS `a.b`", "2 AS `c``d`", "3 AS `e f`"
    )
    result_df = corpus_pipeline.drop_contaminated(spark, docs, odd_corpus)
    assert result_df.columns == docs.columns and result_df.collect() == docs.collect()


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    chunks_df = corpus_pipeline.run(spark, empty_corpus)
    assert chunks_df.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        chunks_df.columns
    )
