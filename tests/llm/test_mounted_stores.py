"""Tests that Spark tasks can access paths resolved through a Hadoop ViewFS mount table."""

from tests.llm.corpus import documents
from tripstrata.llm.token_records import read_token_records, write_token_records
from tripstrata.llm.tokenizing import Encoder, get_vocabulary_path


def test_token_records_round_trip_through_viewfs_mount(spark, tmp_path, mounted):
    encoder = Encoder(get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    write_token_records(
        documents(spark, [(1, "one two"), (2, None)]), encoder, f"{mounted}/tokens"
    )
    records = read_token_records(spark, f"{mounted}/tokens").collect()
    assert [(record.doc_id, record.start, record.n_tokens) for record in records] == [
        (1, 0, 3),
        (2, 3, 1),
    ]
    assert records == read_token_records(spark, str(tmp_path / "tokens")).collect()
