"""Tests for tokenization, binary token records and sequence packing."""

import json
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_stored_rows
from tripstrata.errors import LayoutConflictError, MissingInput
from tripstrata.llm import queries
from tripstrata.llm.cutting_stock import (
    plan_patterns,
    price_patterns,
    choose_size_classes,
    solve_relaxation,
)
from tripstrata.llm.framing import CorruptRecord, crc32c, frame_records, unframe_records
from tripstrata.llm.packing import (
    assemble_sequences,
    tokenize_and_split_documents,
    pack,
)
from tripstrata.llm.token_records import read_token_records, write_token_records
from tripstrata.llm.tokenizing import Encoder, get_vocabulary_path

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZ7.,!<|> \n\t\r\x00éΣ̸́  \x85語🙂",
    "'s",
    "'LL",
    "  ",
    "the",
    "<|endoftext|>",
]


def reference_ids(name, rows, eos_id):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for doc_id, text in rows
    ]


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder(get_vocabulary_path(name), 7)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_matches_reference()
    latin_text = "".join(
        f" {chr(codepoint)}a{chr(codepoint)}" for codepoint in range(0x250)
    )
    assert encode_to_lists(encoder, [latin_text]) == [
        [*tokenizer.encode(latin_text, add_special_tokens=False).ids, 7]
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_vocabulary_path(BYTE_LEVEL)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixing.json").write_text(json.dumps(config))
    expected = (
        Tokenizer.from_file(str(path))
        .encode("one, two.\nthree", add_special_tokens=False)
        .ids
    )
    assert encode_to_lists(Encoder(str(path), 0), ["one, two.\nthree"]) == [
        [*expected, 0]
    ]


def test_crc32c_matches_bitwise_reference():
    def bitwise_crc32c(message):
        crc = 0xFFFFFFFF
        for byte in message:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
        return crc ^ 0xFFFFFFFF

    messages = [
        np.random.default_rng(size).bytes(size) for size in (0, 1, 127, 128, 129, 5000)
    ]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    assert crc32c(messages).tolist() == [
        bitwise_crc32c(message) for message in messages
    ]


def test_unframing_detects_truncation_and_bit_flips():
    records = frame_records([b"", b"payload"])
    assert unframe_records(records) == [b"", b"payload"]
    # Simulate corruption by truncating the record or flipping a bit at each byte offset.
    for offset, byte in enumerate(records[1]):
        for corrupted in (
            records[1][:offset],
            records[1][:offset] + bytes([byte ^ 1]) + records[1][offset + 1 :],
        ):
            with pytest.raises(CorruptRecord):
                unframe_records([corrupted])


def test_token_records_round_trip_in_doc_id_order(spark, any_corpus):
    expected = reference_ids(BYTE_LEVEL, read_stored_rows(any_corpus), 0)
    rows = sorted(
        queries.stored_token_records(spark, any_corpus).collect(),
        key=lambda row: row.start,
    )
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter(
        (doc_id, len(ids), zlib.crc32(ids_to_bytes(ids))) for doc_id, ids in expected
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    assert rows == sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )


def test_reader_shuffles_records_ignores_orphan_files_and_detects_corruption(
    spark, tmp_path
):
    target = tmp_path / "a folder"
    encoder = Encoder(get_vocabulary_path(BYTE_LEVEL), 70_000)
    with pytest.raises(MissingInput):
        read_token_records(spark, str(target))
    write_token_records(
        documents(spark, EDGE_CASE_ROWS), encoder, str(target), file_bytes=1
    )
    with pytest.raises(LayoutConflictError):
        write_token_records(documents(spark, []), encoder, str(target))
    record_files = sorted((target / "records").glob("*.records"))
    (target / "records" / "00000000-000000-lost.records").write_bytes(
        b"made up: left by a lost executor"
    )

    shuffled = [
        (row.doc_id, row.ids)
        for row in read_token_records(spark, str(target), shuffle_seed=1).collect()
    ]
    expected = [
        (doc_id, ids_to_bytes(ids))
        for doc_id, ids in reference_ids(BYTE_LEVEL, EDGE_CASE_ROWS, 70_000)
    ]
    assert shuffled != expected and sorted(shuffled) == expected
    record_files[0].write_bytes(record_files[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_token_records(spark, str(target)).collect()


def test_pricing_finds_highest_value_pattern_for_each_size():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.2, -0.1, 0.55, 0.8])
    feasible = np.array(
        [pattern for pattern in product(range(8), repeat=4) if pattern @ sizes <= 23]
    )
    for size_index, pattern in enumerate(price_patterns(sizes, prices, 23)):
        assert pattern[size_index] and pattern @ sizes <= 23
        assert pattern @ prices == pytest.approx(
            (feasible[feasible[:, size_index] > 0] @ prices).max()
        )


def test_column_generation_solves_textbook_instance():
    # From Chvatal, Linear Programming (1983): the LP relaxation needs 452.25 rolls and the integer optimum is 453.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_relaxation(sizes, demand, 100, tolerance=1e-6)[
        1
    ].sum() == pytest.approx(452.25)
    plan = plan_patterns(sizes, demand, 100)
    assert sum(count for _, count in plan) == 453
    assert sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()


def test_frequent_length_gets_its_own_size_class():
    lengths = np.arange(1, 101)
    counts = np.where(np.arange(1, 101) == 37, 10_000, 1)
    assert {37, 100} <= set(choose_size_classes(lengths, counts, 8).tolist())


def get_sequence_lengths(rows, capacity):
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in by_sequence.values()):
        assert (
            list(offsets) == list(accumulate(lengths, initial=0))[:-1]
            and sum(lengths) <= capacity
        )
    return [sum(length for _, length in chunks) for chunks in by_sequence.values()]


def test_packs_every_token_once_with_low_padding_overhead(spark, any_corpus):
    rows = queries.packed_pieces(spark, any_corpus).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids_to_bytes(ids[start : start + 4096])),
            len(ids),
        )
        for doc_id, ids in reference_ids(WORD_LEVEL, read_stored_rows(any_corpus), 2)
        for start in range(0, len(ids), 4096)
    )
    lengths = get_sequence_lengths(rows, 4096)
    assert len(lengths) <= 1.01 * sum(lengths) / 4096 + 1


def test_pack_assigns_unique_slots_to_duplicate_chunks_and_preserves_columns(spark):
    chunks_df = spark.range(6000).selectExpr(
        "nullif(id % 2000, 0) AS doc_id",
        "0L AS start",
        "IF(id % 3 = 0, 40, id % 50 + 1) AS length",
    )
    conflicting_df = chunks_df.withColumns(
        {
            name: lit("extra")
            for name in ("rank", "lane", "piece", "offset", "size_class")
        }
    )
    rows = pack(conflicting_df, capacity=100).collect()
    lengths = get_sequence_lengths(rows, 100)
    assert (
        len(rows) == 6000
        and {row.rank for row in rows} == {"extra"}
        and len(lengths) <= sum(lengths) / 100 + 4
    )
    with pytest.raises(ValueError, match="length from 1 to 30"):
        pack(chunks_df, capacity=30)


def test_assembled_sequences_contain_chunks_and_padding(spark):
    packed_df = pack(
        tokenize_and_split_documents(
            documents(spark, EDGE_CASE_ROWS[:10]), queries.load_packing_encoder(), 96
        ),
        96,
    )
    chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.offset)
    for sequence in assemble_sequences(packed_df, pad_id=9, capacity=96).collect():
        sequence_chunks = [
            chunk for chunk in chunks if chunk.sequence_id == sequence.sequence_id
        ]
        n_pads = 0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        assert sequence.ids == b"".join(
            chunk.ids for chunk in sequence_chunks
        ) + ids_to_bytes([9] * n_pads)
        assert list(zip(sequence.doc_ids, sequence.offsets)) == [
            (chunk.doc_id, chunk.offset) for chunk in sequence_chunks
        ]
