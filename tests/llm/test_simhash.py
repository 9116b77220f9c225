import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import ROWS_WITH_DUPLICATE_IDS, documents
from tripstrata.llm import simhash
from tripstrata.sources.tables import create_small_dataframe


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").lower().encode().split()
    bit_weights = [0] * 64
    for shingle, count in Counter(
        tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ).items():
        shingle_hash = 42
        for word in shingle:
            shingle_hash = xxh64_intdigest(word, shingle_hash)
        for bit in range(64):
            bit_weights[bit] += count.bit_length() * (
                1 if shingle_hash >> bit & 1 else -1
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("rows", [ROWS_WITH_DUPLICATE_IDS, []], ids=["unruly", "empty"])
def test_fingerprints_match_reference_without_python_udfs(spark, capsys, rows):
    result_df = simhash.fingerprint(documents(spark, rows))
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )
    neighbours_df = simhash.with_neighbours(result_df)
    result_df.explain()
    neighbours_df.explain()
    assert (
        neighbours_df.count() == len(rows) and "Python" not in capsys.readouterr().out
    )


@pytest.mark.parametrize("radius", [3, 5])
def test_finds_all_fingerprints_within_hamming_radius(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    hashes = [
        to_signed_int64(
            rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        )
        for n in range(200)
    ]
    df = create_small_dataframe(
        spark, [*enumerate(hashes), (200, None)], "doc_id bigint, fingerprint bigint"
    )

    pairs = [
        (a, b, distance(a, b))
        for a, b in combinations(sorted(set(hashes)), 2)
        if distance(a, b) <= radius
    ]
    assert sorted(map(tuple, simhash.find_near_pairs(df, radius).collect())) == pairs
    neighbour_ids = [
        [doc_id for doc_id, b in enumerate(hashes) if distance(a, b) <= radius]
        for a in hashes
    ]
    actual = sorted(simhash.with_neighbours(df, radius).collect())
    assert [row[2:] for row in actual] == [
        (len(ids) - 1, ids[0]) for ids in neighbour_ids
    ] + [(None, None)]
