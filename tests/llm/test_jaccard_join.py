import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    BASE,
    ROWS_WITH_DUPLICATE_IDS,
    ascii_lower,
    documents,
    replace_words,
    read_stored_rows,
)
from tripstrata.llm import jaccard_join, queries
from tripstrata.llm.components import connected_components
from tripstrata.llm.workspace import Workspace
from tripstrata.sources.tables import create_small_dataframe


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def reference_similar_pairs(shingle_sets, threshold_pct):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def reference_components(rows, width, threshold_pct):
    sets = [shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in reference_similar_pairs(sets, threshold_pct):
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    min_ids = [
        min({rows[index][0] for index in members} - {None}, default=None)
        for members in components
    ]
    return Counter(
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, sets, min_ids)
    )


def generate_near_duplicate_rows():
    """Generate short, small-vocabulary texts with many pairs at the threshold, plus many near-duplicates of BASE."""
    rng = random.Random(0)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 12))) for _ in range(160)
    ]
    texts += [
        replace_words(BASE, *rng.sample(range(150), rng.randint(0, 24)))
        for _ in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force_reference(spark, any_corpus):
    actual = queries.near_duplicate_components(spark, any_corpus).collect()
    assert Counter(map(tuple, actual)) == reference_components(
        read_stored_rows(any_corpus), 3, 90
    )


@pytest.fixture
def short_parts(monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUPS_PER_PART", 7)


def test_components_match_reference_with_frequent_shingles(spark, short_parts):
    actual = jaccard_join.find_similarity_components(
        documents(spark, generate_near_duplicate_rows()), width=1, percent=80
    ).collect()
    assert Counter(map(tuple, actual)) == reference_components(
        generate_near_duplicate_rows(), 1, 80
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, short_parts):
    sets = [shingles(text, 1) for _, text in generate_near_duplicate_rows()]
    members_df, edges_df = jaccard_join.find_similar_pairs(
        documents(spark, generate_near_duplicate_rows()), width=1, percent=80
    )
    assert dict(members_df.collect()) == {
        doc_id: sets.index(shingle_set) for doc_id, shingle_set in enumerate(sets)
    }
    assert sorted(map(tuple, edges_df.collect())) == [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in reference_similar_pairs(sets, 80)
        if (sets.index(sets[i]), sets.index(sets[j])) == (i, j)
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = documents(spark, ROWS_WITH_DUPLICATE_IDS)
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {
        row
        for row in ROWS_WITH_DUPLICATE_IDS
        if row[0] not in (4, 5, 6, 9) and row != (None, BASE)
    }
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )


def test_connected_components_on_long_shuffled_path(spark):
    path = random.Random(1).sample(range(40), 40)
    edges_df = create_small_dataframe(
        spark,
        [*zip(path, path[1:]), (51, 50), (50, 51), (60, 60)],
        "a bigint, b bigint",
    )
    with Workspace("test") as workspace:
        assert dict(
            connected_components(workspace, edges_df).collect()
        ) == dict.fromkeys(range(1, 40), 0) | {51: 50}
