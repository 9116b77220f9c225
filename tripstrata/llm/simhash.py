"""SimHash fingerprints (Charikar, 2002), searched by permuted block tables (Manku, Jain and Das Sarma, 2007).

Everything here is Spark SQL; no Python runs on the executors.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    expr,
    pmod,
    xxhash64,
)

from tripstrata.llm.skew import aggregate_for_skew_join
from tripstrata.llm.workspace import Workspace

BITS = 64
TILE_SIZE = 128


def fingerprint(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), width: int = 3
) -> DataFrame:
    """Return one row per row of ``docs``, with its ``keys`` and the 64-bit SimHash ``fingerprint`` of its text.

    A term is a shingle of ``width`` lowercased words, or all words of a shorter text. Each term votes for the bits set
    in its hash and against the others, with weight ``1 + floor(log2(term frequency))``. Tied bits are 0, and texts that
    are null or have no words get fingerprint 0. Keys may be null or duplicated.
    """
    group_cols = [f"key_{i}" for i in range(len(keys))] + ["variant"]
    words = (
        r"array_remove(split(lower(coalesce(CAST(text AS string), '')), '\\s+'), '')"
    )
    term = ", ".join(f"get(words, i + {shift})" for shift in range(width))
    terms = f"sort_array(transform(sequence(0, greatest(size(words) - {width}, 0)), i -> xxhash64({term})))"
    run_starts = (
        "filter(sequence(0, size(terms) - 1), i -> i = 0 OR terms[i] != terms[i - 1])"
    )
    term_freq = "coalesce(get(firsts, run + 1), size(terms)) - i"
    term_counts = (
        f"transform(firsts, (i, run) -> struct(terms[i] AS hash, {term_freq} AS n))"
    )
    weighted_terms = (
        docs.select(*keys, xxhash64("text"), expr(words))
        .toDF(*group_cols, "words")
        .selectExpr(*group_cols, f"IF(size(words) = 0, array(0L), {terms}) AS terms")
        .selectExpr(*group_cols, "terms", f"{run_starts} AS firsts")
        .selectExpr(*group_cols, f"{term_counts} AS counted")
        .selectExpr(*group_cols, "posexplode_outer(counted) AS (place, term)")
        .selectExpr(
            *group_cols,
            "place",
            "term.hash",
            "IF(term.n = 1, 1, length(bin(term.n))) AS weight",
        )
    )
    bit_sums = [
        expr(f"sum(weight & (hash << {BITS - 1 - bit} >> {BITS - 1})) AS for_{bit}")
        for bit in range(BITS)
    ]
    totals = expr("count_if(place = 0) AS n_rows"), expr("sum(weight) AS total")
    votes = weighted_terms.groupBy(group_cols).agg(*totals, *bit_sums)
    simhash = " | ".join(
        f"IF(2 * for_{bit} > total, 1L << {bit}, 0L)" for bit in range(BITS)
    )
    per_row = votes.selectExpr(
        *group_cols[:-1],
        f"{simhash} AS fingerprint",
        "explode(sequence(1, n_rows)) AS copy",
    )
    return per_row.drop("copy").toDF(*keys, "fingerprint")


def hamming_similarity(column: Column, other: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(column.bitwiseXOR(other)) / BITS


def find_near_pairs(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` bits once: ``fingerprint``, ``other``, ``distance``.

    Fingerprints are deduplicated first, so documents with equal fingerprints are not paired. Nulls are ignored.
    """
    neighbours = _find_neighbour_lists(
        fingerprints.select("fingerprint").dropna().distinct(), radius
    )
    pairs = neighbours.selectExpr(
        "fingerprint", "explode(near.fingerprint) AS other"
    ).filter("fingerprint < other")
    return pairs.withColumn("distance", expr("bit_count(fingerprint ^ other)"))


def with_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius`` bits, and ``first_near_id``.

    ``first_near_id`` is the minimum id among the row and its neighbours. Pairs are aggregated within the neighbour
    lists and never exploded into rows. Both columns are null for a null fingerprint.
    """
    df = Workspace("simhash").store(fingerprints.drop("n_near", "first_near_id"))
    exact_counts = df.groupBy("fingerprint").agg(
        count("*").alias("n"), F.min("doc_id").alias("first_id")
    )
    neighbour_counts = _find_neighbour_lists(
        exact_counts.dropna(subset="fingerprint"), radius
    ).selectExpr(
        "fingerprint",
        "aggregate(near.n, 0L, (total, n) -> total + n)",
        "array_min(near.first_id)",
    )
    all_counts = exact_counts.union(neighbour_counts)
    totals = aggregate_for_skew_join(
        all_counts,
        "fingerprint",
        n_near=F.sum("n") - 1,
        first_near_id=F.min("first_id"),
    )
    return df.join(totals, "fingerprint", "left").select(
        df["*"], "n_near", "first_near_id"
    )


def _build_table_masks(radius: int, key_blocks: int = 3) -> list[tuple[int, list[int]]]:
    """Return each table's key bitmask and the bitmasks of the blocks that its key skips.

    Fingerprints within the radius match on at least ``key_blocks`` blocks, so there is one table per combination.
    Masking out the other blocks is equivalent to permuting the key blocks to the front of a sorted table.
    """
    if not 0 <= radius <= 8:
        raise ValueError("the radius must be from 0 to 8 bits")
    n_blocks = radius + key_blocks
    bits = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    block_masks = [
        sum(bits[BITS * i // n_blocks : BITS * (i + 1) // n_blocks])
        for i in range(n_blocks)
    ]
    return [
        (
            sum(block_masks[i] for i in key),
            [block_masks[i] for i in range(key[-1]) if i not in key],
        )
        for key in combinations(range(n_blocks), key_blocks)
    ]


def _find_neighbour_lists(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return rows of ``fingerprint`` and ``near``, a partial list of the other input rows within ``radius`` bits.

    Each bucket is split into tiles of about ``TILE_SIZE`` entries, and tile pairs are distributed across the cluster.
    A pair of fingerprints is emitted only by the first table in which their keys match, where they differ in every
    skipped block, so each neighbour appears exactly once across a fingerprint's lists.
    """
    tables = _build_table_masks(radius)
    key_masks = ", ".join(f"{mask}L" for mask, _ in tables)
    skipped_masks = ", ".join(
        f"array({', '.join(f'{block}L' for block in blocks)})" for _, blocks in tables
    )
    bucket_cols = ["table_id", "key"]
    with Workspace("simhash") as workspace:
        entries = (
            workspace.store(distinct_fingerprints)
            .selectExpr(
                "struct(*) AS entry",
                f"posexplode(array({key_masks})) AS (table_id, mask)",
            )
            .selectExpr("entry", "table_id", "entry.fingerprint & mask AS key")
        )
        tiles = Workspace("simhash").store(
            entries.join(
                entries.groupBy(bucket_cols).count().filter("count > 1"), bucket_cols
            )
            .withColumn("n_tiles", ceil(col("count") / TILE_SIZE))
            .groupBy(
                *bucket_cols,
                "n_tiles",
                pmod(xxhash64("entry.fingerprint"), "n_tiles").alias("tile"),
            )
            .agg(collect_list("entry").alias("entries"))
        )
    tile_ids = "explode(sequence(0, n_tiles - 1))"
    left = tiles.selectExpr(
        *bucket_cols,
        "tile AS left_tile",
        f"{tile_ids} AS right_tile",
        "entries.fingerprint AS own",
    )
    right = tiles.selectExpr(
        *bucket_cols, f"{tile_ids} AS left_tile", "tile AS right_tile", "entries"
    )
    diff_bits = "(fingerprint ^ entry.fingerprint)"
    neighbours = f"""filter(entries, entry -> bit_count({diff_bits}) BETWEEN 1 AND {radius}
        AND forall(array({skipped_masks})[table_id], block -> ({diff_bits} & block) != 0))"""
    tile_pairs = left.join(right, [*bucket_cols, "left_tile", "right_tile"])
    probes = tile_pairs.selectExpr("table_id", "entries", "explode(own) AS fingerprint")
    return probes.selectExpr("fingerprint", f"{neighbours} AS near")
