"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripstrata.sources.tables import create_small_dataframe

# Column names used by the operators, added as extra input columns to test for name collisions.
CONFLICTING_COLUMNS = (
    "score start length offset variant digest size shared block kept spans n_words item_ids hit_spans contaminated "
    "fingerprint words terms label others first lang_pred n_removed"
).split()


def generate_text(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}of{len(positions)}"
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


BASE = generate_text(1, 150)
PASSAGE = generate_text(2, 60)
QUESTION = generate_text(3, 30)
BENCHMARK = [
    (10, QUESTION),
    *[(9, "Straße, zum See!")] * 2,
    (3, None),
    (4, " ... "),
    (None, "lonely item"),
]
EDGE_CASE_ROWS = [
    (-5, None),
    (0, ""),
    (1, " \t\n "),
    (2, "123 ... !!!"),
    (3, BASE),
    (4, BASE),
    (5, BASE.upper()),
    (6, replace_words(BASE, 70)),
    (7, replace_words(BASE, 10, 40, 70, 100, 130, 140)),
    (8, "one two"),
    (9, "One\u000bTWO"),
    (10, f"{generate_text(4, 80)} {PASSAGE} {generate_text(5, 80)}"),
    (11, f"{PASSAGE}é {generate_text(6, 200)}"),
    (12, f"{generate_text(7, 200)} {PASSAGE}è"),
    (13, f"{generate_text(8, 40)} {QUESTION.title()}. {generate_text(9, 40)}"),
    (14, f"{generate_text(10, 900)} straße zum-see {generate_text(11, 20)}"),
    (15, "a" * 1000),
    (16, "ab " * 400),
    (17, "naïve café \x00 日本語 🙂 é <|endoftext|>  it's  \n\n done "),
    (
        18,
        f"{generate_text(12, 30)} Released under the MIT License. Apache License, Version 2.0; lonely item",
    ),
    (1 << 60, generate_text(13, 12_000)),
]
# The edge cases plus a duplicate row, an ID shared by two different texts, and null IDs.
ROWS_WITH_DUPLICATE_IDS = (
    EDGE_CASE_ROWS
    + [(20, generate_text(14, 70))] * 2
    + [(21, generate_text(15, 70)), (21, PASSAGE)]
)
ROWS_WITH_DUPLICATE_IDS += [(None, generate_text(16, 70)), (None, BASE)]


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) rows, with ``CONFLICTING_COLUMNS`` appended."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").coalesce(
        num_partitions
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir: Path, rows, benchmark=BENCHMARK) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())

    def cycle_values(values: list, data_type: pa.DataType) -> pa.Array:
        return pa.array([values[i % len(values)] for i in range(len(rows))], data_type)

    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": cycle_values(["en", "en", None], pa.string()),
    }
    columns["n_chars"] = pa.array(
        [None if text is None else len(text) for _, text in rows], pa.int64()
    )
    columns |= {
        name: cycle_values(["extra"], pa.string()) for name in CONFLICTING_COLUMNS
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    labels = {"doc_id": ids, "quality": cycle_values([1, 1, 0, None], pa.int32())}
    labels["toxic"] = cycle_values([0, 1, 0, 0, None], pa.int32())
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    item_schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    benchmark_table = pa.Table.from_pylist(
        [dict(zip(item_schema.names, item)) for item in benchmark], item_schema
    )
    pq.write_table(benchmark_table, output_dir / "benchmark.parquet")
    return str(output_dir)


def read_stored_rows(
    data_dir: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
