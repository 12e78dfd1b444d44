"""Builders for small test corpora. All texts and vectors are synthetic."""

import os
import random

import numpy as np
import pyarrow as pa

DOCUMENTS = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """amount before block bucket copies count digest end id kept length origin part place queue rank root row
    sample score share shard slot spans start training""".split()
END_ID = 2


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = ["ka", "ri", "to", "men", "ul", "sa", "é", "vin", "o", "dra"]

    def generate_word() -> str:
        return "".join(
            syllables[int(digit)] for digit in str(int(vocabulary ** rng.random()))
        )

    tokens = [generate_word() for _ in range(words)]
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, words, 11)
    )


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by uppercasing words, appending symbols or repeating words."""
    corrupt = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}$#",
        lambda word: " ".join([word] * 6),
    ][seed % 3]
    return " ".join(map(corrupt, prose(seed, words).split()))


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty and blank text, a row with a null ID, and a duplicated row."""
    duplicate = (first_id + 3, prose(first_id, 150))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t "),
        (None, "no id"),
        duplicate,
        duplicate,
    ]


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map document IDs to text, dropping null IDs and treating null text as empty, as the operators do."""
    return {row[0]: row[1] or "" for row in rows if row[0] is not None}


def _with_conflicting_columns(spark, table: pa.Table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array([name] * table.num_rows, pa.string())
        )
    return spark.createDataFrame(table).coalesce(3)


def make_documents_df(spark, rows: list[tuple]):
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) tuples, plus `CONFLICTING_COLUMNS`."""
    return _with_conflicting_columns(
        spark,
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
        ),
    )


def make_embeddings_df(spark, rows: list[tuple]):
    """Build a DataFrame from (vec_id, embedding) tuples, plus `CONFLICTING_COLUMNS`."""
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    return _with_conflicting_columns(
        spark,
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
    )


def vector_rows(
    count: int, dimensions: int
) -> tuple[list[tuple], dict[int, np.ndarray]]:
    """Return random vector rows, including duplicate, zero, short and invalid ones, and the finite vectors by ID."""
    finite = dict(
        enumerate(np.random.default_rng(5).normal(0, 0.3, (count, dimensions)))
    )
    finite |= {vec_id: finite[0] for vec_id in range(7, 70, 7)} | {
        10: np.zeros(dimensions)
    }
    finite[20][2:] = 0
    rows = [
        (vec_id, vector[:2].tolist() if vec_id == 20 else vector.tolist())
        for vec_id, vector in finite.items()
    ]
    ones = [1.0] * (dimensions - 1)
    invalid = [None, [None, *ones], [float("nan"), *ones], [float("-inf"), *ones]]
    return [
        *rows,
        rows[30],
        (None, rows[0][1]),
        *((count + 10 * n, vector) for n, vector in enumerate(invalid)),
    ], finite


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
