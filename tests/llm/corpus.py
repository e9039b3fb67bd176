"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq

SYLLABLES = "ba ke li mo nu ra se ti vo zu ché ño".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "shard",
    "spans",
    "found",
    "fingerprint",
    "score",
    "id",
    "a.b",
    "_piece",
)


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng, count):
    return " ".join(words(rng, count))


def edge_case_documents(first_id=9000):
    """Return rows covering nulls, blanks, long text, duplicate rows and IDs, and special characters."""
    rng = random.Random(1)
    dup_text = random_text(rng, 60)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "x" * 70_000,
        random_text(rng, 170_000),
        "Ünï 🙂 \x00 \x1c a\xa0b",
    ]
    rows = [
        *enumerate(texts, first_id),
        (-5, dup_text),
        (-5, dup_text),
        (-6, random_text(rng, 50)),
    ]
    return [
        *rows,
        (-6, random_text(rng, 55)),
        (None, random_text(rng, 45)),
        (None, None),
    ]


def documents(spark, rows):
    """Build a three-partition DataFrame from ``(doc_id, text)`` rows, adding conflicting columns."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    data = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return spark.createDataFrame(
        data, f"doc_id bigint, text string, {extra_schema}"
    ).coalesce(3)


def stored(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)
