"""Helpers for building small test corpora. All texts are synthetic."""

import pyarrow as pa

LONG_TEXT = " ".join(f"wörd{number % 9973} and{number}." for number in range(40_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "1234 !!",
    "😀 İstanbul\x00\xa0 ΟΔΟΣ\r\n",
    "same text",
    "same text",
]
EDGE_CASE_TEXTS += ["z" * 70_000, LONG_TEXT]

# Column names the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """block bucket bundle cell collapsed count cut digest found group group_size guess ids items keep_id kept
    key label length longest number offset other piece point postings rank row runs s score segment sequence_id stage
    start term toxic weight words""".split()


def with_conflicting_columns(table):
    for name in CONFLICTING_COLUMNS:
        table = (
            table
            if name in table.column_names
            else table.append_column(name, pa.repeat("x", len(table)))
        )
    return table


def build_document_table(texts, ids=None, langs=None):
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.nulls(len(texts), pa.int64()),
    }
    return with_conflicting_columns(pa.table(columns))


def documents(spark, texts, ids=None, langs=None):
    return spark.createDataFrame(build_document_table(texts, ids, langs))


def evaluate_column(spark, texts, column):
    """Evaluate a column expression on each text and return the results as a list."""
    return (
        documents(spark, texts)
        .select(column.alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


def to_span_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def generate_words(rng, count, syllables="ka lo mi ne su ta ri po ve du"):
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]
