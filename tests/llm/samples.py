"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.corpus import SCHEMAS

SYLLABLES = {
    "north": "ka ki ko hu tta llä inen ssa sy vä".split(),
    "south": "ra ro la ción mi es do que ña be".split(),
    "west": "th er wh ing ou ed ble st an sh".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 -- !!",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} and\N{LINE SEPARATOR}\x1c\x85 🎧 İß \x00 end",
    "x" * 100_000,
    "again " * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """base_failed block bucket class_id copy digest end group host kept lang_pred n n_words
    offset path query rank row score shard size spans start step stratum taken target times
    verdict version words"""


def generate_text(n_words: int, seed: int, language: str = "west") -> str:
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(2, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, syllables))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with a unique token prefixed by ``mark``."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def table(spark, name: str, rows: list[dict]):
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def documents(spark, texts: list | dict, **columns):
    """Create a documents DataFrame with ids from indices or keys. ``columns`` are functions of the id."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            **{name: value_fn(doc_id) for name, value_fn in columns.items()},
        }
        for doc_id, text in id_text_pairs
    ]
    return table(spark, "documents", rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS.split()}
    )
