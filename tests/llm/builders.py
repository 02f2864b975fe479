"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words joined by\x85other blanks",
    "Ärger ÄRGER ärger 𝔘𝔫𝔦 😀 \x00 end",
    "\n\nline\r\n\r\n",
]


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def documents(
    spark: SparkSession, texts: Mapping[int, str] | Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping or (doc_id, text) pairs."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return make_df(spark, "doc_id long, text string", rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in names})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample alphabetic words uniformly from a vocabulary of the given size."""
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def random_prose(rng: random.Random, n_sentences: int) -> str:
    """Generate random sentences with capitalization, stop words and terminal punctuation."""
    template = "The {} of {} {} and {} {} to {} {}."
    return " ".join(template.format(*random_words(rng, 7)) for _ in range(n_sentences))


def near_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate near-duplicates from a small vocabulary, with similarity close to the threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 6, 9, 14, 17, 30, 33, 60, 66, 130, 250):
        variants = [random_words(rng, length, vocabulary=12)]
        for _ in range(25):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 15)):
                start = rng.randrange(len(edited) + 1)
                edited[start : start + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 2), 12
                )
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts + EDGE_CASE_TEXTS, -50))


def runs_python(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python execution operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
