"""Helpers for building small synthetic text datasets."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.session import create_local_dataframe

_SYLLABLES = "al be cor da en fi gol ha in ju ka lo mer no op pra qui ros su tan ul ve wor".split()
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "size",
    "text_hash",
    "group",
    "score",
    "spans",
    "redacted",
    "_word",
    "_0",
    "a.b c",
)


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with an extra column for each name in `CONFLICTING_COLUMNS`."""
    df = create_local_dataframe(spark, rows, schema).coalesce(2)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
