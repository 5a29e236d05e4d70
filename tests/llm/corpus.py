"""Small test corpora. All texts, addresses and credentials are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.llm.tables import SCHEMAS
from footfall.sources.tables import table_path
from tests.helpers import frame
from tests.tables import make_arrow_table

SYLLABLES = "ba ne ri to su ka lo mi de pa gu fe ho ji wa zo".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row hash _hash caught fingerprint length count weight bucket vertex a.b".split()
)


def words(seed: object, n_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(
    seed: object, n_words: int = 100, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(words(seed, n_words, syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    names = [*CONFLICTING_COLUMN_NAMES, *extra_names]
    return docs.select("*", *(lit(f"my {name}").alias(name) for name in names))


def write_corpus(corpus_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write a corpus and return its path. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(corpus_dir), name),
        )
    return str(corpus_dir)


def write_corpus_from_texts(
    corpus_dir: Path, texts: Iterable[str | None], **tables: list[tuple]
) -> str:
    """Write a corpus with sequential document IDs starting at 0, and return its path."""
    docs = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    return write_corpus(corpus_dir, {"documents": docs, **tables})
