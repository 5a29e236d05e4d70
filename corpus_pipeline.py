"""Prepare training tokens from a corpus directory: filter, deduplicate, decontaminate, tokenize.

Every stage takes ``(spark, docs, sf_dir)``. The first four return a subset of the input rows and
preserve all columns, regardless of name. Null text is treated as empty, a null id is a valid id,
and empty input produces empty output. No stage truncates long text. Duplicate rows are kept or
dropped together, except in the two deduplication stages, which keep only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.byte_pairs import BytePairCodec
from footfall.llm.contamination import Benchmark, drop_contaminated
from footfall.llm.exact_duplicates import drop_exact_duplicates
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.plans import MIN_QUALITY, fit_quality_model, tokenize_documents
from footfall.llm.tables import read_corpus_table
from footfall.scratch import new_scratch_path
from footfall.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the corpus labels.

    Identical texts get the same result. Empty text carries no signal, so its score is the prior:
    the fraction of positive labels.
    """
    return fit_quality_model(spark, sf_dir).keep_good(docs, MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any item in the corpus benchmark table."""
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute a round-trip checksum to validate against its text."""
    return tokenize_documents(docs, BytePairCodec.load(spark))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs
