"""Path-based jobs for the text operators. All tables are Parquet, and output paths must be new."""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.byte_pairs import BytePairCodec
from footfall.llm.collocations import (
    MAX_WORDS,
    MIN_COUNT,
    score_collocations,
    find_frequent_phrases,
)
from footfall.llm.contamination import Benchmark, drop_contaminated
from footfall.llm.exact_duplicates import drop_exact_duplicates
from footfall.llm.html_text import with_visible_text
from footfall.llm.language import LanguageIdentifier
from footfall.llm.licenses import filter_by_license, with_chosen_licenses, with_licenses
from footfall.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from footfall.llm.personal_data import with_personal_data
from footfall.llm.plans import MIN_QUALITY, tokenize_documents
from footfall.llm.quality import QualityModel
from footfall.llm.secret_samples import build_labelled_samples
from footfall.llm.secret_scan import RandomnessModel, with_secrets
from footfall.llm.sharding import SHARD_BYTES, write_shards
from footfall.llm.spans import redact_spans
from footfall.llm.whitening import WhiteningModel
from footfall.scratch import materialize
from footfall.sources.tables import write_table


def extract_text(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Replace each page's html column with its visible text."""
    return write_table(
        with_visible_text(spark.read.parquet(pages)).drop("html"), output
    )


def tag_languages(
    spark: SparkSession, labelled: str, documents: str, output: str
) -> DataFrame:
    """Train a language identifier on a table of text and lang, and tag each document."""
    identifier = LanguageIdentifier.fit(spark.read.parquet(labelled))
    return write_table(identifier.with_language(spark.read.parquet(documents)), output)


def filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    *,
    min_score: float = MIN_QUALITY,
) -> DataFrame:
    """Train a quality model on the labels, and filter the documents by their score."""
    docs = spark.read.parquet(documents)
    model = QualityModel.fit(docs, spark.read.parquet(labels))
    return write_table(model.keep_good(docs, min_score), output)


def redact_personal_data(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Replace PII, such as addresses and account numbers, with type placeholders."""
    annotated = with_personal_data(spark.read.parquet(documents))
    return write_table(
        annotated.withColumn("text", redact_spans("text", "spans")), output
    )


def redact_secrets(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Replace secrets, such as keys and passwords, with type placeholders."""
    docs = spark.read.parquet(documents)
    annotated = with_secrets(docs, RandomnessModel.fit(build_labelled_samples(docs)))
    return write_table(
        annotated.withColumn("text", redact_spans("text", "spans")), output
    )


def deduplicate(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    threshold: float = SimilarityConfig.threshold,
) -> DataFrame:
    """Keep one document per group of exact or near duplicates."""
    distinct_docs = materialize(drop_exact_duplicates(spark.read.parquet(documents)))
    return write_table(
        drop_near_duplicates(distinct_docs, likeness=SimilarityConfig(threshold)),
        output,
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    benchmark_items = Benchmark(spark.read.parquet(benchmark))
    return write_table(
        drop_contaminated(spark.read.parquet(documents), benchmark_items), output
    )


def tokenize(
    spark: SparkSession, tokenizer: str, documents: str, output: str
) -> DataFrame:
    """Encode each document with a byte-level BPE tokenizer loaded from a JSON file."""
    codec = BytePairCodec.load(spark, tokenizer)
    return write_table(tokenize_documents(spark.read.parquet(documents), codec), output)


def shard(
    spark: SparkSession, documents: str, output: str, *, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write the documents as size-limited shards."""
    return write_shards(spark.read.parquet(documents), output, max_bytes)


def tag_licenses(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Tag each document with its detected licenses and their combined terms."""
    return write_table(with_licenses(spark.read.parquet(documents)), output)


def filter_licenses(
    spark: SparkSession, documents: str, output: str, *, strictest: str = "permissive"
) -> DataFrame:
    """Drop documents whose license terms are more restrictive than the given level."""
    return write_table(
        filter_by_license(spark.read.parquet(documents), strictest), output
    )


def accept_licenses(
    spark: SparkSession, accepted: str, documents: str, output: str
) -> DataFrame:
    """Keep documents that are covered by a comma-separated license allowlist or declare none."""
    license_names = accepted.replace(",", " ").split()
    annotated = with_chosen_licenses(spark.read.parquet(documents), license_names)
    return write_table(annotated.filter("used_under IS NOT NULL"), output)


def mine_collocations(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Score the frequent phrases of each language by word association strength."""
    docs = spark.read.parquet(documents)
    phrases = find_frequent_phrases(docs, min_count=min_count, max_words=max_words)
    return write_table(score_collocations(phrases), output)


def whiten(
    spark: SparkSession, embeddings: str, output: str, *, components: int = 0
) -> DataFrame:
    """Add whitened embeddings, keeping all components unless a number is given."""
    df = spark.read.parquet(embeddings)
    model = WhiteningModel.fit(df, n_components=components or None)
    return write_table(model.with_whitened(df), output)


def fit_whitening(
    spark: SparkSession, embeddings: str, model: str, *, components: int = 0
) -> DataFrame:
    """Fit a whitening model on a table of embeddings, and save it for use on new vectors."""
    fitted_model = WhiteningModel.fit(
        spark.read.parquet(embeddings), n_components=components or None
    )
    return fitted_model.save(spark, model)


def apply_whitening(
    spark: SparkSession, model: str, embeddings: str, output: str
) -> DataFrame:
    """Add whitened embeddings using a saved model."""
    whitened = WhiteningModel.load(spark, model).with_whitened(
        spark.read.parquet(embeddings)
    )
    return write_table(whitened, output)


JOBS = [
    extract_text,
    tag_languages,
    filter_quality,
    redact_personal_data,
    redact_secrets,
    deduplicate,
    decontaminate,
    tokenize,
    shard,
    tag_licenses,
    filter_licenses,
    accept_licenses,
    mine_collocations,
    whiten,
    fit_whitening,
    apply_whitening,
]
