"""Run each text operator with its standard parameters on the full tables of a corpus directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    get,
    lit,
    posexplode,
    sha2,
    size,
)

from footfall.llm import licenses, personal_data, secret_scan
from footfall.llm.byte_pairs import BytePairCodec
from footfall.llm.collocations import (
    get_top_per_language,
    score_collocations,
    find_frequent_phrases,
)
from footfall.llm.contamination import Benchmark, find_contamination
from footfall.llm.exact_duplicates import find_duplicate_groups
from footfall.llm.html_text import with_visible_text
from footfall.llm.language import LanguageIdentifier
from footfall.llm.near_duplicates import find_near_duplicate_clusters
from footfall.llm.quality import QualityModel
from footfall.llm.secret_samples import build_labelled_samples
from footfall.llm.sharding import write_shards
from footfall.llm.spans import format_spans, filter_spans
from footfall.llm.tables import read_corpus_table
from footfall.llm.training import in_fold
from footfall.llm.whitening import WhiteningModel
from footfall.scratch import materialize, new_scratch_path

# Below 0.5 to favour recall: dropping a good document is worse than keeping a bad one.
MIN_QUALITY = 0.3
# Embedding quantization: steps per unit, and a large offset added to each quantized value.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
COLLOCATIONS_PER_LANGUAGE = 2000


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal data (PII) spans in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _summarize_spans(
        personal_data.with_personal_data(docs), personal_data.PATTERN_KINDS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, using a model trained on the corpus vocabulary."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.RandomnessModel.fit(build_labelled_samples(docs))
    return _summarize_spans(
        secret_scan.with_secrets(docs, model), secret_scan.SHAPE_KINDS
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on a corpus, holding out 20% of the labels for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_quality_test_fold())
    return QualityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good and its ``predicted`` label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        fit_quality_model(spark, data_dir)
        .with_score(docs)
        .select("doc_id", _quality_test_fold().alias("held_out"), "score")
        .withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards to the scratch directory and return each document's shard and size in bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = write_shards(docs, new_scratch_path(spark, "shards"))
    return shards.selectExpr(
        "doc_id", "shard", "coalesce(octet_length(text), 0L) AS n_bytes"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 0.8 similarity on five-word shingles."""
    return find_near_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a checksum for cross-corpus comparison."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_duplicate_groups(docs, checksum="text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", in_fold("doc_id", n_folds=4, fold=2))
    predictions = LanguageIdentifier.fit(docs.filter("NOT held_out")).with_language(
        docs
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return with_visible_text(read_corpus_table(spark, data_dir, "pages")).drop("html")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and where."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    )


def tokenize_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each document's packed ``tokens``, token count, and id and decoded-text checksums."""
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).selectExpr(
        "doc_id",
        "octet_length(trip.tokens) div 4 AS n_tokens",
        "sha2(trip.tokens, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "trip.tokens",
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokenize_documents(docs, BytePairCodec.load(spark)).drop("tokens")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and terms, and where it mentions the four most common."""
    docs = licenses.with_licenses(read_corpus_table(spark, data_dir, "documents"))
    common_mentions = F.filter(
        "mentions", lambda mention: mention.phrase.isin(*licenses.COMMON_NAMES)
    )
    detected = docs.select("doc_id", "license.*").withColumn("common", common_mentions)
    return detected.select(
        "doc_id",
        "n_words",
        size("common").cast("long").alias("n_base"),
        array_min("common.word").alias("first_word"),
        array_max("common.word").alias("last_word"),
        licenses.format_mention_labels(detected.common).alias("base_labels"),
        licenses.format_mention_labels(detected.mentions).alias("labels"),
        "score",
        "expression",
        "terms",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 16 whitened components of each embedding, one per row.

    Embeddings are quantized to an integer grid and deduplicated before fitting, so that duplicates
    do not bias the components. Embeddings with a null, non-finite or out-of-range element are
    dropped. ``deviation`` increases with a vector's distance from the mean.
    """
    entry_expr = f"try_add(floor({GRID_STEPS} * entry), {GRID_ORIGIN})"
    vector_expr = f"transform(embedding, entry -> if(abs(entry) < {2**63 / GRID_STEPS}, {entry_expr}, NULL))"
    quantized = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{vector_expr} AS x"
    )
    distinct_vectors = materialize(quantized.select("x").distinct())
    model = WhiteningModel.fit(distinct_vectors, "x", n_components=16)
    return (
        model.with_whitened(quantized, "x")
        .select("vec_id", "whitened", model.scaled_deviation("x").alias("deviation"))
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
            lit(model.identity_error(distinct_vectors, "x")).alias("identity_error"),
        )
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the total word count.
    """
    scored = score_collocations(
        find_frequent_phrases(read_corpus_table(spark, data_dir, "documents"))
    )
    return get_top_per_language(scored, COLLOCATIONS_PER_LANGUAGE).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left AS l",
        "right AS r",
        "total AS n",
        "score",
    )


def _quality_test_fold() -> Column:
    return in_fold("doc_id", n_folds=5, fold=0)


def _summarize_spans(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a checksum for the pattern-based span kinds, plus the list of all spans."""
    return docs.select(
        "doc_id",
        *(
            size(filter_spans("spans", [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans("spans", base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
