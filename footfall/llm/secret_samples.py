"""Synthetic training data for the secret scanner, for use when no labelled data is available."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    split,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from footfall.llm.columns import sanitize_text
from footfall.llm.training import bounded_sample, sample_texts
from footfall.scratch import materialize_with_metric

MAX_DOCUMENTS = 2000
MAX_DOCUMENT_BYTES = 16 << 20
MAX_SAMPLES = 20_000

# Common programming terms, so that the model recognises code identifiers with any corpus.
_CODE_WORDS = """
    abstract access account action adapter add address admin application array async attribute
    background base batch block body buffer build button cache callback change channel check child
    class client close code collection column command common component config connection container
    content context controller convert copy count create current custom data database debug default
    delete description dialog directory display document download element empty enable engine entry
    environment error event exception execute export expression factory field file filter find flag
    format frame function get global graph group handler hash header height helper history http
    image import index info input instance interface internal item java job json key label layout
    length level library limit line link list load local lock log main manager map max memory
    message method min model module name network next node null number object offset open option
    output package page parameter parent parse path permission policy pool position process project
    property provider proxy public query queue read record request resource response result retry
    schema search security select server service session set size socket source start state status
    storage stream string support system table target task template test text thread time timeout
    type update upload url user util validate value version view width window work write zone
""".split()


def build_labelled_samples(
    docs: DataFrame,
    text: str = "text",
    max_documents: int = MAX_DOCUMENTS,
    max_samples: int = MAX_SAMPLES,
    max_bytes: int = MAX_DOCUMENT_BYTES,
) -> DataFrame:
    """Return ``token, is_random`` rows of generated keys and identifiers built from words.

    The words come from a list of programming terms and from at most ``max_documents`` distinct,
    untruncated texts, sampled by hash and totalling at most ``max_bytes``. Each source contributes
    at most ``max_samples`` strings.
    """
    spark = docs.sparkSession
    texts = docs.select(
        lit("ordinary").alias("label"), sanitize_text(text).alias("text")
    )
    phrases = _sample_corpus_phrases(
        sample_texts(texts, max_documents, max_bytes), max_samples
    )
    phrases = phrases.union(_generate_code_phrases(spark, max_samples))
    negatives = phrases.select(_format_identifier(col("words"))).union(
        _generate_placeholders(spark, max_samples // 50)
    )
    positives = _generate_random_keys(spark, max_samples).withColumn(
        "is_random", lit(True)
    )
    return positives.union(negatives.withColumn("is_random", lit(False)))


def _sample_corpus_phrases(texts: DataFrame, size: int) -> DataFrame:
    matches = regexp_extract_all(
        "text", lit("[A-Za-z]{1,40}(?: [A-Za-z]{1,40}){0,2}"), 0
    )
    phrases_and_count = materialize_with_metric(
        texts.select(explode(matches).alias("phrase")).distinct()
    )
    return bounded_sample(*phrases_and_count, size, "phrase").select(
        split("phrase", " ").alias("words")
    )


def _generate_code_phrases(spark: SparkSession, size: int) -> DataFrame:
    vocabulary = split(lit(" ".join(_CODE_WORDS)), " ")
    words = (
        get(vocabulary, _hash_choice(col("id"), salt, len(_CODE_WORDS)))
        for salt in range(3)
    )
    return spark.range(size).select(array(*words).alias("words"))


def _generate_placeholders(spark: SparkSession, size: int) -> DataFrame:
    """Generate separator lines and placeholders made of a single repeated character."""
    return spark.range(size).selectExpr("repeat(substr('-_+/xX0', id % 7 + 1, 1), 20)")


def _format_identifier(words: Column) -> Column:
    """Join the words using a common naming convention, occasionally adding a numeric suffix."""
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    styles = [
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        upper(array_join(words, "_")),
        upper(array_join(words, "")),
        pascal_case,
        overlay(pascal_case, lower(substring(pascal_case, 1, 1)), 1),
    ]
    number = right(xxhash64(words).cast("string"), _hash_choice(words, 0, 12) + 1)
    suffixes = array(number, concat(lit("_"), number), concat(lit("-"), number))
    name = get(array(*styles), _hash_choice(words, 1, len(styles)))
    return concat_ws("", name, get(suffixes, _hash_choice(words, 2, 15)))


def _generate_random_keys(spark: SparkSession, size: int) -> DataFrame:
    """Generate keys by hashing row ids and encoding the digests in common key alphabets."""
    hex_digest = sha2(col("id").cast("string"), 256)
    base64_digest = base64(unhex(hex_digest))
    encodings = [
        substring(hex_digest, 1, 40),
        upper(substring(hex_digest, 1, 32)),
        base64_digest,
        translate(base64_digest, "+/=", "-_"),
        *(
            regexp_replace(base64_digest, f"[^{alphabet}]", "")
            for alphabet in ("A-Za-z0-9", "A-Z0-9", "a-z0-9")
        ),
    ]
    key = get(array(*encodings), _hash_choice(col("id"), 0, len(encodings)))
    return spark.range(size).select(key.alias("token"))


def _hash_choice(key: Column, salt: int, n_choices: int) -> Column:
    return pmod(xxhash64(key, lit(salt)), lit(n_choices)).cast("int")
