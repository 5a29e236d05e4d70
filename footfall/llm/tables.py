"""Schemas and reader for corpus tables, each a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema, filling missing columns with nulls."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema_fields = (column.split() for column in SCHEMAS[name].split(", "))
    return df.selectExpr(
        *(
            f"CAST({column if column in df.columns else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in schema_fields
        )
    )
