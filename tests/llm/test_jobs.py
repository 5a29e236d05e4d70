"""End-to-end test of the text job pipeline via the CLI. All pages and secrets are synthetic."""

import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from footfall.cli import main
from footfall.llm.byte_pairs import DEFAULT_VOCABULARY
from footfall.llm.jobs import JOBS
from tests.helpers import frame
from tests.llm.corpus import generate_text, write_corpus


def test_pipeline_converts_html_pages_to_tokens(spark, tmp_path):
    pages = [
        f"<p>{generate_text(0)} jo@example.com",
        "<p>my password=hunter2!",
        generate_text(0),
        generate_text("item"),
    ]
    frame(spark, enumerate(pages), "doc_id bigint, html string").write.parquet(
        f"{tmp_path}/0"
    )
    tables = {
        "documents": [(0, generate_text(9), "xx", "web", 0)],
        "benchmark": [(0, generate_text("item"))],
    }
    data_dir = write_corpus(tmp_path, tables)
    vocabulary = str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    commands = [
        "extract-text {}",
        f"tag-languages {data_dir}/documents.parquet {{}}",
        f"filter-quality {{}} {data_dir}/labels.parquet",
        "redact-personal-data {}",
        "redact-secrets {}",
        "deduplicate --threshold 0.9 {}",
        f"decontaminate {{}} {data_dir}/benchmark.parquet",
        "shard --max-bytes 100 {}",
        f"tokenize {vocabulary} {{}}",
    ]
    for step, command in enumerate(commands):
        main(
            [*command.format(f"{data_dir}/{step}").split(), f"{data_dir}/{step + 1}"],
            JOBS,
        )

    decode = Tokenizer.from_file(vocabulary).decode
    result = (
        spark.read.parquet(f"{data_dir}/{len(commands)}").orderBy("doc_id").collect()
    )
    texts = [decode(np.frombuffer(row.tokens, "<u4").tolist()) for row in result]
    assert texts == [f"{generate_text(0)} [email]", "my [assign]!"]
