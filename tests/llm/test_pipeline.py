import hashlib
import subprocess
import sys
from functools import partial

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from footfall.llm import plans
from footfall.llm.kernels.anchors import AnchorScanner
from footfall.llm.kernels.compression import SizeMeter
from footfall.llm.kernels.darts import Sketcher
from footfall.llm.kernels.html_layout import PageRenderer
from footfall.llm.kernels.license_notices import LicenseScanner
from footfall.llm.kernels.tiling import SeedLister
from footfall.llm.personal_data import with_personal_data
from footfall.llm.tables import SCHEMAS, read_corpus_table
from footfall.scratch import materialize
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

PLANS = [
    plans.personal_data_spans,
    plans.quality_scores,
    plans.secret_spans,
    plans.document_shards,
    plans.near_duplicates,
    plans.exact_duplicates,
    plans.document_languages,
    plans.page_texts,
    plans.benchmark_contamination,
    plans.token_checksums,
    plans.document_licenses,
    corpus_pipeline.run,
]
SUMMARY_PLANS = [plans.whitened_embeddings, plans.top_collocations]
CLEAN_TEXTS = {n: generate_text(n) for n in range(100)}
LOW_QUALITY_TEXTS = {n: generate_text(n).replace(" ", "$$$ ") for n in range(100, 140)}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[0].capitalize(),
    201: CLEAN_TEXTS[1] + " and more",
    202: f"{generate_text(202)} {generate_text('item', 30)}",
    None: generate_text("no id"),
}
TEXTS = CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rows = [(doc_id, text, None, "web", None) for doc_id, text in TEXTS.items()]
    tables = {
        "documents": rows + rows[5:7],
        "labels": [(n, int(n in CLEAN_TEXTS), None) for n in range(10, 130)],
        "benchmark": [(1, generate_text("item", 30))],
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), tables)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus):
    docs = with_conflicting_columns(
        read_corpus_table(spark, corpus, "documents"), "score", "trip"
    )
    remaining_ids = set(TEXTS)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(LOW_QUALITY_TEXTS), {0}, {201}, {202}]
    ):
        filtered_df = stage(spark, docs, corpus)
        assert filtered_df.dtypes == docs.dtypes
        docs, remaining_ids = materialize(filtered_df), remaining_ids - dropped_ids
        assert {
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        } == remaining_ids
    assert corpus_pipeline.tokenize(spark, docs, corpus).count() == len(remaining_ids)


def test_each_stage_reads_long_texts_in_full_and_handles_duplicate_rows(spark, corpus):
    prefix = generate_text("opening", 20_000)
    suffixes = [
        generate_text(0, 200_000).replace(" ", "$$$ "),
        generate_text(1, 30_000),
        generate_text(1, 30_000) + " more",
        f"{generate_text(3, 30_000)} {generate_text('item', 30)}",
    ]
    rows = [
        (doc_id, f"{prefix} {suffix}") for doc_id, suffix in enumerate(suffixes)
    ] * 2
    docs = materialize(make_documents_with_ids(spark, rows))
    expected_ids_by_stage = [[1, 2, 3] * 2, [0, 1, 2, 3], [0, 1, 3], [0, 1, 2] * 2]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        assert_same_rows(stage(spark, docs, corpus).select("doc_id"), zip(expected_ids))
    checksums_df = corpus_pipeline.tokenize(spark, docs, corpus).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(
        checksums_df,
        [(n, hashlib.sha256(text.encode()).hexdigest()) for n, text in rows],
    )


def test_run_tokenizes_each_retained_document_once(spark, corpus):
    remaining_ids = TEXTS.keys() - {*LOW_QUALITY_TEXTS, 0, 201, 202}
    expected = [
        (doc_id, hashlib.sha256(TEXTS[doc_id].encode()).hexdigest())
        for doc_id in remaining_ids
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, corpus).select("doc_id", "decoded_sha256"), expected
    )


@pytest.mark.parametrize("plan", PLANS + SUMMARY_PLANS, ids=lambda plan: plan.__name__)
def test_empty_tables_give_empty_results(spark, tmp_path, plan):
    assert plan(spark, write_corpus(tmp_path, {})).collect() == []


@pytest.mark.parametrize("plan", PLANS + SUMMARY_PLANS, ids=lambda plan: plan.__name__)
def test_all_null_row_gives_one_row_or_empty_summary(spark, tmp_path, plan):
    tables = {
        name: [(None,) * len(schema.split(","))] for name, schema in SCHEMAS.items()
    }
    assert len(plan(spark, write_corpus(tmp_path, tables)).collect()) == (plan in PLANS)


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs = spark.sql("SELECT concat(string(X'FF'), 'a@b.c') AS text")
    assert collect_rows(with_personal_data(docs).select("spans.start")) == [([1],)]


def test_pickled_kernels_run_without_library_installed(tmp_path):
    factories = [
        AnchorScanner,
        PageRenderer,
        partial(Sketcher, 5, 2, 2),
        partial(SeedLister, 2),
    ]
    factories += [partial(SizeMeter, [(b"", b"")]), LicenseScanner]
    script = "import pickle, sys\nfor new in pickle.load(sys.stdin.buffer): new()(['<td>a@b.c d'])"
    payload = cloudpickle.dumps(factories)
    subprocess.run(
        [sys.executable, "-E", "-c", script], input=payload, cwd=tmp_path, check=True
    )
