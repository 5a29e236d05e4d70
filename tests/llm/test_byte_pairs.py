import hashlib
import json
import os
import random
import struct
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import plans
from footfall.llm.byte_pairs import DEFAULT_VOCABULARY, BytePairCodec
from footfall.llm.kernels.backtracking import Encoder
from footfall.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.load(spark)


@pytest.fixture(scope="module")
def encoder(codec):
    return Encoder(codec.tables)


def assert_same_ids(encoder, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in encoder(texts)] == expected


FRAGMENTS = [
    *" \n\0\x1c\x85'stmd",
    "  ",
    *"'s 're 'v 'l 'll 'LL e the aa 00 == <|endoftext|> <|".split(),
]


@settings(max_examples=500)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=20).map(
        "".join
    )
)
def test_token_ids_match_tokenizers_library(encoder, library, text):
    assert_same_ids(encoder, library, [text])


def test_token_ids_match_across_all_unicode_planes(encoder, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000, 3),
        *range(0x40000, sys.maxunicode, 997),
    ]
    assert_same_ids(
        encoder, library, ["".join(f"{chr(code)}'s " for code in code_points)]
    )


def test_long_pretokens_encode_in_linear_time(encoder, library):
    letters = "".join(random.Random(0).choices("abcdefgh", k=100_000))
    assert_same_ids(encoder, library, [letters, *(char * 20_001 for char in "a-= 0語")])


@pytest.mark.parametrize("seed", range(10))
def test_encoder_respects_arbitrary_merge_order(spark, vocabulary, tmp_path, seed):
    # Generate random merges: a small alphabet produces many conflicts and unreachable tokens.
    rng = random.Random(seed)
    config = json.loads(vocabulary.read_text())
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    vocab = tokens[2:] + [
        token for token in config["model"]["vocab"] if len(token) == 1
    ]
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(vocab)},
        "merges": merges,
    }
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(500)]
    encoder = Encoder(BytePairCodec.load(spark, str(path)).tables)
    assert_same_ids(encoder, Tokenizer.from_file(str(path)), texts)


def test_edge_case_rows_round_trip(spark, codec, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "a<|endoftext|> é😀\0"),
        (3, " x"),
        (3, " x"),
        (4, generate_text(4, 100_000)),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows), "ids")
    encoded_df = docs.withColumn("ids", codec.encode("text"))
    expected = [(n, library.encode(text or "").ids, text or "") for n, text in rows]
    assert_same_rows(encoded_df.select("doc_id", "ids", codec.decode("ids")), expected)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, codec, library):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(upper_bound) for _ in range(20)]
        for upper_bound in [256, 60_000] * 50
    ]
    df = spark.createDataFrame(
        enumerate(arrays + [None, [None, -1, 64]]), "n int, ids array<int>"
    )
    expected = [
        library.decode(array, skip_special_tokens=False) for array in arrays
    ] + ["", "a"]
    assert_same_rows(df.select("n", codec.decode("ids")), enumerate(expected))


def test_load_rejects_unsupported_tokenizer(spark, vocabulary):
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec.load(spark, str(vocabulary.with_name("word_bpe_49k.json")))


def test_plan_returns_token_id_and_text_checksums(spark, sample_tables, library):
    expected = []
    for doc_id, text, *_ in collect_rows(
        read_corpus_table(spark, sample_tables, "documents")
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        checksums = (
            hashlib.sha256(data)
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append(
            (doc_id, len(ids), *(checksum.hexdigest() for checksum in checksums))
        )
    assert_same_rows(plans.token_checksums(spark, sample_tables), expected)
