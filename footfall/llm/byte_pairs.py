"""Encode and decode text with a byte-level BPE vocabulary, matching the tokenizers library.

The encoder finds the longest tokens with Aho-Corasick and checks adjacent tokens against a table of
compatible pairs, which reproduces the exact merges in linear time. There is no shuffle, and only
the vocabulary is broadcast.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce

from footfall.llm.columns import map_texts
from footfall.llm.kernels.backtracking import (
    Decoder,
    Encoder,
    PairTable,
    RoundTrip,
    build_offset_table,
)
from footfall.llm.kernels.pieces import build_character_classes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE encoder and decoder backed by the broadcast lookup tables of one vocabulary."""

    tables: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a tokenizer JSON file from the driver's local disk; executors do not need the file.

        Defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Raises ``ValueError``
        if the file requires features beyond plain byte-level BPE.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
        return cls(spark.sparkContext.broadcast(_build_codec_tables(config)))

    def encode(self, text: Column | str) -> Column:
        """Encode the text as token ids; null or empty text gives an empty array.

        No special tokens are added, but any that appear literally in the text are mapped to their
        ids. Long texts are never truncated. As with any column expression, duplicate rows get equal
        values, an empty table stays empty, and other columns are ignored regardless of their names.
        """
        return map_texts(partial(Encoder, self.tables), "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens; a null array gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
        """
        make_decoder = partial(Decoder, self.tables)

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = make_decoder()
            for batch in batches:
                texts = [decode(row.values.drop_null().to_numpy()) for row in batch]
                yield pa.array(texts, pa.string())

        return arrow_udf(decode_batches, "string")(coalesce(ids, array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one step, returning ``tokens`` and the ``decoded`` text.

        The ids are packed as little-endian unsigned 32-bit integers, as training code expects.
        """
        kernel = partial(RoundTrip, self.tables)
        return map_texts(kernel, "struct<tokens: binary, decoded: string>", text)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and all(chr(symbol) in model["vocab"] for symbol in _build_symbol_to_byte_map())
    )


def _build_symbol_to_byte_map() -> dict[int, int]:
    """Map each vocabulary symbol to its byte; non-printable bytes use code points above U+00FF."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))


def _build_codec_tables(config: dict) -> dict:
    """Build the kernels' lookup tables as values executors can unpickle without this library."""
    vocab = config["model"]["vocab"]
    symbol_to_byte = _build_symbol_to_byte_map()
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    # The automaton tries branches in insertion order, so add frequent tokens first.
    tokens = sorted(
        vocab.keys() - special_tokens.keys(),
        key=lambda token: (len(token) == 1, vocab[token]),
    )
    id_to_latin1 = {vocab[token]: token.translate(symbol_to_byte) for token in tokens}
    merges, origins = _build_merge_tables(config["model"])

    reachable = {
        data: token_id
        for token_id, data in id_to_latin1.items()
        if len(data) == 1 or token_id in origins
    }
    # Add every token prefix as a key, so a match cannot end in a state without a value.
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    longest_prefix = {}
    for data, token_id in reachable.items():
        for end in range(1, len(data)):
            longest_prefix[token_id] = reachable.get(
                data[:end], longest_prefix.get(token_id)
            )
            automaton.add_word(data[:end], longest_prefix[token_id])
        automaton.add_word(data, token_id)
    automaton.make_automaton()

    id_to_bytes = {
        token_id: data.encode("latin-1") for token_id, data in id_to_latin1.items()
    }
    id_to_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    return build_offset_table(id_to_bytes) | {
        "automaton": automaton,
        "classes": build_character_classes(),
        "shorter": longest_prefix,
        "merges": merges,
        "origins": origins,
        "special": special_tokens,
    }


def _build_merge_tables(model: dict) -> tuple[dict, dict]:
    """Build the :class:`PairTable` arguments. Tokens unreachable by merging have no origin."""
    vocab = model["vocab"]
    merge_rules = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = {
        (vocab[left], vocab[right]): rank
        for rank, (left, right) in enumerate(merge_rules)
    }
    origins, merged_ids = {}, set()
    pair_table = PairTable(merges, origins)
    for rank, (left, right) in enumerate(merge_rules):
        merged_parts = {vocab[part] for part in (left, right) if len(part) > 1}
        if not merged_parts <= merged_ids:
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before that of its parts."
            )
        merged_ids.add(vocab[left + right])
        if merged_parts <= origins.keys() and pair_table.compatible(
            vocab[left], vocab[right], before=rank
        ):
            origins[vocab[left + right]] = rank, vocab[left], vocab[right]
    return merges, origins
