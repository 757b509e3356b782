"""Corpus-scale byte-pair encoding and decoding, with merges vectorized across words.

Each chunk of texts is pre-tokenized into words, and each distinct word is encoded once. The symbols of all
words are stored in one flat array. On each iteration every word merges its lowest-ranked pair, new pairs are
ranked by binary search over the sorted pair keys, and finished words are removed. No shuffle is required.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payloom.llm.arrays import (
    ArrowColumn,
    RaggedArray,
    lookup_sorted,
    lengths_to_offsets,
    run_bounds,
    sliding_byte_windows,
)
from payloom.llm.batches import Columns, compute_columns
from payloom.llm.pretokenizer import PreTokenizer

_NO_MERGE = np.iinfo(np.int32).max

# Larger chunks have a higher proportion of duplicate words, which are only encoded once.
_ENCODE_CHUNK_BYTES = 2 << 20

# Optional output columns of `encode_documents`, in addition to the token count.
_OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "string"}


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class BytePairCodec:
    """An array-backed byte-level BPE vocabulary, small enough to be serialized with each task."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: RaggedArray
    # Indexed by byte bigram: True if the bigram does not occur in any token.
    never_joined: np.ndarray
    special_ids: dict[bytes, int]
    splitter: PreTokenizer = field(default_factory=PreTokenizer)

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a `tokenizers` JSON file, ignoring its truncation, padding and template settings."""
        spec = json.loads(Path(path or default_tokenizer_file()).read_text("utf-8"))
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        byte_to_char = _bytes_to_unicode()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_to_char)}
        id_to_bytes = {token_id: token for token, token_id in special_ids.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        token_bytes = RaggedArray.of_bytes(
            pa.array([id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)])
        )
        token_bigrams = sliding_byte_windows(token_bytes.values, "<u2")[:-1][
            np.diff(token_bytes.owners()) == 0
        ]
        return cls(
            byte_ids=np.array([vocab[char] for char in byte_to_char], np.int32),
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            spellings=token_bytes,
            never_joined=np.bincount(token_bigrams, minlength=1 << 16) == 0,
            special_ids=special_ids,
        )

    def encode(self, texts: ArrowColumn) -> RaggedArray:
        """Encode each text as token ids. Special tokens found in the text map to their own ids."""
        texts = RaggedArray.of_bytes(texts)
        special_spans = self._special_spans(texts)
        segment_offsets = np.union1d(texts.bounds, np.array(special_spans, np.int64))
        is_word_start = self.splitter.word_starts(
            RaggedArray(texts.values, segment_offsets)
        )
        # Splitting where no merge is possible gives the same tokens in far fewer iterations on long words.
        is_word_start[1:] |= self.never_joined[
            sliding_byte_windows(texts.values, "<u2")
        ]
        for start, stop in special_spans:
            is_word_start[start + 1 : stop] = False
        word_offsets = np.flatnonzero(is_word_start)

        words = RaggedArray(texts.values, word_offsets).to_binary().dictionary_encode()
        tokens = self._merge(RaggedArray.of_bytes(words.dictionary))
        word_ids = words.indices.to_numpy()
        for token, token_id in self.special_ids.items() if special_spans else ():
            word_ids = np.where(
                word_ids == words.dictionary.index(token).as_py(), len(tokens), word_ids
            )
            values = np.append(tokens.values, np.int32(token_id))
            tokens = RaggedArray(values, np.append(tokens.bounds, len(values)))
        return tokens.take(word_ids).joined(np.searchsorted(word_offsets, texts.bounds))

    def decode(self, tokens: RaggedArray) -> list[str]:
        """Decode each row of ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        in_vocab = (tokens.values >= 0) & (tokens.values < len(self.spellings))
        token_bytes = self.spellings.take(tokens.values[in_vocab].astype(np.int64))
        texts = token_bytes.joined(lengths_to_offsets(in_vocab)[tokens.bounds])
        return [text.tobytes().decode(errors="replace") for text in texts]

    def _special_spans(self, texts: RaggedArray) -> list[tuple[int, int]]:
        data = texts.values.tobytes()
        present_tokens = [token for token in self.special_ids if token in data]
        if not present_tokens:
            return []
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
        )
        return [
            match.span()
            for bounds in pairwise(texts.bounds)
            for match in pattern.finditer(data, *bounds)
        ]

    def _merge(self, words: RaggedArray) -> RaggedArray:
        """Apply BPE merges and return the token ids of each word. Words must be non-empty."""
        symbols = self.byte_ids[words.values]
        lengths = words.lengths
        positions = np.arange(len(symbols), dtype=np.int32)
        tokens = np.full(len(symbols), -1, np.int32)
        # Cache the rank of the pair starting at each symbol; `stale` marks ranks that need a new lookup.
        ranks = np.empty(len(symbols), np.int32)
        stale = np.ones(len(symbols), bool)
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            stale[offsets[1:] - 1], ranks[offsets[1:] - 1] = False, _NO_MERGE
            pair_idx = np.flatnonzero(stale)
            pairs = symbols[pair_idx].astype(np.int64) << 32 | symbols[pair_idx + 1]
            ranks[pair_idx] = lookup_sorted(
                self.pair_keys, self.pair_ranks, pairs, _NO_MERGE
            )

            word_min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            min_ranks = np.repeat(word_min_ranks, lengths)
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]] = symbols[finished]

            pair_idx = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[pair_idx] = self.merged_ids[ranks[pair_idx]]
            is_active[pair_idx + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[pair_idx] = True
            lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int64)[
                word_min_ranks != _NO_MERGE
            ]
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            ranks = ranks[active]
            stale = stale[active]
            stale[:-1] |= stale[1:]
        return RaggedArray(
            tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[words.bounds]
        )


def encode_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    outputs: Sequence[str] = ("token_ids",),
    *,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, the `carry` columns, `n_tokens` and the requested `outputs`.

    Supported outputs are `token_ids` (an array), `packed_ids` (the ids as little-endian uint32) and `decoded`
    (the ids decoded back to text). Null text is treated as empty and has no tokens. Each row is encoded
    independently and without truncation, including duplicates and rows with a null id. Equal pairs merge
    leftmost first. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokens = codec.encode(batch["text"])
        output_builders = {
            "token_ids": tokens.to_lists,
            "packed_ids": lambda: RaggedArray(
                tokens.values.astype("<u4"), tokens.bounds
            ).to_binary(),
            "decoded": lambda: codec.decode(tokens),
        }
        return {
            "n_tokens": tokens.lengths,
            **{name: output_builders[name]() for name in outputs},
        }

    schema = ", ".join(
        ["n_tokens long", *(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)]
    )
    keep_cols = ["doc_id", *carry]
    texts_df = documents.select(*dict.fromkeys([*keep_cols, "text"]))
    return compute_columns(
        texts_df,
        encode_batch,
        schema,
        keep=keep_cols,
        portion_bytes=_ENCODE_CHUNK_BYTES,
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids`, returning `doc_id` and `text`. Null and unknown ids are skipped; no ids yields ''."""
    return compute_columns(
        encoded_df.select("doc_id", "token_ids"),
        lambda batch: {"text": codec.decode(RaggedArray.of_lists(batch["token_ids"]))},
        "text string",
        sized_by="token_ids",
    )


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the first."""
    run_offsets = run_bounds(starts - np.arange(len(starts)))
    index_in_run = np.arange(len(starts)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    return starts[(index_in_run & 1) == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible bytes to themselves, the rest to U+0100 and up."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(unused_code_points))
        for b in range(256)
    ]


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or spec["normalizer"]
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normaliser, prefixes, suffixes or dropout is supported"
        )
