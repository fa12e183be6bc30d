"""Utilities for broadcasting a `tokenizers` file to executors and encoding large batches of text."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from pricelake.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    split_spans_by_size,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 * 2**20

_BYTES_PER_CALL = 2**13
_WORDS_PER_STRING = 32
_WORDS_PER_LOOKUP = 2**16


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON config with truncation, padding and post-processing disabled.

    Executors do not need a copy of the file. `path` defaults to `DEFAULT_TOKENIZER` in the directory given by the
    `TOKENIZER_DIR` environment variable.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    config = json.loads(file.read_bytes()) | {
        "truncation": None,
        "padding": None,
        "post_processor": None,
    }
    return spark.sparkContext.broadcast(json.dumps(config))


def load_tokenizer(broadcast_config: Broadcast) -> Tokenizer:
    """Load the tokenizer inside a task. Parallelism is off by default, since Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(broadcast_config.value)


def encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text.

    The ids match `tokenizer.encode` without special tokens. If tokens cannot cross word boundaries, each distinct
    word in the batch is encoded only once, which saves most of the work.
    """
    if not _respects_word_boundaries(tokenizer):
        return _encode_each(tokenizer, texts)
    words, text_offsets = _split_into_words(texts)
    dict_token_ids, dict_offsets = _encode_words(tokenizer, words.dictionary)
    dict_lengths = np.diff(dict_offsets).astype(np.int32)

    word_indices = words.indices.to_numpy()
    offsets = np.zeros(len(word_indices) + 1, np.int32)
    np.cumsum(dict_lengths[word_indices], dtype=np.int32, out=offsets[1:])
    ids = np.empty(offsets[-1], "<u4")
    for start in range(0, len(word_indices), _WORDS_PER_LOOKUP):
        batch = word_indices[start : start + _WORDS_PER_LOOKUP]
        ids[offsets[start] : offsets[start + len(batch)]] = dict_token_ids[
            concat_ranges(dict_offsets[batch], dict_lengths[batch])
        ]
    return ids, offsets[text_offsets].astype(np.int64)


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the word offsets that delimit each text."""
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = _find_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = to_binary_array(data, boundaries).dictionary_encode()
    pa.default_memory_pool().release_unused()
    return words, np.searchsorted(boundaries, offsets.astype(np.int32))


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words. To reduce per-string overhead, concatenate those the tokenizer is guaranteed to split again."""
    data, offsets = to_bytes_and_offsets(words)
    split_mask = ~_find_word_boundaries(data)[offsets]
    split_mask[::_WORDS_PER_STRING] = True
    ids, _ = _encode_each(tokenizer, to_binary_array(data, offsets[split_mask]))

    # A byte-level token has one character per byte.
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_bytes = np.zeros(max(sizes) + 1, np.int32)
    token_bytes[list(sizes)] = list(sizes.values())
    return ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)


def _encode_each(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [np.empty(0, "<u4")], []
    for start, stop in split_spans_by_size(
        to_bytes_and_offsets(texts)[1], _BYTES_PER_CALL
    ):
        batch = texts[start:stop].cast(pa.string()).to_pylist()
        encoded = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
        lengths.extend(map(len, encoded))
    return np.concatenate(ids), lengths_to_offsets(lengths)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions in UTF-8 text where the byte-level pre-tokenizer splits regardless of wider context.

    These are before a space that follows a visible character, and before a comma or period that follows
    a lowercase ASCII letter. No two-byte character from U+00C0 onward is whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    lead, prev, curr = data[:-2], data[1:-1], data[2:]
    is_boundary[2:-1] = (prev > 0x20) & (prev < 0x7F)
    is_boundary[2:-1] |= (lead >= 0xC3) & (lead <= 0xDF)
    is_boundary[2:-1] &= curr == ord(" ")
    is_boundary[2:-1] |= (
        ((curr == ord(",")) | (curr == ord(".")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    return is_boundary


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check for a plain, lossless byte-level BPE whose tokens never cross a boundary from `_find_word_boundaries`."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    is_plain_bpe = isinstance(model, BPE) and not (
        model.continuing_subword_prefix or model.end_of_word_suffix
    )
    has_all_bytes = all(
        tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
    )
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    may_cross_boundary = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(" ,.")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_plain_bpe
        and has_all_bytes
        and is_plain_byte_level
        and tokenizer.normalizer is None
        and not may_cross_boundary
    )
