"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from foldwise.functions.arrays import chunk_slices
from foldwise.llm.corpus import slice_texts
from foldwise.llm.words import (
    sizes_to_bounds,
    group_indices,
    pack_binary,
    range_hashes,
    unpack_binary,
)

TOKEN_DTYPE = np.dtype("<u4")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
PUNCTUATION = '.,;:!?*#$%&)"'
AT_FIRST, AT_SECOND = 1, 2
REMEMBERED_BYTES = 24 << 20


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer, located via the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _token_boundary_table(definition: dict) -> np.ndarray | None:
    """Build a lookup table of the byte pairs ``[first, second]`` that always start a token in plain byte-level BPE.

    A token starts at the first byte if it is a space or newline before a word, and at the second if it is
    punctuation after a letter. Return None for other tokenizers, which have no known boundaries.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    delimiters = {*PUNCTUATION, " ", "\n"}
    spans_boundary = (
        token["lstrip"] or token["rstrip"] or delimiters.intersection(token["content"])
        for token in added_tokens
    )
    if definition.get("normalizer") or any(spans_boundary):
        return None
    table = np.zeros((256, 256), np.uint8)
    non_word_bytes = [
        *UNICODE_SPACE_LEAD_BYTES,
        *(token["content"].encode()[0] for token in added_tokens),
    ]
    table[
        np.ix_(list(b" \n"), np.setdiff1d(np.arange(ord("!"), 256), non_word_bytes))
    ] = AT_FIRST
    table[np.ix_(list(string.ascii_letters.encode()), list(PUNCTUATION.encode()))] = (
        AT_SECOND
    )
    return table


class _WordCache:
    """Caches token ids per word, indexed by sorted word hashes. Evicts the newer half of its entries when full."""

    def __init__(self):
        self.words = self.ids = pa.array([b""], pa.large_binary())
        self.hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self.places = np.zeros(1, np.int32)

    def recall(
        self, words: pa.Array, encode_words: Callable[[pa.Array], Iterator[pa.Array]]
    ) -> pa.Array:
        """Return the token ids of each word, calling ``encode_words`` on cache misses. ``words`` must be distinct."""
        if self.words.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            num_retained = len(self.words) // 2
            self.words, self.ids = self.words[:num_retained], self.ids[:num_retained]
            self.hashes, self.places = (
                self.hashes[self.places < num_retained],
                self.places[self.places < num_retained],
            )
        data, bounds = unpack_binary(words)
        hashes = range_hashes(data, bounds[:-1], bounds[1:])
        order = hashes.argsort()
        hashes, words = hashes[order], words.take(order)
        slots = self.hashes.searchsorted(hashes)
        cache_idx = self.places[slots]
        is_miss = pc.not_equal(self.words.take(cache_idx), words).to_numpy(
            zero_copy_only=False
        )
        cache_idx[is_miss] = len(self.words) + np.arange(np.count_nonzero(is_miss))
        self.ids = pa.concat_arrays([self.ids, *encode_words(words.filter(is_miss))])
        self.words = pa.concat_arrays([self.words, words.filter(is_miss)])
        self.hashes = np.insert(self.hashes, slots[is_miss], hashes[is_miss])
        self.places = np.insert(self.places, slots[is_miss], cache_idx[is_miss])
        pa.default_memory_pool().release_unused()
        cache_idx[order] = cache_idx.copy()
        return self.ids.take(cache_idx)


class Encoder:
    """Produces the same ids as the wrapped tokenizer. With byte-level BPE, results are cached per distinct word."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = _token_boundary_table(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.memory = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text."""
        if self.cuts is None:
            ids_per_text = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), sizes_to_bounds(
                [len(ids) for ids in ids_per_text]
            )
        data, text_bounds = unpack_binary(texts)
        boundary_flags = np.zeros(len(data) + 2, np.uint8)
        boundary_flags[1:-2] = self.cuts.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        boundary_flags[text_bounds] = AT_SECOND
        word_bounds = np.flatnonzero(
            (boundary_flags[1:] == AT_FIRST) | (boundary_flags[:-1] == AT_SECOND)
        )
        words = pack_binary(data, word_bounds).dictionary_encode()
        ids, bounds = unpack_binary(
            self.memory.recall(words.dictionary, self._ids_by_word).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            bounds[np.searchsorted(word_bounds, text_bounds)] // TOKEN_DTYPE.itemsize,
        )

    def _ids(self, text: str | list[str]) -> np.ndarray:
        is_pretokenized = isinstance(text, list)
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)

    def _ids_by_word(self, words: pa.Array) -> Iterator[pa.Array]:
        for chunk in chunk_slices(len(words), 512):
            ids = self._ids(
                words[chunk]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            yield pack_binary(
                ids,
                np.searchsorted(
                    sizes_to_bounds(self.token_bytes[ids]),
                    unpack_binary(words[chunk])[1],
                ),
            )


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length``, ``ids`` (little-endian uint32).

    Each document is encoded as its token ids followed by ``eos_id``. Documents longer than ``capacity`` are split into
    pieces of that length, of which the first may be shorter. A null or empty text yields only ``eos_id``. Invalid
    UTF-8 bytes become replacement characters. Rows are processed independently, including those with a null or
    duplicate id, and other columns are ignored. The tokenizer file is read on the driver and broadcast to executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batch(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
        ids, bounds = encoder.encode(batch["text"])
        ids = np.insert(ids, bounds[1:], eos_id)
        sizes = np.diff(bounds) + 1
        piece_bounds = sizes_to_bounds(-(-sizes // capacity))
        doc_idx = group_indices(piece_bounds)
        piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
        stop = ((sizes - 1) % capacity + 1)[doc_idx] + piece_idx * capacity
        length = np.minimum(stop, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": stop - length,
                "length": length,
                "ids": pack_binary(ids, sizes_to_bounds(length)).cast(pa.binary()),
            }
        )

    def tokenize_partition(batches):
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = broadcast.value["encoder"] = broadcast.value.get(
            "encoder"
        ) or Encoder(broadcast.value["definition"])
        return (
            tokenize_batch(batch[rows], encoder)
            for batch in batches
            for rows in slice_texts(batch["text"])
        )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
