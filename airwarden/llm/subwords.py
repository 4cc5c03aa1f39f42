"""Batch subword tokenization using a `tokenizers` definition file."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airwarden.llm.ragged import Ragged

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Limits for "plain" words, which take the tiktoken fast path: at most this many bytes in total,
# and at most two bytes per character.
_PLAIN_WORD_BYTES = 64
_FIRST_WIDE_LEAD_BYTE = 0xE0
_SEPARATOR = "\uffff"

# Each worker caches token ids for repeated words until the cached words reach this size.
_MAX_CACHE_BYTES = 5 * 2**20

_TEXTS_PER_CALL = 4096
_ID_LIST_TYPE = pa.large_list(pa.uint32())


@dataclass(frozen=True)
class Subwords:
    """A broadcast tokenizer and its end-of-document token id."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int | None = None
    ) -> "Subwords":
        """Load and broadcast a tokenizer file, by default `DEFAULT_FILE` in $TOKENIZER_DIR.

        `end_id` defaults to the last id in the vocabulary.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = file.read_text(encoding="utf-8")
        vocab_size = _get_encoder(definition).tokenizer.get_vocab_size()
        end_id = vocab_size - 1 if end_id is None else end_id
        return cls(
            spark.sparkContext.broadcast(definition),
            max(vocab_size, end_id + 1),
            end_id,
        )

    @property
    def dtype(self) -> np.dtype:
        """Little-endian uint16 if every token id fits, otherwise uint32."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> Ragged:
        """Tokenize each text and append `end_id`. No other special tokens are added."""
        ids = _get_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(
            ids.values.astype(self.dtype), ids.bounds[1:], self.end_id
        )
        return Ragged(terminated_ids, ids.bounds + np.arange(len(ids.bounds)))

    def by_spelling(self) -> np.ndarray:
        """Return all token ids, sorted lexicographically by token string."""
        id_to_token = _get_encoder(self.definition.value).tokenizer.id_to_token
        return np.array(
            sorted(range(self.size), key=lambda id_: id_to_token(id_) or "")
        )


class _Encoder:
    """Tokenizer wrapper with identical output and a fast path for standard byte-level BPE.

    Byte-level BPE never merges across word boundaries, so each distinct word is encoded once per
    batch and repeated words are cached for later batches. Plain words are encoded with tiktoken,
    which applies the same merges.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(self.tokenizer.to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _ID_LIST_TYPE)
        self._separator_id = self.tokenizer.get_vocab_size()
        ranks = _byte_level_ranks(config)
        self._merger = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self._separator_id},
        )

    def encode(self, texts: pa.Array) -> Ragged:
        content = Ragged.from_bytes(texts)
        is_boundary = np.zeros(len(content.values) + 1, bool)
        if self._merger:
            is_boundary[2:-1] = _find_word_boundaries(content.values)
        is_boundary[content.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = Ragged(content.values, word_bounds).to_bytes().dictionary_encode()
        codes = words.indices.to_numpy()
        id_lists, list_indices = self._ids_of(words.dictionary, codes)
        ids = id_lists.take(list_indices.take(codes))
        bounds = ids.offsets.to_numpy()[np.searchsorted(word_bounds, content.bounds)]
        return Ragged(ids.values.to_numpy(), bounds)

    def _ids_of(
        self, words: pa.Array, codes: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return token id lists and the index of each distinct word's list, updating the cache."""
        word_indices = pc.index_in(self._known_words, words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        is_plain = self._is_plain(words.take(misses))
        plain = misses[is_plain]
        fallback = misses[~is_plain]
        encoded = self._merge(words.take(plain)), self._ask(words.take(fallback))
        id_lists = pa.concat_arrays(
            [self._known_ids.filter(word_indices.is_valid()), *encoded]
        )
        indices = np.empty(len(words), np.int32)
        indices[np.concatenate([hits, plain, fallback])] = np.arange(len(words))
        if self._known_words.nbytes < _MAX_CACHE_BYTES:
            repeated = misses[np.bincount(codes)[misses] > 1]
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(repeated)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, id_lists.take(indices[repeated])]
            )
        return id_lists, indices

    def _is_plain(self, words: pa.Array) -> np.ndarray:
        if not self._merger:
            return np.zeros(len(words), bool)
        utf8 = Ragged.from_bytes(words)
        is_plain = utf8.lengths <= _PLAIN_WORD_BYTES
        is_plain &= (
            np.maximum.reduceat(utf8.values, utf8.bounds[:-1]) < _FIRST_WIDE_LEAD_BYTE
        )
        for token in self._added:
            is_plain &= ~np.asarray(pc.match_substring(words, token))
        return is_plain

    def _merge(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], _ID_LIST_TYPE)
        word_list = pa.LargeListArray.from_arrays([0, len(words)], words)
        text = pc.binary_join(word_list, pa.scalar(_SEPARATOR.encode(), words.type))[
            0
        ].as_py()
        ids = self._merger.encode_to_numpy(
            text.decode(errors="replace"), allowed_special="all"
        )
        ends = np.append(np.flatnonzero(ids == self._separator_id), len(ids))
        bounds = np.append(0, ends - np.arange(len(words)))
        return pa.LargeListArray.from_arrays(bounds, ids[ids != self._separator_id])

    def _ask(self, words: pa.Array) -> pa.Array:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(words), _TEXTS_PER_CALL):
            batch = words.slice(start, _TEXTS_PER_CALL).to_pylist()
            texts = [word.decode(errors="replace") for word in batch]
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            chunks.append(
                pa.array([encoding.ids for encoding in encoded], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return tiktoken ranks for standard byte-level BPE with ids in merge order, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    unsupported = (
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(token["rstrip"] or token["single_word"] for token in added_tokens),
        *(token["content"].split() != [token["content"]] for token in added_tokens),
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    # The file encodes printable bytes as themselves and the rest as characters starting at U+0100.
    char_to_byte = {
        chr(byte): byte for byte in range(0x21, 0x100) if chr(byte).isprintable()
    }
    unprintable = sorted(set(range(0x100)) - set(char_to_byte.values()))
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(unprintable)}
    ids = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    if not char_to_byte.keys() <= ids.keys() or any(
        ids[a] >= ids[b] for a, b in pairwise(merged)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): ids[token]
        for token in (*char_to_byte, *merged)
    }


def _find_word_boundaries(utf8: np.ndarray) -> np.ndarray:
    """Return a mask over `utf8[2:]` of spaces and newlines that follow known non-whitespace.

    Only printable ASCII and two-byte characters from U+00C0 up count as known non-whitespace. The
    text is never split after any other character.
    """
    lead = utf8[:-2]
    prev = utf8[1:-1]
    current = utf8[2:]
    after_word = ((prev > 0x20) & (prev < 0x7F)) | (
        (lead >= 0xC3) & (lead < _FIRST_WIDE_LEAD_BYTE)
    )
    return after_word & ((current == 0x20) | (current == 0x0A))
