"""Tokenize text with the ``tokenizers`` library, caching the token ids of recurring pieces.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the splits.
Text can therefore be split at any guaranteed pre-tokenizer boundary, and concatenating the ids of
the pieces gives the ids of the full text. Other tokenizer types fall back to encoding whole texts.
"""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tokenizers

from storefront.llm.batches import lengths_to_offsets

# Together these limits keep the piece cache below about 200 MB.
_MAX_CACHED_PIECES = 1_300_000
_MAX_CACHED_BYTES = 48 * 2**20

_PIECES_PER_CALL = 256

# Byte class flags (non-whitespace, letter). A split is allowed where the left byte has the class
# that the right byte requires.
_SOLID, _LETTER = 1, 2


class PieceEncoder:
    """Encodes batches of texts with a tokenizer loaded from a JSON definition."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._may_cut = _uses_standard_pretokenizer(config)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        vocabulary = self._tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(vocabulary.values()))
        # Byte-level tokens use one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

        reserved_chars = set(
            "".join(token["content"] for token in config["added_tokens"])
        )
        left_flags = dict.fromkeys(string.digits + string.punctuation, _SOLID)
        self._offers = _build_byte_table(
            left_flags | dict.fromkeys(string.ascii_letters, _SOLID | _LETTER)
        )
        right_masks = dict.fromkeys(set(string.punctuation) - reserved_chars, _LETTER)
        self._asks = _build_byte_table(
            right_masks | dict.fromkeys(string.whitespace, _SOLID)
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if not self._may_cut:
            encoded = list(self._library_ids([text.decode() for text in texts], False))
            ids = np.fromiter(chain.from_iterable(encoded), self._id_type)
            return ids, lengths_to_offsets([len(token_ids) for token_ids in encoded])

        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_offsets = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()
        encoded_pieces = pa.array(self._piece_ids(pieces.dictionary), pa.large_binary())
        _, offsets, values = encoded_pieces.take(pieces.indices).buffers()
        id_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(split_offsets, text_offsets)
        ]
        id_offsets //= self._id_type.itemsize
        return np.frombuffer(values, self._id_type, id_offsets[-1]), id_offsets

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Find split offsets: whitespace after non-whitespace, and punctuation after a letter."""
        left_flags = np.frombuffer(data.translate(self._offers), np.uint8).copy()
        right_masks = np.frombuffer(data.translate(self._asks), np.uint8)
        # No character from U+00C0 to U+07FF is whitespace.
        lead_bytes = np.frombuffer(data, np.uint8)[:-1]
        left_flags[1:] |= (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = left_flags[:-1] & right_masks[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _piece_ids(self, distinct_pieces: pa.Array) -> list[bytes]:
        if (
            len(self._known) > _MAX_CACHED_PIECES
            or self._known_bytes > _MAX_CACHED_BYTES
        ):
            self._known, self._known_bytes = {}, 0
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        encoded_pieces = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(encoded_pieces) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_new([pieces[i] for i in cache_misses])
        ):
            encoded_pieces[i] = self._known[pieces[i]] = ids
        return encoded_pieces

    def _encode_new(self, pieces: list[bytes]) -> list[bytes]:
        texts = [piece.decode() for piece in pieces]
        batches = [
            texts[i : i + _PIECES_PER_CALL]
            for i in range(0, len(texts), _PIECES_PER_CALL)
        ]
        ids = np.fromiter(
            chain.from_iterable(self._library_ids(batches, True)), self._id_type
        )
        piece_offsets = lengths_to_offsets([len(piece) for piece in pieces])
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if piece_offsets[-1] != token_offsets[-1]:
            raise ValueError(
                "The tokenizer is byte-level but lacks a token for some byte"
            )
        packed = ids.tobytes()
        self._known_bytes += piece_offsets[-1] + len(packed)
        bounds = np.searchsorted(token_offsets, piece_offsets) * ids.itemsize
        return [packed[start:end] for start, end in pairwise(bounds.tolist())]

    def _library_ids(self, inputs: list, is_pretokenized: bool) -> Iterator[list[int]]:
        for sequence in inputs:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [sequence], is_pretokenized=is_pretokenized, add_special_tokens=False
            )
            yield encoding.ids


def _build_byte_table(values: dict[str, int]) -> bytes:
    return bytes(values.get(chr(byte), 0) for byte in range(256))


def _uses_standard_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(_is_context_independent, config["added_tokens"]))
    )


def _is_context_independent(added_token: dict) -> bool:
    """Return whether an added token matches the same way in a piece as in the full text."""
    depends_on_context = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return not depends_on_context and all(
        "!" <= char <= "~" for char in added_token["content"]
    )
