"""Token ids of many texts at once, from a tokenizer file of the ``tokenizers`` library.

A byte-level BPE never merges across the point where white space follows other text. Texts are cut there into pieces,
only pieces that were not seen before go through the library, and the ids of the others are copied. That gives the
library's own ids several times faster. Any other kind of tokenizer gets the whole texts.
"""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallylake.llm.batches import utf8_bytes

CACHED_PIECES = 1_000_000
PIECES_PER_CALL = 256
STRINGS_PER_BATCH = 64


def _splits_at_white_space(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in definition.get("added_tokens", ())
        )
    )


def _find_split_boundaries(data: np.ndarray) -> np.ndarray:
    """Whether, before each byte and after the last, ASCII white space follows a character that surely is none."""
    after_solid = np.zeros(len(data) + 1, bool)
    after_solid[1:] = (data > 0x20) & (data < 0x7F)
    # Unicode's other spaces all begin with the byte C2, E1, E2 or E3.
    after_solid[2:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    after_solid[3:] |= (data[:-2] == 0xE0) | (data[:-2] > 0xE3) & (data[:-2] < 0xF0)
    after_solid[:-1] &= (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    return after_solid


class TextEncoder:
    """Encodes without special tokens, truncation or padding. Each task makes its own."""

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _splits_at_white_space(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[number] = len(token.content.encode())
        self._pieces = pa.array([], pa.large_binary())
        self._piece_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that are not null, end to end, and how many each text has."""
        if not self._by_piece:
            return self._through_library(texts.to_pylist())
        data, offsets = utf8_bytes(texts)
        is_cut = _find_split_boundaries(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(cuts) - 1,
            [None, pa.py_buffer(cuts), pa.py_buffer(data)],
        )
        known = len(self._pieces)
        coded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(coded.dictionary[known:])]
        )
        found = piece_ids.take(coded.indices[known:])
        # Frequent pieces are met early, so a full cache keeps its oldest.
        self._pieces, self._piece_ids = (
            coded.dictionary[:CACHED_PIECES],
            piece_ids[:CACHED_PIECES],
        )
        return found.values.to_numpy(), np.diff(
            found.offsets.to_numpy()[np.searchsorted(cuts, offsets)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Pieces are joined wherever they would be cut again, and told apart by the bytes of their tokens."""
        data, offsets = utf8_bytes(pieces)
        apart = ~_find_split_boundaries(data)[offsets]
        apart[::PIECES_PER_CALL] = apart[-1] = True
        joined = [
            data[start:stop].tobytes().decode()
            for start, stop in pairwise(offsets[apart])
        ]
        ids, _ = self._through_library(joined)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )

    def _through_library(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                strings[start : start + STRINGS_PER_BATCH], add_special_tokens=False
            )
            for start in range(0, len(strings), STRINGS_PER_BATCH)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array(
            list(map(len, ids)), np.int64
        )
