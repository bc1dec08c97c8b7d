"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) with escapes, vectorised over blocks.

The top four bits of a 64-bit word select how many ids are packed into the other 60, starting from the lowest bits. An
all-ones slot is an escape: its id is stored in the block's escape list, so one large id need not widen adjacent slots.
Each block holds ``BLOCK_IDS`` ids, and the last block is zero-padded. A block stores its code words followed by its
escapes, padded to a word boundary. Blocks are independent, so any range can be decoded at once from their offsets.
"""

from __future__ import annotations

import numpy as np

from tallylake.llm.batches import concat_ranges, start_offsets

# Ids per word and bits per id for each of the 16 selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

SELECTOR_SHIFT = np.uint64(60)
WORD_DTYPE = np.dtype("<u8")
BLOCK_IDS = 2048

# Block index entry: start offset, number of code words and number of words used by escapes.
BLOCK_DTYPE = np.dtype(
    [("offset", "<i8"), ("code_words", "<i4"), ("escape_words", "<i4")]
)

# A block's last word may extend past the end of the block into zero padding.
_PADDED_BLOCK_LENGTH = BLOCK_IDS + int(COUNTS.max())

# Costs are in units of 1/32 bit per id, with the selector in the low four bits. The highest cost fits in 16 bits.
_COST_SCALE = 32
_INFEASIBLE_COST = 60_000


def _choose_selectors(ids: np.ndarray, escape_bits: int) -> np.ndarray:
    """For each possible word start, return the selector that uses the fewest bits per id, including escapes."""
    min_cost = np.full(len(ids), np.iinfo(np.uint16).max, np.uint16)
    # A word holds fewer than 256 ids, so differences of these prefix sums are correct despite uint8 wraparound.
    cumulative_escapes = np.zeros(len(ids) + 1, np.uint8)
    for selector, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        np.cumsum(
            (ids >= max(2**bits - 1, 1)).view(np.uint8),
            dtype=np.uint8,
            out=cumulative_escapes[1:],
        )
        escape_counts = cumulative_escapes[count:] - cumulative_escapes[:-count]
        if bits:
            cost = escape_counts * np.uint16(
                -(-escape_bits * _COST_SCALE // count) << 4
            )
        else:
            cost = (escape_counts > 0) * np.uint16(_INFEASIBLE_COST)
        cost += np.uint16(64 * _COST_SCALE // count << 4 | selector)
        np.minimum(min_cost[: len(cost)], cost, out=min_cost[: len(cost)])
    return (min_cost & 15).astype(np.uint8)


def _word_starts(selectors: np.ndarray, num_blocks: int) -> np.ndarray:
    """Return the start position of each code word, advancing through all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(num_blocks) * _PADDED_BLOCK_LENGTH
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[positions % _PADDED_BLOCK_LENGTH < BLOCK_IDS]
    return np.flatnonzero(is_start)


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Return a selector's slot indices and bit shifts as column vectors, along with the slot bitmask."""
    slot_indices = np.arange(COUNTS[selector])[:, None]
    return (
        slot_indices,
        (slot_indices * BITS[selector]).astype(np.uint64),
        np.uint64(2 ** int(BITS[selector]) - 1),
    )


def _escape_positions(
    blocks: np.ndarray, escape_counts: np.ndarray, escape_type: np.dtype
) -> np.ndarray:
    return concat_ranges(
        (blocks["offset"] + blocks["code_words"])
        * (WORD_DTYPE.itemsize // escape_type.itemsize),
        escape_counts,
    )


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint16 or uint32 ids into words and one ``BLOCK_DTYPE`` entry per block. Escapes keep the input dtype."""
    blocks = np.zeros(-(-len(ids) // BLOCK_IDS), BLOCK_DTYPE)
    # Pad blocks with the maximum id while choosing selectors; zeros would favour words that extend into the padding.
    block_matrix = np.full(
        (len(blocks), _PADDED_BLOCK_LENGTH), np.iinfo(ids.dtype).max, ids.dtype
    )
    block_matrix[:, :BLOCK_IDS] = np.pad(ids, (0, -len(ids) % BLOCK_IDS)).reshape(
        -1, BLOCK_IDS
    )
    padded = block_matrix.ravel()
    selectors = _choose_selectors(padded, 8 * ids.itemsize)
    block_matrix[:, BLOCK_IDS:] = 0
    starts = _word_starts(selectors, len(blocks))
    word_selectors = selectors[starts]
    code_words = word_selectors.astype(np.uint64) << SELECTOR_SHIFT
    is_escaped = np.zeros(len(padded), bool)
    for selector in np.flatnonzero(
        np.bincount(word_selectors, minlength=len(BITS)) * BITS
    ):
        word_indices = np.flatnonzero(word_selectors == selector)
        slot_indices, shifts, mask = _slot_layout(selector)
        positions = starts[word_indices] + slot_indices
        slots = np.minimum(padded[positions], mask)
        is_escaped[positions[slots == mask]] = True
        code_words[word_indices] |= np.bitwise_or.reduce(slots << shifts)

    escape_counts = np.count_nonzero(is_escaped.reshape(block_matrix.shape), axis=1)
    blocks["code_words"] = np.bincount(
        starts // _PADDED_BLOCK_LENGTH, minlength=len(blocks)
    )
    blocks["escape_words"] = -(-escape_counts * ids.itemsize // WORD_DTYPE.itemsize)
    block_sizes = blocks["code_words"] + blocks["escape_words"]
    blocks["offset"] = start_offsets(block_sizes)
    words = np.zeros(block_sizes.sum(), WORD_DTYPE)
    words[concat_ranges(blocks["offset"], blocks["code_words"])] = code_words
    words.view(ids.dtype)[_escape_positions(blocks, escape_counts, ids.dtype)] = padded[
        is_escaped
    ]
    return words, blocks


def decode(words: np.ndarray, blocks: np.ndarray, id_type: np.dtype) -> np.ndarray:
    """Decode ``BLOCK_IDS`` ids from each block. Block offsets are relative to the start of ``words``."""
    code_words = words[concat_ranges(blocks["offset"], blocks["code_words"])]
    word_selectors = (code_words >> SELECTOR_SHIFT).astype(np.intp)
    id_offsets = start_offsets(COUNTS[word_selectors])
    padding_offsets = (
        np.arange(len(blocks)) * _PADDED_BLOCK_LENGTH
        - id_offsets[start_offsets(blocks["code_words"])]
    )
    starts = id_offsets + np.repeat(padding_offsets, blocks["code_words"])
    padded = np.zeros(len(blocks) * _PADDED_BLOCK_LENGTH, id_type)
    is_escaped = np.zeros(len(padded), bool)
    for selector in np.flatnonzero(
        np.bincount(word_selectors, minlength=len(BITS)) * BITS
    ):
        word_indices = np.flatnonzero(word_selectors == selector)
        slot_indices, shifts, mask = _slot_layout(selector)
        positions = starts[word_indices] + slot_indices
        slots = code_words[word_indices] >> shifts & mask
        padded[positions] = slots
        is_escaped[positions[slots == mask]] = True
    escape_counts = np.count_nonzero(
        is_escaped.reshape(-1, _PADDED_BLOCK_LENGTH), axis=1
    )
    padded[is_escaped] = words.view(id_type)[
        _escape_positions(blocks, escape_counts, id_type)
    ]
    return padded.reshape(-1, _PADDED_BLOCK_LENGTH)[:, :BLOCK_IDS].ravel()
