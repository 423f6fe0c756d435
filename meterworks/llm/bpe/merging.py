"""Apply BPE merges to the bytes of each word, lowest rank first and leftmost first on ties.

Short words are stored as contiguous arrays of symbols and adjacent-pair ranks. Each step scans for
the lowest rank, merges that pair and recomputes the two neighbouring ranks. Words with the same
number of symbols are stacked into one matrix so that each step is vectorized.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from meterworks.llm.batches import lengths_to_offsets
from meterworks.llm.bpe.vocabulary import Vocabulary

# Scanning takes quadratic time, so words longer than this use a min-heap of ranks instead.
SHORT_WORD_BYTES = 64

_NO_PART = -1
_NO_RANK = np.iinfo(np.int32).max


class BpeMerger:
    """Applies a vocabulary's merge rules, indexed for vectorized pair lookups."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._special = {
            token.encode(): token_id for token, token_id in vocabulary.special.items()
        }
        byte_to_id = {
            piece[0]: i for i, piece in enumerate(vocabulary.pieces) if len(piece) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in vocabulary.ranks], np.int64
        )
        self._ranks = np.array([*vocabulary.ranks.values(), _NO_RANK], np.int32)
        self._merged = np.array(vocabulary.merged, np.int32)

    def merge(self, words: list[bytes]) -> pa.ListArray:
        """Return the token ids for each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        is_special = np.fromiter(
            map(self._special.__contains__, words), bool, len(words)
        )
        is_short = (lengths <= SHORT_WORD_BYTES) & ~is_special

        tokens = self._merge_short(ids, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            start, end = offsets[word_idx : word_idx + 2]
            if is_special[word_idx]:
                tokens[start] = self._special[words[word_idx]]
            else:
                tokens[start:end] = self._merge_long(ids[start:end].tolist())
        is_token = tokens != _NO_PART
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets].astype(np.int32), tokens[is_token]
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a padded array shaped like ``ids`` with each word's tokens at its start offset."""
        tokens = np.full_like(ids, _NO_PART)
        max_width = lengths.max(initial=0)
        # A trailing sentinel column gives the first and last symbols a neighbour that never merges.
        symbols = ranks = np.empty((0, max_width + 1), np.int32)
        offsets = starts[:0]
        for width in range(max_width, 0, -1):
            new_offsets = starts[lengths == width]
            new_rows = np.full((len(new_offsets), width + 1), _NO_PART, np.int32)
            new_rows[:, :width] = ids[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            symbols = np.vstack([symbols, new_rows])
            ranks = np.vstack(
                [ranks, self._rank(new_rows, np.roll(new_rows, -1, axis=1))]
            )

            pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(pos)), pos] == _NO_RANK
            tokens[offsets[done, None] + np.arange(width)] = symbols[done, :width]
            offsets = offsets[~done]
            symbols = symbols[~done]
            ranks = ranks[~done]
            pos = pos[~done]

            row = np.arange(len(pos))
            symbols[row, pos] = self._merged[ranks[row, pos]]
            keep_mask = np.arange(width + 1) != pos[:, None] + 1
            symbols = symbols[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            for pair_pos in (pos - 1, pos):
                ranks[row, pair_pos] = self._rank(
                    symbols[row, pair_pos], symbols[row, pair_pos + 1]
                )
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge using a heap and a linked list, storing each token at its first byte's position."""
        get_rank = self._vocabulary.ranks.get
        merged_ids = self._vocabulary.merged
        size = len(symbols)
        symbols = [*symbols, _NO_PART]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap: list[tuple[int, int]] = []

        def push_pair(pos: int) -> None:
            if (
                pos >= 0
                and (rank := get_rank((symbols[pos], symbols[next_pos[pos]])))
                is not None
            ):
                heapq.heappush(heap, (rank, pos))

        for pos in range(size):
            push_pair(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((symbols[pos], symbols[right])) == rank:
                symbols[pos], symbols[right] = merged_ids[rank], _NO_PART
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return symbols[:size]
