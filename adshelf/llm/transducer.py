"""A SentencePiece BPE model compiled into a deterministic transducer that counts tokens.

Each state represents the text suffix whose tokenization is still pending. Consuming a character moves to the next
state and emits the number of finalized tokens. The full automaton is far too large to build, so transitions are
compiled lazily and cached. Natural text quickly reaches a high cache hit rate; random strings keep missing the cache,
so their counts are still exact but much slower to compute.
"""

from functools import lru_cache
from os.path import commonprefix

import numpy as np
from sentencepiece import SentencePieceProcessor

from adshelf.llm.words import GOLDEN_RATIO_64

START = 0

_CHARACTER_BITS = 21
_COUNT_BITS = 10
_TABLE_BITS = 21
_PAIR_BITS = 20
_MAX_TRANSITIONS = 700_000
# With fewer lanes than this, a plain loop is faster than vectorized operations.
_MIN_LANES = 48
# Protobuf fields appended to a model to disable its character map, dummy prefix and whitespace trimming.
_WITHOUT_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")


@lru_cache(maxsize=1)
def load_transducer(model: bytes) -> "CountingTransducer":
    """Return the worker's cached transducer, so compiled transitions are reused across tasks."""
    return CountingTransducer(model)


class CountingTransducer:
    """Token counter over code point arrays, vectorized across many input slices (lanes)."""

    def __init__(self, model: bytes) -> None:
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._merger = SentencePieceProcessor(
            model_proto=model + _WITHOUT_NORMALIZATION
        )
        ids = range(self._merger.get_piece_size())
        pieces = self._merger.id_to_piece(list(ids))
        is_byte = list(map(self._merger.is_byte, ids))
        if not any(is_byte):
            raise ValueError("the model must be a BPE model with byte fallback")
        # For byte-fallback tokens, the UTF-8 lead byte has a width of one character and continuation bytes have zero.
        self._widths = [
            int(piece[3] not in "89AB") if byte else len(piece)
            for piece, byte in zip(pieces, is_byte)
        ]
        subwords = [piece for piece, byte in zip(pieces, is_byte) if not byte]
        self._beginnings = {
            piece[:end] for piece in subwords for end in range(len(piece))
        }
        self._joinable = np.zeros(1 << _PAIR_BITS, bool)
        left = "".join(piece[:-1] for piece in subwords)
        right = "".join(piece[1:] for piece in subwords)
        self._joinable[_hash_char_pairs(code_points(left), code_points(right))] = True
        self._reset()

    def normalize(self, text: str) -> str:
        """Apply the model's text normalization."""
        return self._normalizer.normalize(text)

    def restarts(self, chars: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that are guaranteed to start a new token.

        At these boundaries the transducer emits all pending tokens and returns to the start state, from any state.
        """
        is_boundary = np.ones(len(chars), bool)
        is_boundary[1:] = ~self._joinable.take(_hash_char_pairs(chars[:-1], chars[1:]))
        return is_boundary

    def flush(self, states: np.ndarray) -> np.ndarray:
        """Return the number of tokens each state emits at the end of the input."""
        unique_states, inverse = np.unique(states, return_inverse=True)
        return np.array(
            [self._final_counts[state] for state in unique_states.tolist()], np.int64
        )[inverse]

    def run(
        self,
        chars: np.ndarray,
        states: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume ``chars[start:end]`` from each of ``states``; return the end states and emitted token counts."""
        order = np.argsort(starts - ends, kind="stable")
        states = states[order]
        positions = starts[order]
        ends = ends[order]
        counts = np.zeros(len(order), np.int64)
        neg_lengths = positions - ends
        step = 0
        while (n_lanes := np.searchsorted(neg_lengths, -step)) >= _MIN_LANES:
            transitions = self._look_up(
                states[:n_lanes] << _CHARACTER_BITS | chars.take(positions[:n_lanes])
            )
            states[:n_lanes] = transitions >> _COUNT_BITS
            counts[:n_lanes] += transitions & ((1 << _COUNT_BITS) - 1)
            positions[:n_lanes] += 1
            step += 1
        for lane in range(n_lanes):
            state, count = int(states[lane]), 0
            for character in chars[positions[lane] : ends[lane]].tolist():
                state, emitted = divmod(
                    self._transition(state << _CHARACTER_BITS | character),
                    1 << _COUNT_BITS,
                )
                count += emitted
            states[lane], counts[lane] = state, counts[lane] + count
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def trim(self) -> None:
        """Clear the transition cache if it exceeds its size limit. Clearing invalidates existing state ids."""
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._reset()

    def _reset(self) -> None:
        self._pending, self._final_counts, self._states = [""], [0], {"": START}
        self._transitions: dict[int, int] = {}
        self._table = np.full((1 << _TABLE_BITS, 2), -1, np.int64)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions in a direct-mapped cache of (key, transition) rows."""
        slots = (
            (keys.view(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(64 - _TABLE_BITS)
        ).view(np.int64)
        cached_keys, transitions = self._table.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            transitions[misses] = list(map(self._transition, keys[misses].tolist()))
            self._table[slots[misses]] = np.column_stack(
                [keys[misses], transitions[misses]]
            )
        return transitions

    def _transition(self, key: int) -> int:
        """Return the packed (next state, token count) for a packed (state, character) key."""
        if (transition := self._transitions.get(key)) is None:
            state, character = divmod(key, 1 << _CHARACTER_BITS)
            transition = self._transitions[key] = self._compile(
                self._pending[state] + chr(character)
            )
        return transition

    def _compile(self, text: str) -> int:
        # The token covering the next character must start where the remaining text is a prefix of a piece, and the
        # text before a token is encoded independently. So the token prefix common to all such splits is final.
        split_points = [
            split for split in range(len(text) + 1) if text[split:] in self._beginnings
        ]
        encodings = [
            self._merger.encode(text[:split]) if split else [] for split in split_points
        ]
        finalized_tokens = commonprefix(encodings)
        pending = text[sum(self._widths[token] for token in finalized_tokens) :]
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
            self._final_counts.append(len(encodings[-1]) - len(finalized_tokens))
        return self._states[pending] << _COUNT_BITS | len(finalized_tokens)


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_char_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash character pairs. A collision only hides a restart point, which affects speed but not correctness."""
    return (left * np.uint32(1021) + right) & np.uint32((1 << _PAIR_BITS) - 1)
