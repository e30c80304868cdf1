"""Finite-state transducers for BPE encoding (bytes to token ids) and decoding.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). The merges therefore define
a nondeterministic transducer: each hypothesis proposes token boundaries and is pruned if a token
cannot follow the previous one. :class:`Encoder` determinises it using the subset construction with
delayed output (Mohri, 1997), building each transition lazily on first use.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from shelfward.llm.arrays import to_binary_array, flatten_bytes

# A candidate tokenization: completed token ids not yet emitted, and the next token's byte prefix.
Hypothesis = tuple[tuple[int, ...], bytes]

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_CONTINUATION_BYTES = range(0x80, 0xC0)
# Valid second-byte ranges for the UTF-8 lead bytes that restrict them.
_SECOND_BYTES = {
    b"\xe0": range(0xA0, 0xC0),
    b"\xed": range(0x80, 0xA0),
    b"\xf0": range(0x90, 0xC0),
    b"\xf4": range(0x80, 0x90),
}


class _State(dict):
    """A state holding the active hypotheses. Maps a byte to the next state and the emitted ids."""

    __slots__ = ("guesses",)


class Encoder:
    """Single-pass BPE encoder that emits a token as soon as all active hypotheses start with it.

    The output delay depends on the vocabulary, not the text. When the state cache reaches
    ``max_states``, it is cleared and rebuilt on demand. This bounds memory without affecting output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 200_000):
        self._ranks, self._max_states = ranks, max_states
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:n]: token[:n] for token in ranks for n in range(len(token))
        }
        self._may_follow = lru_cache(max_states)(self._stay_apart)
        self._states: dict[tuple[Hypothesis, ...], _State] = {}
        self._start = self._state((((), b""),))

    def encode(self, pretoken: bytes) -> list[int]:
        """Encode a pre-token to ids. An exact vocabulary match takes precedence over the merges."""
        state, ids = self._start, []
        for byte in pretoken:
            state, emitted = state.get(byte) or self._new_arc(state, byte)
            ids += emitted
        ids += state.guesses[-1][0]
        return (
            [self._ranks[pretoken]] if len(ids) > 1 and pretoken in self._ranks else ids
        )

    def stream(self, pretoken: Iterable[int]) -> Iterator[tuple[int, ...]]:
        """Apply the merges, yielding the ids emitted after each byte, then any remaining ids."""
        state = self._start
        for byte in pretoken:
            state, emitted = state.get(byte) or self._new_arc(state, byte)
            yield emitted
        yield state.guesses[-1][0]

    def _new_arc(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        symbol, hypotheses, completed_ids = bytes([byte]), [], None
        for pending_ids, prefix in state.guesses:
            prefix += symbol
            if prefix in self._beginnings:
                hypotheses.append((pending_ids, self._beginnings[prefix]))
            if (
                completed_ids is None
                and (token_id := self._ranks.get(prefix)) is not None
            ):
                if self._may_follow(*pending_ids[-1:], token_id):
                    completed_ids = (*pending_ids, token_id)
        # The encoding is unique, so only one hypothesis can complete a token here. Store it last.
        hypotheses.append((completed_ids, b""))

        common_len = len(hypotheses[0][0])
        while common_len and any(
            ids[:common_len] != completed_ids[:common_len] for ids, _ in hypotheses
        ):
            common_len -= 1
        if common_len:
            hypotheses = [(ids[common_len:], prefix) for ids, prefix in hypotheses]
        if len(self._states) >= self._max_states:
            self._forget()
        state[byte] = transition = (
            self._state(tuple(hypotheses)),
            completed_ids[:common_len],
        )
        return transition

    def _state(self, hypotheses: tuple[Hypothesis, ...]) -> _State:
        if (state := self._states.get(hypotheses)) is None:
            state = self._states[hypotheses] = _State()
            state.guesses = hypotheses
        return state

    def _forget(self) -> None:
        for state in self._states.values():
            state.clear()
        self._states = {self._start.guesses: self._start}

    def _stay_apart(self, *ids: int) -> bool:
        """Check whether one or two tokens re-encode to themselves, merging lowest rank first."""
        tokens = [self._tokens[token_id] for token_id in ids]
        get_rank = self._ranks.get
        data = b"".join(tokens)
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [get_rank(left + right, inf) for left, right in pairwise(parts)]
        while (min_rank := min(pair_ranks, default=inf)) < inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return parts == tokens


def advance_utf8(held: bytes, data: bytes) -> tuple[bytes, bytes]:
    """Feed bytes to the UTF-8 state machine, whose state ``held`` buffers an incomplete character.

    Returns the new state and the bytes of the completed characters. Each maximal subpart of an
    ill-formed sequence is replaced with one U+FFFD, as the Unicode standard recommends.
    """
    output = bytearray()
    for byte in data:
        if held and byte not in _SECOND_BYTES.get(held, _CONTINUATION_BYTES):
            output += _REPLACEMENT
            held = b""
        if held:
            held += bytes([byte])
            if len(held) == 2 + (held[0] >= 0xE0) + (held[0] >= 0xF0):
                output += held
                held = b""
        elif byte < 0x80:
            output.append(byte)
        elif 0xC2 <= byte <= 0xF4:
            held = bytes([byte])
        else:
            output += _REPLACEMENT
    return held, bytes(output)


class Decoder:
    """Incremental decoder from token ids to text that buffers incomplete UTF-8 characters.

    Out-of-vocabulary ids decode to U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = [
            tokens.get(rank, _REPLACEMENT) for rank in range(self._unknown + 1)
        ]
        states, outputs = zip(*(advance_utf8(b"", token) for token in self._tokens))
        self._leaves_open = np.array([bool(state) for state in states])
        self._outputs = pa.array(outputs, pa.large_binary())
        self._arc = lru_cache(1 << 16)(advance_utf8)

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Yield the characters each id completes, then U+FFFD if bytes remain buffered, else ''."""
        buffered = b""
        for token_id in ids:
            token_index = token_id if 0 <= token_id < self._unknown else self._unknown
            buffered, output = self._arc(buffered, self._tokens[token_index])
            yield output.decode()
        yield _REPLACEMENT.decode() if buffered else ""

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a batch of id sequences, producing the same text as :meth:`stream`.

        Transitions from the start state use a vectorised lookup. Only spans with incomplete UTF-8
        characters are decoded token by token.
        """
        indices = np.where(
            (ids >= 0) & (ids < self._unknown), ids, self._unknown
        ).astype(np.int64)
        span_starts = np.flatnonzero(self._leaves_open[indices])
        sequence_ends = offsets[np.searchsorted(offsets, span_starts, "right")]
        pos, span_outputs = 0, []
        for start, end in zip(span_starts.tolist(), sequence_ends.tolist()):
            if start < pos:
                continue
            buffered, pos = b"", start
            while pos == start or (buffered and pos < end):
                buffered, output = self._arc(buffered, self._tokens[indices[pos]])
                indices[pos] = len(self._outputs) + len(span_outputs)
                pos += 1
                span_outputs.append(
                    output + _REPLACEMENT if buffered and pos == end else output
                )
        outputs = pa.concat_arrays(
            [self._outputs, pa.array(span_outputs, pa.large_binary())]
        )
        data, token_offsets = flatten_bytes(outputs.take(indices))
        return to_binary_array(data, token_offsets[offsets]).cast(pa.string())
