"""Multi-pattern glob matching with the bit-parallel Shift-And automaton.

The states of all globs are packed into a row of 64-bit words. Each input byte advances all of them
with one shift, two masks and a bitwise OR, vectorized over thousands of strings with NumPy.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import offsets

_BYTES = frozenset(range(256))
_CONTINUATIONS = frozenset(range(0x80, 0xC0))
_SEPARATORS = frozenset(b"/?")
_ELEMENT = re.compile(r"(?s)\*\*|\[!?[^\]]+\]|\\.|.")


def escape(literal: str) -> str:
    return re.sub(r"[*?\[\\]", r"\\\g<0>", literal)


@dataclass(frozen=True)
class Glob:
    """A glob pattern that must match the entire string.

    ``**`` matches any text, ``*`` any text without ``/`` or ``?``, and ``?`` a single character.
    ``[a-f.]`` is an ASCII character class and ``[!a-f.]`` its negation. A backslash escapes the
    next character.
    """

    pattern: str
    ignore_case: bool = False

    def states(self) -> list[tuple[frozenset, frozenset]]:
        """Return each state's entry bytes and self-loop bytes, beginning with the start state."""
        states = [(frozenset(), frozenset())]
        for token in _ELEMENT.findall(self.pattern):
            if token in ("*", "**"):
                entry_bytes, loop_bytes = states.pop()
                wildcard_bytes = _BYTES if token == "**" else _BYTES - _SEPARATORS
                states.append((entry_bytes, loop_bytes | wildcard_bytes))
            else:
                states += self._character(token)
        return states

    def _character(self, token: str) -> Iterator[tuple[frozenset, frozenset]]:
        if token == "?":
            yield _BYTES - _CONTINUATIONS, _CONTINUATIONS
        elif len(token) > 3 and token.startswith("[!"):
            yield _BYTES - _CONTINUATIONS - self._members(token[2:-1]), _CONTINUATIONS
        elif len(token) > 2:
            yield self._members(token[1:-1]), frozenset()
        else:
            yield from (
                (self._cases(bytes([byte])), frozenset()) for byte in token[-1].encode()
            )

    def _members(self, char_class: str) -> frozenset:
        if not char_class.isascii():
            raise ValueError(
                f"only ASCII characters can stand in brackets: {self.pattern}"
            )
        ranges = re.findall(r"(?s)(.)(?:-(.))?", char_class)
        return self._cases(
            bytes(c for lo, hi in ranges for c in range(ord(lo), ord(hi or lo) + 1))
        )

    def _cases(self, chars: bytes) -> frozenset:
        return frozenset(chars + chars.swapcase() if self.ignore_case else chars)


class GlobAutomaton:
    """Globs compiled to bit masks, using 64 bytes per pattern character."""

    def __init__(self, globs: Sequence[Glob]):
        glob_states = [glob.states() for glob in globs]
        bounds = offsets(np.array([len(states) for states in glob_states], np.int64))
        self.width = int(bounds[-1]) // 64 + 1
        self._entering, self._staying = np.zeros((2, 256, self.width), np.uint64)
        self._start = np.zeros(self.width, np.uint64)
        self._finals = bounds[1:] - 1
        for bit, (entry_bytes, loop_bytes) in enumerate(
            state for states in glob_states for state in states
        ):
            self._entering[list(entry_bytes), bit // 64] |= np.uint64(1 << bit % 64)
            self._staying[list(loop_bytes), bit // 64] |= np.uint64(1 << bit % 64)
        # Start states have no entry bytes, so the shift cannot carry from one glob into the next.
        for bit in bounds[:-1].tolist():
            self._start[bit // 64] |= np.uint64(1 << bit % 64)

    def matches(self, strings: pa.Array) -> np.ndarray:
        """Return a boolean match matrix of shape (strings, globs). Nulls are treated as empty."""
        encoded = strings.cast(pa.binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        lengths = np.array([len(value) for value in encoded], np.int64)
        # Sort by length so that strings with bytes remaining are always the trailing rows.
        order = np.argsort(lengths)
        starts = offsets(lengths)[order]
        lengths = lengths[order]
        states = np.tile(self._start, (len(order), 1))
        finished_counts = np.searchsorted(
            lengths, np.arange(lengths.max(initial=0)), "right"
        )
        for position, first_active in enumerate(finished_counts):
            active = states[first_active:]
            byte = data[starts[first_active:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            shifted &= self._entering[byte]
            active &= self._staying[byte]
            active |= shifted
        bits = (
            states[:, self._finals // 64] >> (self._finals % 64).astype(np.uint64) & 1
        )
        return bits.astype(bool)[np.argsort(order)]

    def first_match(self, strings: pa.Array) -> pa.Array:
        """Return the index of the first matching glob for each string, or null if none matches."""
        matched = np.pad(self.matches(strings), ((0, 0), (0, 1)))
        return pa.array(matched.argmax(axis=1), pa.int64(), mask=~matched.any(axis=1))
