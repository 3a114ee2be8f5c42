"""Vectorised text splitting and hashing shared by the Python-side operators.

Texts are handled in chunks: several documents joined by a break character
into one array of code points, so that the work per word is a few numpy
passes instead of a Python loop. A chunk holds about ``CHUNK_CHARS``
characters and at least one whole document.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np

CHUNK_CHARS = 1_000_000
SPACE, LETTER, NUMBER, OTHER, BREAK = range(5)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Stands between the documents of a chunk; no text can hold it.
BREAK_CODE = 0x110000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@functools.cache
def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number, other or break."""
    table = np.full(BREAK_CODE + 1, OTHER, dtype=np.uint8)
    for code in range(BREAK_CODE):
        first = unicodedata.category(chr(code))[0]
        if first == "L":
            table[code] = LETTER
        elif first == "N":
            table[code] = NUMBER
    table[WHITE_SPACE] = SPACE
    table[BREAK_CODE] = BREAK
    return table


def chunks(texts: list[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole documents of about ``limit`` characters, with the index of the first."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1]) + 1
        if size >= limit:
            yield first, run
            first, size, run = i + 1, 0, []
    if run:
        yield first, run


def code_points(run: list[str]) -> np.ndarray:
    """Code points of the documents, each followed by a break."""
    joined = "\n".join(run) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    points[np.cumsum([len(text) + 1 for text in run]) - 1] = BREAK_CODE
    return points


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP), np.full(size, _STEP_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class SpanHasher:
    """64-bit hashes of any spans of a symbol array, equal for equal content wherever it stands."""

    def __init__(self, symbols: np.ndarray):
        size = 1 << int(len(symbols) + 1).bit_length()
        up, self._down = _powers(size)
        spread = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        spread ^= spread >> np.uint64(32)
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(spread * up[: len(symbols)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def _contractions(cp: np.ndarray, begins: np.ndarray, quotes: np.ndarray) -> None:
    """Join a quote and the letters s, t, m, d, re, ve or ll after it into one token."""
    one, two = cp[quotes + 1], cp[np.minimum(quotes + 2, len(cp) - 1)]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = ~short & (((np.isin(one, [ord("r"), ord("v")])) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
    for chosen, length in ((short, 1), (long, 2)):
        begins[quotes[chosen] + 1] = False
        begins[quotes[chosen] + 1 + length] = True


def split_tokens(cp: np.ndarray, keep_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every pre-token of a chunk.

    With ``keep_spaces`` the pieces cover the text, and a space leads the word
    after it: ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    Without, white space is dropped and each digit stands alone:
    ``'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+``.
    """
    kind = character_classes()[cp]
    begins = np.ones(len(cp) + 1, dtype=bool)
    begins[1:-1] = kind[1:] != kind[:-1]
    text_after_space = np.flatnonzero(begins[1:-1] & (kind[:-1] == SPACE) & (kind[1:] != BREAK)) + 1
    quotes = np.flatnonzero((cp[:-1] == ord("'")) & begins[:-2] & (kind[1:] == LETTER))
    if keep_spaces:
        begins[text_after_space - 1] = True
        led = text_after_space[cp[text_after_space - 1] == 32]
        begins[led] = False
        quotes = quotes[begins[quotes]]
    else:
        begins[:-1] |= kind == NUMBER
    begins[:-1] |= kind == BREAK
    _contractions(cp, begins, quotes)
    edges = np.flatnonzero(begins)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] != BREAK if keep_spaces else (kind[starts] != BREAK) & (kind[starts] != SPACE)
    return starts[real], ends[real]


def owners(cp: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index of the document in the chunk that each start lies in."""
    return np.searchsorted(np.flatnonzero(cp == BREAK_CODE), starts)
