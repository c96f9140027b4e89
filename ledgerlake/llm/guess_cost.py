"""Password strength estimation by minimum-cost segmentation into common attack patterns (Wheeler, 2016).

Costs are in bits (log2 of the number of guesses), so segment costs are additive.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from math import inf, log2
from typing import NamedTuple

# Common passwords and placeholder values, in roughly descending order of frequency.
COMMON_PASSWORDS = """
    password 123456 qwerty admin letmein welcome changeme secret login default guest root test example
    iloveyou monkey dragon master sunshine princess football baseball shadow superman trustno1 abc123
    your my here none null true false empty required optional redacted hidden placeholder dummy sample
    user pass key token string value todo
""".split()

# QWERTY, AZERTY, and alphabet/digit sequences. Each row is offset half a key to the right of the row above.
_KEYBOARD_LAYOUTS = (
    ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./"),
    ("1234567890", "azertyuiop", "qsdfghjklm", "wxcvbn"),
    (string.ascii_lowercase, "", string.digits),
)
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UNSHIFTED = _LOWER | str.maketrans('!@#$%^&*()_+{}|:"<>?', r"1234567890-=[]\;',./")
# Leetspeak substitutions. The digit 1 can map to either "i" or "l".
_LEET_SUBSTITUTIONS = [
    str.maketrans("4@3!05$71", f"aaeiosst{letter}") for letter in "il"
]

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_FULL_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = [(re.compile(f"(?=({_FULL_YEAR})())"), log2(200))] + [
    (re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"), log2(3 * 366 * num_years))
    for year, num_years in ((_FULL_YEAR, 200), ("(?:[0-9]{2})", 100))
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
]

# Penalty for each segment after the first: the cost of choosing one of the five pattern types.
JOIN_BITS = log2(5)
_MAX_REPEAT_UNIT_LENGTH = 16
_MAX_KEYBOARD_WALK_LENGTH = 32


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def bits_per_character(password: str) -> float:
    """Return the brute-force cost per character, based on the character classes the password uses."""
    charsets = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.punctuation + " ",
    )
    chars = set(password)
    return log2(
        sum(len(charset) for charset in charsets if chars & set(charset))
        + 100 * bool(chars.difference(*charsets))
        or 1
    )


def _build_keyboard_adjacency(
    rows: tuple[str, ...],
) -> dict[tuple[str, str], tuple[int, int]]:
    positions = {
        key: (row, column)
        for row, keys in enumerate(rows)
        for column, key in enumerate(keys)
    }
    offsets = {
        (a, b): (dst[0] - src[0], dst[1] - src[1])
        for a, src in positions.items()
        for b, dst in positions.items()
    }
    return {
        pair: offset
        for pair, offset in offsets.items()
        if offset in _ADJACENT_KEY_OFFSETS
    }


def _variant_bits(token: str, normalized: str) -> int:
    """Return one bit per character that differs from the normalized form, or a single bit for its all-uppercase form."""
    return (
        0
        if token == normalized
        else (
            1
            if token == normalized.upper()
            else sum(map(str.__ne__, token, normalized))
        )
    )


class GuessModel:
    """Guess cost estimator that matches dictionary words (most likely first), dates, repeats and keyboard walks."""

    def __init__(self, ranked_words: Iterable[str] = ()):
        words = dict.fromkeys(
            word.translate(_LOWER) for word in chain(COMMON_PASSWORDS, ranked_words)
        )
        self._word_bits = {word: log2(rank) for rank, word in enumerate(words, 2)}
        self._beginnings = {
            word[:length] for word in words for length in range(1, len(word) + 1)
        }
        self._layouts = [_build_keyboard_adjacency(rows) for rows in _KEYBOARD_LAYOUTS]

    def _words(self, password: str) -> Iterator[Segment]:
        lowercased = password.translate(_LOWER)
        for variant in dict.fromkeys(
            [lowercased, *map(lowercased.translate, _LEET_SUBSTITUTIONS)]
        ):
            for start in range(len(password)):
                end = start + 1
                while (
                    end <= len(password)
                    and (word := variant[start:end]) in self._beginnings
                ):
                    if word in self._word_bits:
                        yield Segment(
                            "word",
                            start,
                            end,
                            self._word_bits[word]
                            + _variant_bits(password[start:end], word),
                        )
                    end += 1

    def _dates(self, password: str) -> Iterator[Segment]:
        for pattern, bits in _DATE_PATTERNS:
            for match in pattern.finditer(password):
                yield Segment("date", *match.span(1), bits + 2 * bool(match[2]))

    def _repeats(self, password: str) -> Iterator[Segment]:
        unit_bits: dict[str, float] = {}
        for period in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(password) // 2) + 1):
            run_length = period
            for end, (char, lagged_char) in enumerate(
                zip(password[period:], password), period + 1
            ):
                run_length = run_length + 1 if char == lagged_char else period
                if (repeat_count := run_length // period) < 2:
                    continue
                if (unit := password[end - period : end]) not in unit_bits:
                    is_periodic = unit in (unit * 2)[1:-1]
                    unit_bits[unit] = inf if is_periodic else self.bits(unit)
                if unit_bits[unit] < inf:
                    yield Segment(
                        "repeat",
                        end - repeat_count * period,
                        end,
                        unit_bits[unit] + log2(repeat_count),
                    )

    def _walks(self, password: str) -> Iterator[Segment]:
        keys = password.translate(_UNSHIFTED)
        for layout in self._layouts:
            directions = [layout.get(pair) for pair in pairwise(keys)]
            for start in (
                index for index, direction in enumerate(directions) if direction
            ):
                turns = 0
                for end in range(
                    start + 3, min(start + _MAX_KEYBOARD_WALK_LENGTH, len(password)) + 1
                ):
                    if not directions[end - 2]:
                        break
                    turns += directions[end - 2] != directions[end - 3]
                    path_bits = log2(len(layout) * (end - start)) + turns * log2(
                        5 * (end - start - 2)
                    )
                    yield Segment(
                        "walk",
                        start,
                        end,
                        path_bits + _variant_bits(password[start:end], keys[start:end]),
                    )

    def patterns(self, password: str) -> Iterator[Segment]:
        """Return all dictionary, date, repeat and keyboard walk matches in the password."""
        return chain(
            self._words(password),
            self._dates(password),
            self._repeats(password),
            self._walks(password),
        )

    def segments(self, password: str) -> list[Segment]:
        """Find the minimum-cost segmentation into pattern matches and brute-force segments in linear time."""
        matches_by_end = defaultdict(list)
        for segment in self.patterns(password):
            matches_by_end[segment.end].append(segment)

        char_bits = bits_per_character(password)
        brute_start = 0
        min_bits = [0.0] + [inf] * len(password)
        backpointers = [None] * (len(password) + 1)
        for end in range(1, len(password) + 1):
            if (
                min_bits[end - 1]
                < min_bits[brute_start] + (end - 1 - brute_start) * char_bits
            ):
                brute_start = end - 1
            brute_force = Segment(
                "brute_force", brute_start, end, (end - brute_start) * char_bits
            )
            for segment in (*matches_by_end.get(end, ()), brute_force):
                if (
                    bits := min_bits[segment.start] + JOIN_BITS + segment.bits
                ) < min_bits[end]:
                    min_bits[end], backpointers[end] = bits, segment

        best_path, end = [], len(password)
        while end:
            best_path.append(backpointers[end])
            end = backpointers[end].start
        return best_path[::-1]

    def bits(self, password: str) -> float:
        """Return the cost of the optimal segmentation in bits, or 0 for an empty password."""
        return max(
            0.0,
            sum(segment.bits + JOIN_BITS for segment in self.segments(password))
            - JOIN_BITS,
        )
