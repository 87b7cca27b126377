"""Estimate how hard a string is to guess from its minimum-cost segmentation (after Wheeler, 2016).

The model assumes an attacker tries dictionary words, dates, repeats and keyboard walks before brute
force. Each pattern match has a cost in bits, the log2 of the number of guesses it requires. Dynamic
programming finds the cheapest way to cover the string with matches and brute-force spans.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick

# Well-known default passwords and placeholders, in approximate order of popularity.
COMMON_PASSWORDS = """
    password admin secret test changeme example default welcome letmein login root guest user pass
    token key api your my here none null true false dummy sample placeholder redacted todo master
    hello iloveyou monkey dragon sunshine princess football baseball shadow superman trustno
""".split()
# US keyboard rows, unshifted and shifted. Spaces pad positions that have no key.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
# (row, column) offsets from a key to its six adjacent keys.
KEY_NEIGHBOUR_OFFSETS = ((0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0))
# Leetspeak substitutions. There are two tables because "1" can mean either "i" or "l".
LEET_TABLES = tuple(str.maketrans("4@3!05$71", f"aaeiosst{letter}") for letter in "il")

# Per-segment overhead for choosing one of the five segment kinds.
SEGMENT_BITS = math.log2(5)
YEAR_BITS = math.log2(200)

_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_SHIFTED_KEYS = frozenset("".join(SHIFTED_KEYBOARD))
_YEAR = "(?:19|20)[0-9][0-9]"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = "(?:3[01]|[12][0-9]|0?[1-9])"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), YEAR_BITS)] + [
    (re.compile(rf"(?=({a}([-/._]?){b}\2{c}))"), YEAR_BITS + math.log2(366 * 3))
    for year in (_YEAR, "[0-9][0-9]")
    for a, b, c in ((year, _MONTH, _DAY), (_DAY, _MONTH, year), (_MONTH, _DAY, year))
]
# Match two or more copies of a unit of up to 64 characters: lazy (shortest) and greedy (longest).
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{1,64}}{lazy})\1+", re.DOTALL) for lazy in ("?", "")
]


class Segment(NamedTuple):
    """A half-open span ``[start, end)`` with its pattern ``kind`` and guess cost in ``bits``."""

    kind: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimate guess cost using a ranked dictionary: common passwords, then ``words`` in order."""

    def __init__(self, words: Sequence[str] = ()) -> None:
        self.dictionary = ahocorasick.Automaton()
        for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), 1):
            self.dictionary.add_word(word, (len(word), math.log2(rank)))
        self.dictionary.make_automaton()

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum guess cost of ``value`` in bits and the corresponding segments."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)
        min_cost = [0.0]
        backpointers = [None]
        brute_force = Segment("brute_force", 0, 0, 0.0)
        for end, character in enumerate(value, 1):
            # The cheapest brute-force span ending here extends the previous span or starts a new one.
            if min_cost[end - 1] < min_cost[brute_force.start] + brute_force.bits:
                brute_force = brute_force._replace(start=end - 1, bits=0.0)
            brute_force = brute_force._replace(
                end=end, bits=brute_force.bits + character_bits(character)
            )
            candidates = [brute_force, *segments_by_end.pop(end, ())]
            backpointers.append(
                min(
                    candidates,
                    key=lambda candidate: min_cost[candidate.start] + candidate.bits,
                )
            )
            min_cost.append(
                min_cost[backpointers[end].start]
                + backpointers[end].bits
                + SEGMENT_BITS
            )
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return min_cost[-1], segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield word, date, repeat and keyboard walk matches in ``value``. Matches may overlap."""
        yield from self._words(value)
        yield from _find_keyboard_walks(value)
        for pattern, bits in _DATE_PATTERNS:
            for match in pattern.finditer(value):
                yield Segment(
                    "date", *match.span(1), bits + 2 * (not match[1].isdigit())
                )
        repeats = {}
        for match in (
            match for pattern in _REPEAT_PATTERNS for match in pattern.finditer(value)
        ):
            repeats.setdefault(match.span(), match[1])
        for (start, end), unit in repeats.items():
            bits = self.cheapest(unit)[0] + math.log2((end - start) / len(unit))
            yield Segment("repeat", start, end, bits)

    def _words(self, value: str) -> Iterator[Segment]:
        lowered = "".join(character.lower()[0] for character in value)
        for variant in dict.fromkeys([lowered, *map(lowered.translate, LEET_TABLES)]):
            for last_index, (length, bits) in self.dictionary.iter(variant):
                span = slice(last_index + 1 - length, last_index + 1)
                word = value[span]
                num_upper = sum(map(str.isupper, value[span]))
                case_bits = (
                    min(num_upper, 1)
                    if word.isupper() or word[1:].islower()
                    else num_upper
                )
                num_substitutions = sum(
                    a != b for a, b in zip(lowered[span], variant[span])
                )
                yield Segment(
                    "word", span.start, span.stop, bits + case_bits + num_substitutions
                )


def character_bits(character: str) -> float:
    """Return a character's brute-force cost by class: digit, letter, symbol or non-ASCII."""
    if not character.isascii():
        return math.log2(100)
    return math.log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield every keyboard walk prefix of three or more keys. Direction changes cost extra."""
    start, direction, bits = 0, None, 0.0
    for i in range(1, len(value)):
        source = _KEY_POSITIONS.get(value[i - 1])
        target = _KEY_POSITIONS.get(value[i])
        step = source and target and (target[0] - source[0], target[1] - source[1])
        if step not in KEY_NEIGHBOUR_OFFSETS:
            start, direction, bits = i, None, 0.0
            continue
        bits += (step != direction) * (math.log2(len(KEY_NEIGHBOUR_OFFSETS)) + 1)
        bits += (value[i] in _SHIFTED_KEYS) != (value[i - 1] in _SHIFTED_KEYS)
        direction, length = step, i + 1 - start
        if length >= 3:
            yield Segment(
                "keyboard", start, i + 1, bits + math.log2(len(_KEY_POSITIONS) * length)
            )
