"""A weighted lexicon with term matching that handles obfuscated text."""

import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import accumulate

import ahocorasick

# Map Cyrillic, Greek and phonetic homoglyphs, and leetspeak digits and symbols, to Latin letters.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "abekmhopctyxsij", strict=True)),
    **dict(zip("авекмнорстухѕіјԁԛԝһӏ", "abekmhopctyxsijdqwhl", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeikvoptux", strict=True)),
    **dict(zip("ıɡɑ", "iga", strict=True)),
}
_LEET_DIGITS = str.maketrans("0134578", "oieastb")
_LEET_DIGITS_AND_SYMBOLS = _LEET_DIGITS | str.maketrans("@$!", "asi")

# Common English insults and obscenities. The mild ones have everyday meanings too.
_STRONG_TERMS = """asshole* bastard* bitch* cretin* cunt* dickhead* dumbass* fuck* idiot idiots
    imbecile* moron morons motherfuck* retard retards scumbag* shithead* slut sluts whore whores"""
_MILD_TERMS = (
    "clown disgusting dumb jerk loser losers pathetic scum shit stupid trash worthless"
)
_THREATS = ("kill yourself", "go to hell", "piece of shit", "hope you die")
# Allowlist of phrases in which a term is harmless.
_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
)

# Excludes ASCII and lowercase Latin-1 letters, which need no per-character normalization.
_SPECIAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7fß-öø-ÿ]")
# Repeating the character class instead of using + lets the regex engine skip ahead to a match.
_LEET_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_ASCII_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


def _default_weights() -> dict[str, float]:
    strong_weights = dict.fromkeys([*_STRONG_TERMS.split(), *_THREATS], 12.0)
    return strong_weights | dict.fromkeys(_MILD_TERMS.split(), 7.0)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms. A term is a word or a phrase; a trailing ``*`` matches any suffix.

    A text's log-odds are ``bias`` plus the weighted sum of its matches per hundred words.
    ``damping`` is added to the word count so that one match cannot dominate a short text's score.
    Matches contained in one of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float] = field(default_factory=_default_weights)
    exceptions: tuple[str, ...] = _EXCEPTIONS
    bias: float = -4.0
    damping: int = 200

    def rates(self, text: str) -> dict[str, float]:
        """Return matches per hundred words for each term found, using one Aho-Corasick pass."""
        words = normalize_words(text)
        if not self.weights or not words:
            return {}
        matches = list(self._automaton.iter(b" ".join([b"", *words, b""]).decode()))
        # Matches are ordered by end offset. A match is ignored if an exception span fully
        # contains it.
        exception_spans = [
            (end, end - length)
            for end, (length, _, is_exception) in matches
            if is_exception
        ]
        exception_ends = [end for end, _ in exception_spans]
        suffix_min_starts = list(
            accumulate((start for _, start in reversed(exception_spans)), min)
        )[::-1]
        counts = Counter()
        for end, (length, terms, _) in matches:
            exception_index = bisect_left(exception_ends, end)
            if (
                exception_index == len(exception_ends)
                or suffix_min_starts[exception_index] > end - length
            ):
                counts.update(terms)
        return {
            term: 100 * count / (len(words) + self.damping)
            for term, count in counts.items()
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        terms_by_pattern: dict[str, list[str]] = {}
        for term in self.weights:
            terms_by_pattern.setdefault(_pattern(term), []).append(term)
        exception_patterns = set(map(_pattern, self.exceptions))
        automaton = ahocorasick.Automaton()
        for pattern in {*terms_by_pattern, *exception_patterns}:
            automaton.add_word(
                pattern,
                (
                    len(pattern),
                    terms_by_pattern.get(pattern, []),
                    pattern in exception_patterns,
                ),
            )
        automaton.make_automaton()
        return automaton


def normalize_words(text: str) -> list[bytes]:
    """Split text into lowercase, deobfuscated words encoded as UTF-8.

    Normalizes styled and full-width letters, removes invisible characters, maps homoglyphs to
    Latin letters, and decodes leetspeak digits and symbols within words.
    """
    if not text.isascii():
        text = _SPECIAL_CHAR_PATTERN.sub(
            lambda found: _normalize_char(found[0]), unicodedata.normalize("NFC", text)
        )
    return (
        _LEET_PATTERN.sub(_decode_leetspeak, text)
        .encode()
        .translate(_ASCII_FOLD_TABLE)
        .split()
    )


def _pattern(term: str) -> str:
    return (
        " "
        + b" ".join(normalize_words(term)).decode()
        + ("" if term.endswith("*") else " ")
    )


@lru_cache(maxsize=65_536)
def _normalize_char(char: str) -> str:
    if unicodedata.category(char) == "Cf" or "\u0300" <= char <= "\u036f":
        return ""
    normalized = "".join(
        _HOMOGLYPHS.get(c, c) for c in unicodedata.normalize("NFKC", char)
    )
    return "".join(
        _HOMOGLYPHS.get(c, c) if unicodedata.category(c)[0] in "LMN" else " "
        for c in normalized.lower()
    )


def _decode_leetspeak(found: re.Match) -> str:
    """Decode digits adjacent to a letter. Decode symbols only mid-word or in a leading ``$`` run."""
    text, start, end = found.string, *found.span()
    follows_letter = text[max(0, start - 1) : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if precedes_letter and (follows_letter or found[0].startswith("$")):
        return found[0].translate(
            _LEET_DIGITS_AND_SYMBOLS if "!!" not in found[0] else _LEET_DIGITS
        )
    return (
        found[0].translate(_LEET_DIGITS)
        if follows_letter or precedes_letter
        else found[0]
    )
