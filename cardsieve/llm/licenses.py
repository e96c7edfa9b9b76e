r"""Detect license text using SPDX-style templates.

A template consists of required text and two kinds of markup:

    <<beginOptional>> ... <<endOptional>>        optional region, which may be nested
    <<var;name=year;match=\d+;words=1-2>>        variable region of one or two words, each matching the regex

By default a variable region matches any single word; ``words`` sets its length and ``match``
restricts its content. Each template is compiled to a word-level automaton, which accepts a span only
if all required words appear in order. Text is tokenized on ASCII punctuation and whitespace, and
A-Z is lowercased, so comment markers and line breaks don't affect matching.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import DataFrame

from cardsieve.llm.documents import text_bytes
from cardsieve.llm.license_templates import TEMPLATES
from cardsieve.llm.tasks import Rows, map_rows

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in ascii_letters + digits
)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_REGION_PATTERN = re.compile(
    r"var;name=(?P<name>\w+)(?:;match=(?P<match>[^;]+))?(?:;words=(?P<least>\d+)-(?P<most>\d+))?"
)

FINDINGS_SCHEMA = """
    doc_id long, n_words long, n_license_words long,
    matches array<struct<label string, start long, `end` long, replaced map<string, string>>>
"""


def tokenize_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into normalized words for template matching."""
    return text.lower().translate(_TO_SPACES).split()


@dataclass(frozen=True)
class Transition:
    """A transition to the next state on a literal ``word``, or on a ``pattern`` within a variable ``region``."""

    word: bytes | None = None
    pattern: re.Pattern | None = None
    region: str | None = None

    def takes(self, word: bytes) -> bool:
        return bool(self.pattern.fullmatch(word)) if self.pattern else word == self.word


class Automaton:
    """A template compiled to an NFA. State n precedes transition n, and the final state is accepting."""

    def __init__(self, template: str):
        self._steps: list[Transition] = []
        epsilon_edges = []
        optional_stack = []
        self._anchor = []
        for index, part in enumerate(re.split(r"<<(.*?)>>", template)):
            if index % 2 == 0:
                literal_words = tokenize_words(part.encode())
                self._steps += map(Transition, literal_words)
                self._anchor = (
                    self._anchor
                    if optional_stack
                    else max(self._anchor, literal_words, key=len)
                )
            elif part == "beginOptional":
                optional_stack.append(len(self._steps))
            elif part == "endOptional" and optional_stack:
                epsilon_edges.append((optional_stack.pop(), len(self._steps)))
            elif region := _REGION_PATTERN.fullmatch(part):
                min_end, max_end = (
                    len(self._steps) + int(region[bound] or 1)
                    for bound in ("least", "most")
                )
                transition = Transition(
                    pattern=re.compile((region["match"] or ".+").encode()),
                    region=region["name"],
                )
                self._steps += [transition] * (max_end - len(self._steps))
                epsilon_edges += [(state, max_end) for state in range(min_end, max_end)]
            else:
                raise ValueError(f"Unknown or misplaced markup: <<{part}>>")
        if optional_stack or not self._anchor:
            raise ValueError(
                "A template must close its optional regions and have some mandatory wording"
            )
        self.anchor = b" ".join(self._anchor)

        # Epsilon closure of each state: the states reachable without consuming a word.
        self._reach = [{state} for state in range(len(self._steps) + 1)]
        for source, target in sorted(epsilon_edges, reverse=True):
            self._reach[source] |= self._reach[target]

    def _longest(self, words: list[bytes], start: int) -> tuple[int, tuple] | None:
        """Simulate the NFA from ``start``. Return the longest match's end offset and captured words, or None."""
        accept_state = len(self._steps)
        longest_match = None
        active_states = dict.fromkeys(sorted(self._reach[0]), ())
        for end, word in enumerate(words[start : start + accept_state], start + 1):
            next_states = {}
            for state, captures in active_states.items():
                if state < accept_state and (transition := self._steps[state]).takes(
                    word
                ):
                    next_captures = (
                        (*captures, (transition.region, word))
                        if transition.region
                        else captures
                    )
                    for next_state in sorted(self._reach[state + 1]):
                        next_states.setdefault(next_state, next_captures)
            if not (active_states := next_states):
                break
            longest_match = (
                (end, active_states[accept_state])
                if accept_state in active_states
                else longest_match
            )
        return longest_match

    def _starts(self, words: list[bytes], padded_text: bytes) -> Iterator[int]:
        """Yield, in order, the start offsets from which a match could include the anchor (the longest required phrase)."""
        next_start = word_offset = byte_offset = 0
        for match in re.finditer(
            re.escape(b" " + self._anchor[0]) + b"(?= )", padded_text
        ):
            word_offset = word_offset + padded_text.count(
                b" ", byte_offset, match.start()
            )
            byte_offset = match.start()
            if words[word_offset : word_offset + len(self._anchor)] == self._anchor:
                yield from range(
                    max(next_start, word_offset + len(self._anchor) - len(self._steps)),
                    word_offset + 1,
                )
                next_start = word_offset + 1

    def matches(
        self, words: list[bytes], padded_text: bytes
    ) -> Iterator[tuple[int, int, dict[str, str]]]:
        """Yield non-overlapping, leftmost-longest matches. ``padded_text`` is the words joined and padded with spaces."""
        last_end = 0
        for start in self._starts(words, padded_text):
            if start >= last_end and (match := self._longest(words, start)):
                last_end, regions = match[0], {}
                for region, word in match[1]:
                    regions.setdefault(region, []).append(word.decode(errors="replace"))
                yield start, last_end, {
                    region: " ".join(captures) for region, captures in regions.items()
                }


def scan_licenses(
    docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return ``n_words``, ordered ``matches`` and the covered word count ``n_license_words`` for each document row.

    Templates are (label, markup) pairs. Each match has a ``label``, zero-based ``start`` and exclusive
    ``end`` word offsets, and a ``replaced`` map of the text captured by each variable region. Matches
    from different templates may overlap. Null text has no words. Rows are scanned independently with
    no shuffle, so IDs, duplicate rows and other columns don't affect matching.
    """
    automata = [(label, Automaton(template)) for label, template in templates]

    def scan_rows(rows: Rows) -> Rows:
        for doc_id, text in rows:
            words = tokenize_words(text)
            padded_text = b" %b " % b" ".join(words)
            matches = [
                (label, *match)
                for label, automaton in automata
                if automaton.anchor in padded_text
                for match in automaton.matches(words, padded_text)
            ]
            covered_offsets = {
                offset for _, start, end, _ in matches for offset in range(start, end)
            }
            yield doc_id, len(words), len(covered_offsets), sorted(
                matches, key=lambda match: match[1:3]
            )

    return map_rows(docs.select("doc_id", text_bytes()), scan_rows, FINDINGS_SCHEMA)
