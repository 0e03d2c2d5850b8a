"""Prefilter patterns (cues). Every labelled span contains or follows a cue, so text without one can be skipped."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import regex

from tablewright.llm.pii.rules import Span

_DIGIT = "[0-9]"
_SPACE = r"[\s\p{Z}]"
_CHARACTER_CLASSES = (r"\p{Lu}", r"\p{L}", r"\p{N}")
_PREFIX_PATTERN = regex.compile(
    r"(?r)(?:(\p{L}+) )?(?<![\p{L}\p{N}])(\p{L}+)([^\p{L}\p{N}]{1,5})\Z"
)

# A bracketed word such as [at] may be an obfuscated symbol, so it also counts as a marker.
_MARKER_PATTERN = regex.compile(r"[\[(]\p{L}+[\])]|[^\p{L}\p{N}\s]")

# A prefix word must precede a span at least this many times, and in at least this fraction of its occurrences.
_MIN_OCCURRENCES = 3
_MIN_FRACTION = 0.1


def _escape_literal(text: str) -> str:
    return regex.escape(text, literal_spaces=True)


def _get_character_class(character: str) -> str:
    return next(
        (pattern for pattern in _CHARACTER_CLASSES if regex.match(pattern, character)),
        _escape_literal(character),
    )


@dataclass(frozen=True)
class Cues:
    """Regexes that match within an entity (``inside``) or from a prefix word to its first character (``lead_ins``)."""

    inside: tuple[str, ...]
    lead_ins: tuple[str, ...]

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, list[Span]]]) -> "Cues":
        """Learn a cue per span. In priority order: a digit, a frequent prefix, a marker, its first character's class.

        Entity types whose spans all contain a digit or a marker need no prefix patterns.
        """
        spans = [
            (entity_type, text[:start], text[start:end].strip())
            for text, text_spans in examples
            for entity_type, start, end in text_spans
        ]
        inner_patterns = {
            _DIGIT for *_, entity in spans if regex.search(_DIGIT, entity)
        }
        spans = [
            span for span in spans if span[-1] and not regex.search(_DIGIT, span[-1])
        ]
        unmarked_types = {
            entity_type
            for entity_type, _, entity in spans
            if not _MARKER_PATTERN.search(entity)
        }
        by_word = defaultdict(list)
        prefix_patterns = set()
        unprefixed_entities = []
        for entity_type, left_context, entity in spans:
            match = entity_type in unmarked_types and _PREFIX_PATTERN.search(
                left_context.lower()
            )
            prev_words, word, separator = match.groups("") if match else ("", "", "")
            by_word[word].append((prev_words, separator, entity))
        word_counts = Counter(
            word
            for text, _ in examples
            for word in regex.findall(r"\p{L}+", text.lower())
        )
        for word, occurrences in by_word.items():
            if not word or len(occurrences) < max(
                _MIN_OCCURRENCES, _MIN_FRACTION * word_counts[word]
            ):
                unprefixed_entities += [entity for *_, entity in occurrences]
                continue
            prev_words = {prev_word for prev_word, *_ in occurrences}
            phrase = (
                f"{prev_words.pop()} {word}".strip() if len(prev_words) == 1 else word
            )
            for _, separator, entity in occurrences:
                markers = "".join(
                    f"{_SPACE}*{_escape_literal(marker)}"
                    for marker in "".join(separator.removeprefix(".").split())
                )
                separator_pattern = rf"\.?{markers}" if markers else rf"(?:\.|{_SPACE})"
                prefix_patterns.add(
                    f"(?i:{phrase}){separator_pattern}{_SPACE}*{_get_character_class(entity[0])}"
                )
        corpus_counts = Counter(
            marker for text, _ in examples for marker in _MARKER_PATTERN.findall(text)
        )
        span_counts = Counter(
            marker for *_, entity in spans for marker in _MARKER_PATTERN.findall(entity)
        )
        for entity in unprefixed_entities:
            best = max(
                _MARKER_PATTERN.findall(entity),
                key=lambda marker: span_counts[marker] / (corpus_counts[marker] + 1),
                default=None,
            )
            inner_patterns.add(
                f"(?i:{_escape_literal(best.lower())})"
                if best
                else _get_character_class(entity[0])
            )
        return cls(tuple(sorted(inner_patterns)), tuple(sorted(prefix_patterns)))

    def ends(self, text: str) -> tuple[list[int], list[int]]:
        """Return the end offsets of the ``inside`` matches and of the ``lead_ins`` matches."""
        inner_ends = [
            match.end()
            for pattern in self.inside
            for match in regex.finditer(pattern, text)
        ]
        prefixes = (
            match
            for pattern in self.lead_ins
            for match in regex.finditer(pattern, text, overlapped=True)
        )
        return inner_ends, [
            match.end()
            for match in prefixes
            if not text[match.start() - 1 : match.start()].isalnum()
        ]
