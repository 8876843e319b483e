"""Detect person names, including unlisted ones, by scoring each span's context and spelling.

A short sequence of capitalised words is a candidate. It is classified as a name if the weighted sum
of its features reaches a threshold, or if it follows a title. Each word of a detected name is then
matched throughout the text, so standalone surnames are also found.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby

import regex

from hazecast.llm import person_names as known

_FEATURE_WEIGHTS = {
    "listed_given_name": 5,
    "spelt_in_an_address": 5,
    "initial": 2,
    "family_ending": 2,
    "beside_a_person_word": 2,
    "inside_a_sentence": 1,
    "acts_or_owns": 1,
    "after_a_thing_word": -2,
    "all_capitals": -3,
    "inverted": -3,
    "also_in_lower_case": -4,
    "holds_a_thing_word": -5,
}
_SCORE_THRESHOLD = 1
_MAX_NAME_WORDS = 5
_CONTEXT_CHARS = 24

_GENDER_BY_NAME = {
    n.lower(): gender for (_, gender), names in known.GIVEN_NAMES.items() for n in names
}
_SURNAME_SUFFIXES = (*known.INFLECTED_SURNAME_SUFFIXES, *known.COMMON_SURNAME_SUFFIXES)
_NON_NAME_WORDS = {
    *known.COMMON_WORDS,
    *known.WORDS_BEFORE_PERSON,
    *known.WORDS_AFTER_PERSON,
}

# A prefilter that Arrow can evaluate quickly. A text must match it to contain a name.
_UPPERCASE_CLASS = "[A-ZÀ-ÞĀ-žΆ-ΫЀ-Я]"
NAME_PREFILTER_REGEX = "|".join(
    [
        rf"{_UPPERCASE_CLASS}[^\s.,]+,? (?:(?:{'|'.join(known.PARTICLES)}) )?{_UPPERCASE_CLASS}",
        *(rf"{title}\.? " for title in known.TITLES),
        *known.HONORIFICS,
    ]
)

_NAME_WORD_REGEX = (
    r"(?P<word>(?:O'|Ma?c)?\p{Lu}(?:\p{Ll}++|\p{Lu}++)(?:-\p{Lu}\p{L}++)?)\b"
)
_NAME_WORD_PATTERN = regex.compile(rf"\b{_NAME_WORD_REGEX}")
_NAME_SEQUENCE_PATTERN = regex.compile(
    rf"\b{_NAME_WORD_REGEX}(?:(?:\.(?<=\b\L<titles>\.))? (?:\p{{Lu}}\. ){{0,3}}"
    rf"(?:\L<particles> )?{_NAME_WORD_REGEX})++",
    titles=known.TITLES,
    particles=known.PARTICLES,
)
_INVERTED_NAME_PATTERN = regex.compile(
    rf"\b{_NAME_WORD_REGEX}, {_NAME_WORD_REGEX}(?! \p{{L}}\p{{L}})"
)
_HONORIFIC_NAME_PATTERN = regex.compile(
    rf"(?<!\p{{Han}})\p{{Han}}{{1,4}}?(?={'|'.join(known.HONORIFICS)})"
)
_SAINT_PATTERN = regex.compile(r"\bSt\.? $")
_PREVIOUS_WORD_PATTERN = regex.compile(r"(\w+)[,:]?\s+$")
_NEXT_WORD_PATTERN = regex.compile(r",? (\w+)")
_MID_SENTENCE_PATTERN = regex.compile(r"[\w,;:] \(?$")
_VERB_OR_POSSESSIVE_PATTERN = regex.compile(
    r"(?:['’]s| (?:\w\w+ed|is|was|has|had|will|ist|hat|est))\b"
)
_LOWERCASE_WORD_PATTERN = regex.compile(r"(?<![\w.@/-])\p{Ll}++(?![\w@]|[.-]\w)")
_EMAIL_LOCAL_PART_PATTERN = regex.compile(r"(?<![\w.-])[\w.-]++(?=@)")
_EMAIL_NAME_PATTERN = regex.compile(r"(\p{L}{3,}+)[._](\p{L}{3,}+)@")

Span = tuple[int, int]


def find_names(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, label)`` for every occurrence of a word that is part of a name.

    Titles, initials and particles are excluded.
    """
    labels = _NameDetector(text).name_words()
    for match in _NAME_WORD_PATTERN.finditer(text) if labels else ():
        if label := labels.get(match[0].lower()):
            yield *match.span(), label
    if any(honorific in text for honorific in known.HONORIFICS):
        for match in _HONORIFIC_NAME_PATTERN.finditer(text):
            yield *match.span(), "surname"


def find_names_in_email(text: str, start: int) -> list[tuple[int, int, str]]:
    """Return the given name and surname spans of the email address at ``start``, if any.

    The result depends only on the address, so it is classified consistently across texts.
    """
    if match := _EMAIL_NAME_PATTERN.match(text, start):
        given_name, surname = map(str.lower, match.groups())
        if given_name in _GENDER_BY_NAME or _has_surname_suffix(surname):
            return [
                (*match.span(1), _classify_given_name(given_name)),
                (*match.span(2), "surname"),
            ]
    return []


def _classify_given_name(name: str, title_gender: str | None = None) -> str:
    suffix_gender = "female" if name.endswith(known.FEMALE_SUFFIXES) else "male"
    return f"{_GENDER_BY_NAME.get(name) or title_gender or suffix_gender}_name"


def _has_surname_suffix(word: str) -> bool:
    return word[2:].endswith(_SURNAME_SUFFIXES)


class _NameDetector:
    """Finds and scores the name candidates in a single text."""

    def __init__(self, text: str) -> None:
        self.text = text

    def name_words(self) -> dict[str, str]:
        """Map each lowercased word of a detected name to its label."""
        labels = {}
        for spans, gender in self._names():
            *given_names, surname = map(self._word, spans)
            for index, word in enumerate(given_names):
                label = (
                    _classify_given_name(word, gender)
                    if not index or word in _GENDER_BY_NAME
                    else "surname"
                )
                if gender or word not in labels:
                    labels[word] = label
            labels.setdefault(
                surname,
                (
                    _classify_given_name(surname)
                    if surname in _GENDER_BY_NAME
                    else "surname"
                ),
            )
        return labels

    def _names(self) -> Iterator[tuple[Sequence[Span], str | None]]:
        """Yield each name's word spans, surname last, and the gender implied by its title."""
        seen_spans = set()
        for sequence in _NAME_SEQUENCE_PATTERN.finditer(self.text):
            title_genders = []
            is_heading = len(sequence.spans("word")) > _MAX_NAME_WORDS
            for role, group in groupby(sequence.spans("word"), self._role):
                spans = list(group)
                if role == "name" and title_genders:
                    yield spans[:_MAX_NAME_WORDS], next(
                        filter(None, title_genders), None
                    )
                elif (
                    role == "name"
                    and len(spans := self._trimmed(spans, is_heading)) > 1
                ):
                    seen_spans.update(spans)
                    if self._score(spans) >= _SCORE_THRESHOLD:
                        yield spans, None
                title_genders = [
                    known.TITLES[self.text[slice(*s)]] for s in spans if role == "title"
                ]
        for match in _INVERTED_NAME_PATTERN.finditer(self.text, overlapped=True):
            spans = match.spans("word")[::-1]
            is_candidate = all(
                self._role(span) == "name" and span not in seen_spans for span in spans
            )
            if is_candidate and self._score(spans) >= _SCORE_THRESHOLD:
                yield spans, None

    def _word(self, span: Span) -> str:
        return self.text[slice(*span)].lower()

    def _role(self, span: Span) -> str:
        if self.text[slice(*span)] in known.TITLES:
            return "title"
        return "other" if self._word(span) in _NON_NAME_WORDS else "name"

    def _before(self, start: int) -> str:
        return self.text[max(start - _CONTEXT_CHARS, 0) : start]

    def _trimmed(self, spans: Sequence[Span], is_heading: bool) -> Sequence[Span]:
        """Drop words that are capitalised only because they start a sentence or are in a heading."""
        if is_heading or not _MID_SENTENCE_PATTERN.search(self._before(spans[0][0])):
            for index, span in enumerate(spans[:-1]):
                if self._word(span) in known.NON_PERSON_WORDS:
                    break
                if self._word(span) in _GENDER_BY_NAME:
                    return spans[index : index + _MAX_NAME_WORDS]
        return [] if is_heading else spans

    def _score(self, spans: Sequence[Span]) -> int:
        words = list(map(self._word, spans))
        start = min(spans)[0]
        end = max(spans)[1]
        candidate_text = self.text[start:end]
        left_context = self._before(start)
        if len(set(words)) < len(words) or _SAINT_PATTERN.search(left_context):
            return 0
        right_context = self.text[end : end + _CONTEXT_CHARS]
        neighbours = _PREVIOUS_WORD_PATTERN.search(
            left_context
        ), _NEXT_WORD_PATTERN.match(right_context)
        previous_word, next_word = (match and match[1].lower() for match in neighbours)
        appears_lowercase = (word in self._lower_case_words for word in words)
        features = {
            "listed_given_name": words[0] in _GENDER_BY_NAME,
            "spelt_in_an_address": self._address_words.issuperset(words),
            "initial": ". " in candidate_text,
            "family_ending": _has_surname_suffix(words[-1]),
            "beside_a_person_word": (
                previous_word in known.WORDS_BEFORE_PERSON
                or next_word in known.WORDS_AFTER_PERSON
            ),
            "inside_a_sentence": _MID_SENTENCE_PATTERN.search(left_context),
            "acts_or_owns": _VERB_OR_POSSESSIVE_PATTERN.match(right_context),
            "after_a_thing_word": previous_word in known.WORDS_BEFORE_NON_PERSON,
            "all_capitals": any(self.text[slice(*span)].isupper() for span in spans),
            "inverted": spans[0] > spans[-1],
            "holds_a_thing_word": any(word in known.NON_PERSON_WORDS for word in words),
        }
        score = sum(
            _FEATURE_WEIGHTS[feature]
            for feature, present in features.items()
            if present
        )
        # Evaluate this feature lazily: it scans the whole text, and most candidates do not need it.
        if score >= _SCORE_THRESHOLD and any(appears_lowercase):
            score += _FEATURE_WEIGHTS["also_in_lower_case"]
        return score

    @cached_property
    def _lower_case_words(self) -> set[str]:
        return set(_LOWERCASE_WORD_PATTERN.findall(self.text))

    @cached_property
    def _address_words(self) -> set[str]:
        local_parts = (
            _EMAIL_LOCAL_PART_PATTERN.findall(self.text) if "@" in self.text else ()
        )
        return set(regex.findall(r"\p{L}+", " ".join(local_parts).lower()))
