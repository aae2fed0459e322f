"""Find the possible names in a text, and judge each by its spelling and its neighbours, as JVM expressions.

This needs no training. It weighs cues that hold for a language in general, which are listed in
``languages``: titles, prepositions, verbs that take a person, common given names and so on.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from importlib import resources

import yaml
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    concat,
    element_at,
    exists,
    exp,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

PERSON, LOCATION, OTHER = LABELS = ("PERSON", "LOCATION", "OTHER")
LANGUAGES = ("en", "es", "fr")

_CAPITALIZED = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)*+"
_INITIALS = r"(?:\p{Lu}\. ?){0,3}"
# The first.last of an email address, which is a cue for a person in every language.
_MAILBOX_NAME = r"\p{L}++\.\p{L}++(?=[0-9]*+@)"
_CONTEXT_CHARACTERS = 48

# Cues add to the log-odds of a label against OTHER, which start out low. In text that is all in
# one case any word might be a name, so they start out lower still.
_UNCUED, _UNCUED_IN_ONE_CASE = -2.0, -3.6
_FAINT = 1.0
_CLEAR = 2.5
_STRONG = 3.8
_CERTAIN = 6.0


@dataclass(frozen=True)
class Language:
    """Lists of lower-case words; the files in ``languages`` say what each is for."""

    articles: Sequence[str] = ()
    function_words: Sequence[str] = ()
    calendar_words: Sequence[str] = ()
    particles: Sequence[str] = ()
    given_names: Sequence[str] = ()
    titles: Sequence[str] = ()
    person_cues: Sequence[str] = ()
    faint_person_cues: Sequence[str] = ()
    person_verbs: Sequence[str] = ()
    places: Sequence[str] = ()
    place_openers: Sequence[str] = ()
    place_endings: Sequence[str] = ()
    place_cues: Sequence[str] = ()
    faint_place_cues: Sequence[str] = ()
    place_nouns: Sequence[str] = ()
    ordinary_words: Sequence[str] = ()
    ordinary_endings: Sequence[str] = ()

    def mentions(self, text: Column) -> Column:
        """The likelier ``entity_type`` of each possible name, with its ``confidence``."""
        return transform(
            self.spans(text), lambda span: predict_label(span[PERSON], span[LOCATION])
        )

    def spans(self, text: Column) -> Column:
        """Each possible name as a struct of its ``features`` and the log-odds of PERSON and LOCATION."""
        not_names = [
            *self.articles,
            *self.function_words,
            *self.calendar_words,
            *self.titles,
            *self.person_cues,
        ]
        may_be_name = rf"(?!(?iu:{_regex_alternation(not_names)})(?![\p{{L}}-]))"
        word = rf"(?=\p{{Lu}}){_INITIALS}{may_be_name}{_CAPITALIZED}"
        # A sentence often opens with a verb, which is then capitalized like the name after it.
        verb = r"\p{Lu}\p{Ll}{3,20}ed \p{Lu}\p{L}++ \p{Lu}"
        phrase = rf"(?!{verb}){word}(?: {{1,2}}(?:(?:{_regex_alternation(self.particles)}) ){{0,2}}{word})*+"

        single_words = self._judged(
            text, rf"{may_be_name}\p{{L}}{{3,}}+", _UNCUED_IN_ONE_CASE
        )
        return when(is_single_case(text), single_words).otherwise(
            self._judged(text, phrase, _UNCUED)
        )

    def _judged(self, text: Column, name_pattern: str, uncued: float) -> Column:
        pattern = rf"(?<![\p{{L}}\p{{N}}@°-])(?:{_MAILBOX_NAME}|{name_pattern})"
        marked = regexp_replace(
            replace(replace(text, lit("\1")), lit("\2")), pattern, "\1$0\2"
        )
        # Each piece but the first is a name and the text up to the next one.
        neighbours = transform(array(split(marked, "\1")), _with_predecessors)[0]
        return transform(
            transform(neighbours, self._features),
            lambda features: self._odds(features, uncued),
        )

    def _features(self, pair: Column) -> Column:
        name = substring_index(pair["piece"], "\2", 1)
        before = lower(
            F.right(
                substring_index(pair["previous"], "\2", -1), lit(_CONTEXT_CHARACTERS)
            )
        )
        after = lower(
            F.left(substring_index(pair["piece"], "\2", -1), lit(_CONTEXT_CHARACTERS))
        )
        article = rf"(?<!\p{{L}})(?:{_regex_alternation(self.articles)}) \z"
        cue = rf"(?:\p{{L}}+ )?\p{{L}}+(?=[:,]? +\z)|(?<!\p{{L}})(?:{_regex_alternation(self.titles)})(?=\. \z)"
        left = regexp_extract(regexp_replace(before, article, ""), cue, 0)
        return struct(
            name.alias("name"),
            split(lower(name), "[ .-]+").alias("words"),
            replace(left, lit(" "), lit("_")).alias("left"),
            regexp_extract(after, r"\A(?: |(?=['’]s))([\p{L}'’]+)", 1).alias("right"),
            before.rlike(article).alias("has_article"),
        )

    def _odds(self, features: Column, uncued: float) -> Column:
        name = features["name"]
        words = features["words"]
        right = features["right"]
        first = words[0]
        last = element_at(words, -1)
        several = size(words) > 1

        def follows(cues: Sequence[str]) -> Column:
            return _is_in_word_list(features["left"], cues) | _is_in_word_list(
                substring_index(features["left"], "_", -1), cues
            )

        is_ordinary = exists(
            words, lambda word: _is_in_word_list(word, self.ordinary_words)
        )
        is_known_place = _is_in_word_list(last, self.places)
        opens_place = several & _is_in_word_list(first, self.place_openers)
        any_name = _sum_cue_weights(
            (is_ordinary, -_CERTAIN),
            (~several & _has_suffix(last, self.ordinary_endings), -_CLEAR),
            (lit(uncued == _UNCUED) & (name == upper(name)), -_FAINT),
        )
        person = _sum_cue_weights(
            (name.rlike(r"\A\p{L}{2,}\.\p{L}"), _CERTAIN),
            (
                exists(words, lambda word: _is_in_word_list(word, self.given_names)),
                _STRONG,
            ),
            (follows(self.titles), _STRONG),
            (several & ~opens_place, _CLEAR),
            (follows(self.person_cues), _CLEAR),
            (_is_in_word_list(right, self.person_verbs), _CLEAR),
            (follows(self.faint_person_cues), _FAINT),
            (right.rlike(r"\A(?:['’]s|\p{L}{3,}ed)\z"), _FAINT),
            (features["has_article"], -_CLEAR),
        )
        place = _sum_cue_weights(
            (is_known_place & ~several, _STRONG),
            (opens_place, _STRONG),
            (_has_suffix(last, self.place_endings), _CLEAR),
            (follows(self.place_cues), _CLEAR),
            (_is_in_word_list(right, self.place_nouns), _CLEAR),
            (follows(self.faint_place_cues), _FAINT),
        )
        odds = (
            (uncued + any_name + own).alias(label)
            for label, own in ((PERSON, person), (LOCATION, place))
        )
        return struct(features.alias("features"), *odds)


def resolve_language(language: str | Language) -> Language:
    """The word lists for a code in `LANGUAGES`; a `Language` of your own is taken as it is."""
    if isinstance(language, str) and language not in LANGUAGES:
        raise ValueError(
            f"there are no cue words for {language!r}; built in are {', '.join(LANGUAGES)}"
        )
    return _load_packaged_language(language) if isinstance(language, str) else language


def is_single_case(text: Column) -> Column:
    """Whether capitals tell nothing in the text, because it has none or nothing else."""
    return ~text.rlike(r"\p{Lu}") | ~text.rlike(r"[\p{Ll}&&[^ßµ]]")


def probabilities(person: Column, location: Column) -> dict[str, Column]:
    """The probability of each of `LABELS`, from the log-odds of the first two."""
    odds = exp(person), exp(location), lit(1.0)
    return {label: own / sum(odds) for label, own in zip(LABELS, odds)}


def predict_label(person: Column, location: Column) -> Column:
    """A struct of ``entity_type`` and ``confidence``, the probability of being a name at all, from two log-odds."""
    entity_type = when(person >= location, PERSON).otherwise(LOCATION)
    return struct(
        entity_type.alias("entity_type"),
        (1 - probabilities(person, location)[OTHER]).alias("confidence"),
    )


@cache
def _load_packaged_language(code: str) -> Language:
    lists = {}
    for name in ("shared", code):
        lists |= yaml.safe_load(
            resources.files(__package__).joinpath(f"languages/{name}.yml").read_bytes()
        )
    return Language(**{name: tuple(words.split()) for name, words in lists.items()})


def _with_predecessors(pieces: Column) -> Column:
    count = size(pieces) - 1
    return arrays_zip(
        F.slice(pieces, 1, count).alias("previous"),
        F.slice(pieces, 2, count).alias("piece"),
    )


def _sum_cue_weights(*cues: tuple[Column, float]) -> Column:
    return sum(when(applies, weight).otherwise(0.0) for applies, weight in cues)


def _is_in_word_list(word: Column, words: Sequence[str]) -> Column:
    return lit(f" {' '.join(words)} " if words else "").contains(
        concat(lit(" "), word, lit(" "))
    )


def _has_suffix(word: Column, endings: Sequence[str]) -> Column:
    return word.rlike(rf"\p{{L}}{{2}}(?:{_regex_alternation(endings)})\z")


def _regex_alternation(words: Iterable[str]) -> str:
    return "|".join(words) or "(?!)"
