"""Keyword rules that map a free-text description to one of six weather classes."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from skysift.functions.parsing import ascii_lower

Rules = Mapping[str, Sequence[str]]

# Lowercase keywords for each class. Classes are ordered from highest to lowest priority.
RULES: Rules = {
    "thunderstorm": ("squall", "thunderstorm"),
    "rainy": ("drizzle", "rain"),
    "snowy": ("sleet", "snow"),
    "cloudy": ("cloud",),
    "foggy": ("fog", "mist", "haze"),
    "sunny": ("clear", "sun"),
}

CLASSES = tuple(sorted(RULES))


def match_keywords(description: Column, rules: Rules = RULES) -> dict[str, Column]:
    """Return whether each keyword is a substring of the description, ignoring ASCII case."""
    lowercased = ascii_lower(coalesce(description, lit("")))
    return {
        word: lowercased.contains(word) for words in rules.values() for word in words
    }


def match_classes(description: Column, rules: Rules = RULES) -> dict[str, Column]:
    """Return a non-null boolean column per class that is true if any of its keywords match."""
    matches = match_keywords(description, rules)
    return {
        name: reduce(or_, (matches[word] for word in words))
        for name, words in rules.items()
    }


def classify(description: Column, rules: Rules = RULES) -> Column:
    """Return the highest-priority matching class, or null if none matches."""
    matches = match_classes(description, rules)
    return coalesce(*(when(is_match, name) for name, is_match in matches.items()))
