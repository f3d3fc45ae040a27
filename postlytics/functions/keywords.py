"""The four post classes and the built-in keyword rules that assign them."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, get, lit, when

CLASSES = REQUEST, OFFER, DAMAGE, OTHER = (0, 1, 2, 3)
CLASS_NAMES = ("Request/Need", "Offer/Donation", "Damage/Impact", "Other")

# Phrases for each class, matched as substrings of the lowercased text (even inside a word).
PHRASES = {
    REQUEST: (
        "need",
        "help",
        "urgent",
        "please send",
        "request",
        "rescue",
        "shelter needed",
        "trapped",
        "asap",
        "please",
    ),
    OFFER: (
        "donate",
        "donations",
        "volunteer",
        "offering",
        "provide",
        "supplies available",
        "fundraiser",
    ),
    DAMAGE: (
        "damage",
        "flooded",
        "power out",
        "outage",
        "sewage",
        "water",
        "roads closed",
        "bridge",
        "hospital",
    ),
}

# Hashtags for each class, matched case-insensitively against the whole tag.
TAGS = {
    REQUEST: ("help", "rescue", "needs", "shelter"),
    OFFER: ("donate", "volunteer", "relief", "fundraiser"),
    DAMAGE: ("flood", "damage", "powerout", "water", "sewage"),
}


class Rule(NamedTuple):
    """A keyword-to-class rule. ``kind`` is ``text`` for a phrase and ``tag`` for a hashtag."""

    class_idx: int
    kind: str
    keyword: str

    def matches(self, lower_text: Column, lower_tags: Column) -> Column:
        """Return true if the rule matches, otherwise false or null."""
        if self.kind == "text":
            return lower_text.contains(self.keyword)
        return array_contains(lower_tags, self.keyword)

    def is_implied(self) -> bool:
        """Return whether this phrase is redundant because it contains another of the same class."""
        other_phrases = set(PHRASES[self.class_idx]) - {self.keyword}
        return self.kind == "text" and any(
            phrase in self.keyword for phrase in other_phrases
        )


# Ordered by precedence: request, then offer, then damage.
RULES = tuple(
    Rule(class_idx, kind, keyword)
    for class_idx in (REQUEST, OFFER, DAMAGE)
    for kind, keywords in (("text", PHRASES), ("tag", TAGS))
    for keyword in keywords[class_idx]
)


def keyword_class(lower_text: Column, lower_tags: Column) -> Column:
    """Return the first class with a matching built-in rule, or ``OTHER``."""

    def label_if_matched(class_idx: int) -> Column:
        class_rules = (
            rule
            for rule in RULES
            if rule.class_idx == class_idx and not rule.is_implied()
        )
        matched = reduce(
            or_, (rule.matches(lower_text, lower_tags) for rule in class_rules)
        )
        return when(matched, class_idx)

    return coalesce(*map(label_if_matched, PHRASES), lit(OTHER))


def class_name(class_idx: Column | str) -> Column:
    return get(lit(list(CLASS_NAMES)), class_idx)
