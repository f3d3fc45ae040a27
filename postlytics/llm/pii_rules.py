"""Where personal data may lie in a text, and the noisy labelers that vote on each place."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "address", "name")

YES, ABSTAIN, NO = 1, 0, -1

# Gazetteers: common given and family names, mail providers, street types, and capitalised
# words that indicate a non-person entity.
GIVEN_NAMES = frozenset(
    """ahmed alice ana anna antonio carlos carmen charles daniel david elizabeth emma fatima hans
    james jane jean jennifer john jose juan julia laura linda luis maria marie mary michael
    mohammed patricia paul peter pierre richard robert sarah sophie thomas wei william""".split()
)
FAMILY_NAMES = frozenset(
    """bernard brown chen davis doe dubois fischer garcia gonzalez johnson jones khan kim lee
    lopez martin martinez miller müller nguyen rodriguez rossi schmidt schneider singh smith
    taylor wang williams wilson""".split()
)
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud mail outlook proton yahoo".split()
)
STREET_TYPES = frozenset(
    "avenue ave boulevard blvd drive lane road rd street st".split()
)
IMPERSONAL_WORDS = frozenset(
    """a and bank city college commons company county for foundation general in inc license ltd
    new of public river saint san states the united university""".split()
)

# Context keywords that indicate each PII kind, and keywords that indicate non-PII identifiers.
CUES = {
    "email": "address contact email mail reach write",
    "ip": "address client host ip login",
    "card": "amex card credit debit mastercard visa",
    "phone": "call cell contact fax mobile phone reach tel telephone",
    "national_id": "security social ssn taxpayer",
    "iban": "account bank iban transfer",
    "secret": "apikey bearer key passwd password pwd secret token",
    "address": "address deliver home live lives ship",
    "name": "dear dr mr mrs ms name named prof regards signed",
}
NEGATIVE_CUES = frozenset(
    "build checksum commit invoice isbn item md5 order release serial sha256 sku version".split()
)
UNITS = frozenset(
    "bytes dollars eur euros kg km miles people tons units usd years".split()
)

_CONTEXT_CHARS = 40
_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W_]+")

# The lookbehind does not affect the matches. It avoids quadratic time on long runs of digits.
_NUMERIC_BASE_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NUMERIC_CANDIDATE_PATTERNS = (
    (
        "phone",
        re.compile(r"((?:\(\d{2,4}\) ?|\b\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4})\b", re.A),
    ),
    ("national_id", re.compile(r"\b(\d{3}-\d{2}-\d{4})\b", re.A)),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?)\b", re.A),
    ),
    ("secret", re.compile(r"(?<![\w-])(?=[A-Za-z_-]*\d)([\w-]{20,})", re.A)),
    ("address", re.compile(r"\b([0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,4})\b")),
)
_OTHER_CANDIDATE_PATTERNS = (
    ("secret", re.compile(r"""[=:] ?["']([^\s"']{6,200})["']""")),
    ("name", re.compile(r"([A-Z][a-zß-ÿ]{1,20}(?: [A-Z][a-zß-ÿ]{1,20}){1,2})\b")),
)
_OBFUSCATED_EMAIL = re.compile(
    r"\b([\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+)"
)
_COMMON_FORMATS = {
    "email": r".+\W[A-Za-z]{2,10}",
    "ip": r"(\d{1,3}\.){3}\d{1,3}",
    "card": r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -]?)\d{6}\2\d{5}",
    "phone": r"\+\d{1,3}[ .-].{7,18}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "iban": r"[A-Z]{2}\d{2}.{11,38}",
    "secret": r"(?=.*\d)(?=.*[A-Za-z])([a-z]{2,4}[_-])?[A-Za-z\d]{20,}",
    "address": r"\d+ .+ (Street|Avenue|Road|Lane)",
}


class Candidate(NamedTuple):
    """A candidate PII span, in code point offsets, with its lowercased tokens and context.

    ``base`` marks a base pattern match that passes validation. These are always reported.
    """

    kind: str
    start: int
    end: int
    base: bool
    value: str
    words: list[str]
    before: list[str]
    after: list[str]
    assigned: bool


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield candidates deduplicated by kind and span, in time linear in the text length."""
    seen = set()
    for kind, start, end, is_base_pattern in _iter_pattern_matches(text):
        if (kind, start, end) not in seen:
            seen.add((kind, start, end))
            value = text[start:end]
            prefix = text[max(start - _CONTEXT_CHARS, 0) : start]
            base = is_base_pattern and _passes_check(kind, value)
            context = (
                _tokenize(prefix)[-3:],
                _tokenize(text[end : end + _CONTEXT_CHARS])[:1],
            )
            assigned = prefix.rstrip("\"' ").endswith(("=", ":"))
            yield Candidate(
                kind, start, end, base, value, _tokenize(value), *context, assigned
            )


def check_vote(span: Candidate) -> int:
    """Pattern labeler: vote on checksum and range validation, or abstain if none applies."""
    is_valid = _passes_check(span.kind, span.value)
    return ABSTAIN if is_valid is None else YES if is_valid else NO


def layout_vote(span: Candidate) -> int:
    """Pattern labeler: vote YES if the value matches a common format for its kind."""
    pattern = _COMMON_FORMATS.get(span.kind)
    return YES if pattern and re.fullmatch(pattern, span.value) else ABSTAIN


def filler_vote(span: Candidate) -> int:
    """Pattern labeler: vote NO on placeholder values that repeat a single character or word."""
    has_repeats = span.kind in ("name", "address") and len(set(span.words)) < len(
        span.words
    )
    return NO if has_repeats or len(set("".join(span.words))) <= 1 else ABSTAIN


def gazetteer_vote(span: Candidate) -> int:
    """Gazetteer labeler: match known given names, mail providers, street types and card issuers."""
    gazetteers = {"name": GIVEN_NAMES, "email": MAIL_PROVIDERS, "address": STREET_TYPES}
    if span.kind == "card":
        return YES if span.value.startswith(("34", "37", "4", "5", "6011")) else NO
    return (
        YES
        if any(word in gazetteers.get(span.kind, ()) for word in span.words)
        else ABSTAIN
    )


def person_vote(span: Candidate) -> int:
    """Gazetteer labeler: vote NO on places and organisations, and YES on known family names."""
    if span.kind != "name":
        return ABSTAIN
    if not IMPERSONAL_WORDS.isdisjoint(span.words):
        return NO
    return YES if span.words[-1] in FAMILY_NAMES else ABSTAIN


def cue_vote(span: Candidate) -> int:
    """Context labeler: vote YES if a keyword for this kind closely precedes the span."""
    return YES if set(CUES[span.kind].split()).intersection(span.before) else ABSTAIN


def counter_cue_vote(span: Candidate) -> int:
    """Context labeler: vote NO if a non-PII keyword precedes the span or a unit follows it."""
    negative_cues = NEGATIVE_CUES.intersection(span.before) or UNITS.intersection(
        span.after
    )
    return NO if negative_cues else ABSTAIN


def field_vote(span: Candidate) -> int:
    """Context labeler: vote YES if the span is the value of a field named after this kind."""
    key_matches = (
        span.assigned and span.before and span.before[-1] in CUES[span.kind].split()
    )
    return YES if key_matches else ABSTAIN


LABELERS = (
    check_vote,
    layout_vote,
    filler_vote,
    gazetteer_vote,
    person_vote,
    cue_vote,
    counter_cue_vote,
    field_vote,
)


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(kind, start, end, is_base_pattern)``, with base pattern matches first."""
    candidate_patterns = list(_OTHER_CANDIDATE_PATTERNS)
    if "@" in text:
        yield from (("email", *span, True) for span in _find_email_spans(text))
    if _DIGIT.search(text):
        candidate_patterns += _NUMERIC_CANDIDATE_PATTERNS
        for kind, pattern in _NUMERIC_BASE_PATTERNS.items():
            matches = (
                m for m in pattern.finditer(text) if kind != "card" or len(m[0]) >= 12
            )
            yield from ((kind, *match.span(), True) for match in matches)
    if "at]" in text or "at)" in text:
        candidate_patterns.append(("email", _OBFUSCATED_EMAIL))
    for kind, pattern in candidate_patterns:
        yield from ((kind, *match.span(1), False) for match in pattern.finditer(text))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost non-overlapping email spans by extending each domain match to the left."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _passes_check(kind: str, value: str) -> bool | None:
    digits = _DIGIT.findall(value)
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    if kind == "phone" and value.startswith("+"):
        return 9 <= len(digits) <= 15
    if kind == "iban":
        compact = value.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    return None


def _luhn_sum(digits: list[str]) -> int:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted)
