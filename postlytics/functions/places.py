"""Place name normalization, so that spelling variants are grouped together."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, trim


def _split_comma_list(text: str) -> tuple[str, ...]:
    return tuple(item.strip() for item in text.split(","))


# Region suffixes that can follow a city name: US states and DC, Canadian provinces and
# territories, their postal abbreviations, and countries. The code "wy" is not included,
# so "Casper, WY" keeps its suffix.
US_STATES = _split_comma_list("""
    alabama, alaska, arizona, arkansas, california, colorado, connecticut, delaware,
    district of columbia, florida, georgia, hawaii, idaho, illinois, indiana, iowa, kansas,
    kentucky, louisiana, maine, maryland, massachusetts, michigan, minnesota, mississippi,
    missouri, montana, nebraska, nevada, new hampshire, new jersey, new mexico, new york,
    north carolina, north dakota, ohio, oklahoma, oregon, pennsylvania, rhode island,
    south carolina, south dakota, tennessee, texas, utah, vermont, virginia, washington,
    west virginia, wisconsin, wyoming
""")
US_STATE_CODES = _split_comma_list("""
    ak, al, ar, az, ca, co, ct, dc, de, fl, ga, hi, ia, id, il, in, ks, ky, la, ma, md, me, mi,
    mn, mo, ms, mt, nc, nd, ne, nh, nj, nm, nv, ny, oh, ok, or, pa, ri, sc, sd, tn, tx, ut, va,
    vt, wa, wi, wv
""")
PROVINCES = _split_comma_list("""
    alberta, british columbia, manitoba, new brunswick, newfoundland and labrador,
    northwest territories, nova scotia, nunavut, ontario, prince edward island, quebec,
    saskatchewan, yukon
""")
PROVINCE_CODES = _split_comma_list("ab, bc, mb, nb, nl, ns, nt, nu, on, pe, qc, sk, yt")
COUNTRIES = _split_comma_list("""
    united states, usa, america, united kingdom, uk, england, scotland, wales,
    northern ireland, canada, india, nigeria, australia
""")
REGIONS = US_STATE_CODES + PROVINCE_CODES + COUNTRIES + US_STATES + PROVINCES


_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"


def _whole_word_pattern(pattern: str) -> str:
    """Add word boundaries to a pattern. Unlike ``\\b``, they behave the same in every Java
    version and are only checked after the pattern itself has matched.
    """
    return f"{pattern}(?<!{_WORD_CHARACTER}{pattern})(?!{_WORD_CHARACTER})"


# Aliases of major cities. "ny" and "la" are also state codes, so they must match the whole string.
_ALIASES = (
    (_whole_word_pattern("new york city"), "new york"),
    (_whole_word_pattern("nyc"), "new york"),
    (_whole_word_pattern("sf"), "san francisco"),
    (_whole_word_pattern("washington,? d ?c"), "washington"),
    (r"\Any\z", "new york"),
    (r"\Ala\z", "los angeles"),
)

_PUNCTUATION = ((r"\([^)]*\)", ""), ("[.']", ""), (r"\s+", " "), (" ?, ?", ", "))

# Group the alternatives by first letter to avoid testing each word against every region.
_REGION = "|".join(
    f"{initial}(?:{'|'.join(region[1:] for region in regions)})"
    for initial, regions in groupby(sorted(REGIONS), key=lambda region: region[0])
)

# Possessive quantifiers prevent a stack overflow on locations with thousands of suffixes.
_SUFFIX_PATTERNS = (
    rf"(?:, (?:{_REGION})(?=,|\z))++\z",
    rf"(?: (?:{_REGION})(?= |\z))++\z",
    rf"(?=[, c])(?:,? ?{_whole_word_pattern('(?:city|country)')})++\z",
    r", ?\z",
)


def canonical_place(location: Column) -> Column:
    """Reduce free text such as ``New York City, NY`` to a name such as ``new york``.

    Remarks in brackets and punctuation go, well-known aliases are resolved, and regions and
    the words "city" and "country" are taken off the end. A null location gives ``''``.
    """
    name = lower(trim(location))
    for pattern, replacement in (
        *_PUNCTUATION,
        *_ALIASES,
        *((suffix, "") for suffix in _SUFFIX_PATTERNS),
    ):
        name = regexp_replace(name, pattern, replacement)
    return coalesce(trim(name), lit(""))
