"""Regex pre-tokenization using Unicode 16 character classes.

Tokenizer libraries are built against that version, while the `regex` module tracks later ones.
They treat newer letters as symbols, which shifts the split boundaries and changes the token IDs.
"""

import re

import regex

# Code points of the letters and digits added in Unicode 17 and 18.
NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

_CHAR_RANGES = [
    "-".join(chr(int(bound, 16)) for bound in span.split("-"))
    for span in NEWER_UNICODE_RANGES
]
_BMP_RANGES = [span for span in _CHAR_RANGES if ord(span[0]) <= 0xFFFF]
# The first character class is a single table lookup, so most characters skip the full range scan.
_NEWER_CHAR_PATTERN = re.compile(
    f"[{''.join(_BMP_RANGES)}\U00010000-\U0010ffff](?<=[{''.join(_CHAR_RANGES)}])"
)
_UNASSIGNED_CHAR = "\uffff"


def split(pattern: "regex.Pattern", text: str) -> list[str]:
    """Return the matches of `pattern`, treating `NEWER_UNICODE_RANGES` as unassigned."""
    if text.isascii() or not _NEWER_CHAR_PATTERN.search(text):
        return pattern.findall(text)
    masked = _NEWER_CHAR_PATTERN.sub(_UNASSIGNED_CHAR, text)
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]
