"""How surprising each pair of characters is in names and paths that people write.

Such tokens keep to one kind of character for a while and use letters as often as
English does.  A pair's probability is thus that of the second character's kind
after the first one's, times its share within the kind.
"""

from __future__ import annotations

import math
import string

KINDS = [string.digits, string.ascii_lowercase, string.ascii_uppercase, "+/-_"]
CHARACTERS = "".join(KINDS)
# Chances of the next character's kind, in the order of KINDS, after a character of each kind.
CHANGES = [
    [0.70, 0.12, 0.06, 0.12],
    [0.02, 0.89, 0.04, 0.05],
    [0.03, 0.47, 0.45, 0.05],
    [0.10, 0.65, 0.20, 0.05],
]
# Per cent of each letter, a to z, in English text.
LETTERS = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
           6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074]


def pair_bits() -> list[float]:
    """The negative binary logarithm of every pair's probability, both characters in the order of CHARACTERS."""
    letters = [share / sum(LETTERS) for share in LETTERS]
    shares = [[1 / 10] * 10, letters, letters, [1 / 4] * 4]
    return [-math.log2(change * share)
            for kind, changes in zip(KINDS, CHANGES) for _ in kind
            for change, within in zip(changes, shares) for share in within]
