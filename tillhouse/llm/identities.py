"""Counterfactual sentence generation by identity term substitution."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

# Neutral English identity terms, grouped by category. Terms in a category are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        "asexual",
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
    ),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "person", "woman"),
    ("boys", "girls", "men", "people", "women"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "teenage", "young"),
)

_SENTENCE_END = re.compile(r"[.!?\n]+")


class IdentitySwapper:
    """Generates counterfactual sentences by replacing identity terms with others from the same category."""

    def __init__(
        self, categories: Sequence[Sequence[str]] = IDENTITY_TERMS, variants: int = 3
    ):
        normalized = [[term.lower() for term in terms] for terms in categories]
        self._others = {
            term: others
            for terms in normalized
            for term in terms
            if (others := sorted({*terms} - {term}))
        }
        self._variants = variants
        self.alternatives = "|".join(
            map(re.escape, sorted(self._others, key=len, reverse=True))
        )
        self._term = re.compile(rf"\b(?:{self.alternatives})\b")

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield lowercased ``(original, counterfactual)`` pairs for each sentence containing an identity term.

        Substitutions are deterministic and depend only on the sentence.
        """
        for sentence in _SENTENCE_END.split(text.lower()):
            if self._others and self._term.search(sentence):
                seed = crc32(sentence.encode())
                yield from (
                    (sentence, self._swapped(sentence, seed + i))
                    for i in range(self._variants)
                )

    def _swapped(self, sentence: str, seed: int) -> str:
        def replace_term(match: re.Match[str]) -> str:
            candidates = self._others[match[0]]
            return candidates[seed % len(candidates)]

        return self._term.sub(replace_term, sentence)
