"""Pure Python reference for the default quality rules' language profiles and divergence tests."""

import math
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import takewhile
from statistics import median
from typing import NamedTuple

import xxhash

from tests.llm.corpus import WORD


class LanguageProfile(NamedTuple):
    documents: int
    typical: bool
    words: list[str]
    word_shares: list[float]
    class_shares: list[float]


def is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def count_char_classes(text: str) -> list[int]:
    """Count uppercase letters, digits, periods/commas, symbols, whitespace and other letters."""
    counts = [0] * 6
    for character, count in Counter(text).items():
        category = unicodedata.category(character)
        is_space = not WORD.match(character)
        is_symbol = not (is_space or is_letter(character))
        flags = [
            category == "Lu",
            category[0] == "N",
            character in ".,",
            is_symbol,
            is_space,
            True,
        ]
        counts[flags.index(True)] += count
    return counts


def count_spellings(text: str) -> Counter:
    return Counter(
        "".join(takewhile(is_letter, word)) for word in WORD.findall(text.lower())
    )


def distance(left: list, right: list) -> float:
    pairs = [(p / sum(left), q / sum(right)) for p, q in zip(left, right)]
    terms = (x * math.log2(2 * x / sum(pair)) / 2 for pair in pairs for x in pair if x)
    return math.sqrt(abs(sum(terms)))


def common_words(texts: list[str]) -> dict[str, float]:
    folds = defaultdict(Counter)
    shares = defaultdict(list)
    for text in texts:
        # Match Spark's xxhash64, which uses seed 42 and returns a signed value.
        fold = int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True) % 3
        folds[fold].update(count_spellings(text))
    for counts in folds.values():
        for word in sorted(
            counts.keys() - {""}, key=lambda word: (-counts[word], word)
        )[:40]:
            shares[word].append(counts[word] / counts.total())
    ranked = sorted(
        (-median(values), word) for word, values in shares.items() if len(values) > 1
    )
    return dict(sorted((word, -share) for share, word in ranked[:20]))


def fit_language_profiles(rows: list[tuple]) -> dict[str, LanguageProfile]:
    def round_share(share: float) -> float:
        return float(Decimal(repr(share)).quantize(Decimal("0.001"), ROUND_HALF_UP))

    profiles = {}
    for lang in {lang for *_, lang in rows} - {None}:
        texts = [
            text for _, text, doc_lang in rows if doc_lang == lang and text is not None
        ]
        shares = [
            [round_share(n / len(t)) for n in count_char_classes(t)]
            for t in texts
            if len(t) >= 100
        ]
        if len(shares) >= 10 and (top_words := common_words(texts)):
            word_shares = [*top_words.values(), 1 - sum(top_words.values())]
            class_shares = [median(column) for column in zip(*shares)]
            profiles[lang] = LanguageProfile(
                len(shares), False, list(top_words), word_shares, class_shares
            )

    weighted_profiles = [
        profile for profile in profiles.values() for _ in range(profile.documents)
    ]
    class_medians = [
        median(column)
        for column in zip(*(profile.class_shares for profile in weighted_profiles))
    ]
    oov_share = median(profile.word_shares[-1] for profile in weighted_profiles)
    for lang, profile in profiles.items():
        word_shares = distance(
            [1 - profile.word_shares[-1], profile.word_shares[-1]],
            [1 - oov_share, oov_share],
        )
        is_typical = (
            distance(profile.class_shares, class_medians) <= 0.1 and word_shares <= 0.16
        )
        profiles[lang] = profile._replace(typical=is_typical)
    return profiles


def evaluate_quality(
    text: str, lang: str | None, profiles: dict, base_failed: bool
) -> tuple:
    """Return whether the text passes, the last language checked, and both distances."""
    word_counts = count_spellings(text)

    def count_hits(lang: str) -> list[int]:
        return [word_counts[word] for word in profiles[lang].words]

    def check_language(lang: str) -> tuple:
        checks = (
            (count_char_classes(text), profiles[lang].class_shares, 100, 0.2),
            (
                [*count_hits(lang), word_counts.total() - sum(count_hits(lang))],
                profiles[lang].word_shares,
                50,
                0.32,
            ),
        )
        passed, distances = True, []
        for counts, shares, min_count, threshold in checks:
            distances.append(
                distance(counts, shares) if sum(counts) >= min_count else None
            )
            noise = 2 * (len(shares) - 1) / (8 * math.log(2) * max(sum(counts), 1))
            passed &= (distances[-1] or 0) ** 2 <= threshold**2 + noise
        return passed, lang, *distances

    declared_result = check_language(lang) if lang in profiles else None
    if base_failed:
        return False, *(declared_result[1:] if declared_result else [None] * 3)
    candidates = [
        (-sum(count_hits(code)), -p.documents, code)
        for code, p in profiles.items()
        if p.typical
    ]
    if candidates and (
        declared_result is None
        or (not declared_result[0] and -min(candidates)[0] > 2 * sum(count_hits(lang)))
    ):
        return check_language(min(candidates)[2])
    return declared_result or (True, None, None, None)
