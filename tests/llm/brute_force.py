"""The operators' results, worked out in the plainest way."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.support import words_of

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def covered_by(repeated: Counter, words: list[str], width: int) -> set[int]:
    starts = [
        start
        for start, window in enumerate(windows(words, width))
        if repeated[window] > 1
    ]
    return {start + step for start in starts for step in range(width)}


def base_counts(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    repeats = len(covered_by(Counter(windows(words, 5)), words, 5))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "base_failed": len(words) < 10 or 100 * repeats > 20 * len(words),
    }


def kept_words(texts: list, width: int) -> list[list[str]]:
    seen = Counter(
        window for text in texts for window in windows(words_of(text), width)
    )
    removed = [covered_by(seen, words_of(text), width) for text in texts]
    return [
        [word for at, word in enumerate(words_of(text)) if at not in gone]
        for text, gone in zip(texts, removed)
    ]


def shingles(text: str | None) -> set[tuple]:
    words = words_of((text or "").translate(_LOWER))
    return set(windows(words, min(5, len(words)))) if words else set()


def linked_pairs(texts: dict, percent: int = 80) -> set[tuple]:
    sets = {key: shingles(text) for key, text in texts.items()}
    return {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if (shared := len(sets[a] & sets[b]))
        and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared)
    }


def components(texts: dict, percent: int = 80) -> dict:
    neighbours = defaultdict(set)
    for a, b in linked_pairs(texts, percent):
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for smallest in sorted(texts):
        waiting = [smallest]
        while waiting:
            node = waiting.pop()
            if node not in labels:
                labels[node] = smallest
                waiting += neighbours[node]
    return labels


def plain_secrets(text: str | None) -> list[tuple]:
    names = "(password|passwd|secret|token|api_?key)"
    shapes = [
        (
            "assign",
            re.compile(
                names + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
            ),
            2,
            6,
        ),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    found = [
        (match.start(), order, kind, match.end())
        for order, (kind, shape, group, length) in enumerate(shapes)
        for match in shape.finditer(text or "")
        if len(match[group]) >= length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]
