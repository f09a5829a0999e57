"""Brute-force reference implementations of the corpus operators in pure Python."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def find_repeated_positions(texts: list[list[str]], width: int) -> list[set[int]]:
    """For each text, return the word positions covered by an n-gram that occurs at least twice in the corpus."""
    ngram_counts = Counter(ngram for text in texts for ngram in windows(text, width))
    starts_by_text = (
        [i for i, ngram in enumerate(windows(text, width)) if ngram_counts[ngram] > 1]
        for text in texts
    )
    return [
        {start + offset for start in starts for offset in range(width)}
        for starts in starts_by_text
    ]


def near_duplicates(
    texts: list[str | None], width: int = 5, threshold_pct: int = 75
) -> list[tuple[int, int, int]]:
    """For each text, return its shingle count, the lowest index in its cluster, and its direct match count."""
    tokenized = [split_words(lower(text)) for text in texts]
    shingle_sets = [
        set(windows(words, min(width, len(words)))) if words else set()
        for words in tokenized
    ]
    cluster_ids, degrees = list(range(len(texts))), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and b
            and 100 * (overlap := len(a & b))
            >= threshold_pct * (len(a) + len(b) - overlap)
        ):
            degrees.update((i, j))
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return [
        (len(shingles), cluster_ids[idx], degrees[idx])
        for idx, shingles in enumerate(shingle_sets)
    ]


def contamination(
    texts: list[str | None], items: list[tuple], width: int = 13
) -> list[tuple[int, int, list]]:
    """For each text, return its word count, the count of words in benchmark phrases, and the matched item ids."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    phrase_index = defaultdict(set)
    for item_id, text in items:
        for phrase in filter(
            None, windows(tokenize(text), min(width, len(tokenize(text))))
        ):
            phrase_index[phrase].add("" if item_id is None else str(item_id))
    results, lengths = [], set(map(len, phrase_index))
    for words in map(tokenize, texts):
        matches = [
            (start, phrase)
            for n in lengths
            for start, phrase in enumerate(windows(words, n))
            if phrase in phrase_index
        ]
        hit_positions = {
            start + offset for start, phrase in matches for offset in range(len(phrase))
        }
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(
                    {item for _, phrase in matches for item in phrase_index[phrase]}
                ),
            )
        )
    return results


def without_repeated_lines(
    texts: list[str | None], min_lines: int = 3, min_chars: int = 200
) -> list:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = [
            line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")
        ], set()
        nonblank_indices = [i for i, line in enumerate(lines) if line]
        for indices in (
            window
            for size in range(1, min_lines + 1)
            for window in windows(nonblank_indices, size)
        ):
            run = tuple(lines[i] for i in indices)
            if run in seen and (
                len(run) == min_lines or sum(map(len, run)) >= min_chars
            ):
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        results.append(
            text
            and "\n".join(
                line
                for i, line in enumerate(text.split("\n"))
                if i not in removed_indices
            )
        )
    return results


def quality_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(find_repeated_positions([words], 3)[0])
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text or "")
        if len(match[2]) >= 8
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """Return the URL's host, path, most specific matching rule and verdict."""
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = lower(host), slash + rest
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )
