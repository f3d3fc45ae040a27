"""Brute-force reference implementations of the operators, on lists of ``(doc_id, text)``."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    items = tuple(items) if isinstance(items, list) else items
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def shingles(items, width: int) -> set:
    return set(windows(items, min(width, len(items)))) if items else set()


def covered_positions(starts, width: int) -> set[int]:
    return {position for start in starts for position in range(start, start + width)}


def similar_pairs(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]


def components(n_nodes: int, edges) -> list[set[int]]:
    groups = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            for node in groups[dst]:
                groups[node] = groups[src]
    return groups


def line_dedup(rows) -> list[tuple]:
    """Remove near-duplicate lines. Assumes no ties between different texts with the same ID."""
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        for line_number, line in enumerate((text or "").split("\n")):
            if words(line):
                occurrences[line].append((doc_id is None, doc_id or 0, line_number))
    lines = list(occurrences)
    groups = components(
        len(lines), similar_pairs([shingles(line, 5) for line in lines], 80)
    )
    first_seen = {
        line: min(min(occurrences[lines[n]]) for n in group)
        for line, group in zip(lines, groups)
    }
    result = []
    for doc_id, text in rows:
        doc_lines = [] if text is None else text.split("\n")
        doc_key = (doc_id is None, doc_id or 0)
        retained_lines = [
            line
            for n, line in enumerate(doc_lines)
            if first_seen.get(line) in (None, (*doc_key, n))
        ]
        result.append(
            (
                doc_id,
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return result


def unigram_scores(rows) -> list[tuple]:
    def is_held_out(doc_id):
        return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 10 == 0

    tokenized = [(doc_id, [*words(lower(text)), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if is_held_out(doc_id) is False
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    result = []
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        result.append((doc_id, is_held_out(doc_id), len(tokens), n_known, total, score))
    return result


def repeated_bytes(rows, width: int = 400) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(window for _, data in encoded for window in windows(data, width))
    result = []
    for doc_id, data in encoded:
        removed_positions = covered_positions(
            (n for n, window in enumerate(windows(data, width)) if counts[window] > 1),
            width,
        )
        deduped_bytes = bytes(
            byte
            for position, byte in enumerate(data)
            if position not in removed_positions
        )
        n_spans = sum(
            position - 1 not in removed_positions for position in removed_positions
        )
        result.append(
            (doc_id, len(data), len(removed_positions), n_spans, deduped_bytes)
        )
    return result


def repeated_passages(rows, width: int = 50) -> list[tuple]:
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in windows(words(text), width):
            first_doc_ids.setdefault(window, doc_id)
    result = []
    for doc_id, text in rows:
        tokens = words(text)
        indexed_windows = [] if doc_id is None else enumerate(windows(tokens, width))
        removed_positions = covered_positions(
            (
                start
                for start, window in indexed_windows
                if first_doc_ids[window] < doc_id
            ),
            width,
        )
        deduped_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        result.append((doc_id, len(tokens), len(removed_positions), deduped_text))
    return result


def jaccard_components(rows, width: int = 4, threshold_pct: int = 85) -> list[tuple]:
    shingle_sets = [shingles(words(lower(text)), width) for _, text in rows]
    groups = components(len(rows), similar_pairs(shingle_sets, threshold_pct))
    component_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(shingle_set), component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    ]


def contamination(rows, benchmark) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        for window in shingles(tokenize(text), 13):
            ngram_index[window].add(item_id)
    result = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start, window in enumerate(windows(tokens, width)):
                if window in ngram_index:
                    matched_positions |= covered_positions([start], width)
                    matched_ids |= ngram_index[window] - {None}
        ids_digest = sha256(",".join(sorted(map(str, matched_ids))))
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        result.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(matched_ids),
                ids_digest,
                is_contaminated,
            )
        )
    return result


def standard_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def luhn_checksum(digits):
        return sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": bool,
        "ip": lambda value: max(map(int, value.split("."))) <= 255,
        "card": lambda value: 12 <= len(extract_digits(value)) <= 19
        and luhn_checksum(extract_digits(value)) % 10 == 0,
        "phone": lambda value: 9 <= len(extract_digits(value)) <= 15,
    }
    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if validators[kind](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(rows) -> list[tuple]:
    result = []
    for doc_id, text in rows:
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        counts = Counter(windows(tokens, 3))
        n_repeated = len(
            covered_positions(
                (
                    n
                    for n, trigram in enumerate(windows(tokens, 3))
                    if counts[trigram] > 1
                ),
                3,
            )
        )
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
        word_stats = len(tokens), sum(map(len, tokens))
        result.append(
            (
                doc_id,
                *word_stats,
                n_symbols,
                len(lines) - len(set(lines)),
                n_repeated,
                failed,
            )
        )
    return result
