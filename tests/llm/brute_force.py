"""Brute-force reference implementations of the corpus operators."""

import os
import re
from itertools import combinations

import pytest
import sentencepiece
import tokenizers

from tests.llm.corpora import build_shingles, tokenize_words


def all_links(rows, threshold=0.8):
    shingles = {
        doc_id: build_shingles(tokenize_words(text))
        or {tuple(tokenize_words(text)) or text}
        for doc_id, text in rows
    }
    jaccard_scores = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    return {pair: score for pair, score in jaccard_scores.items() if score >= threshold}


def find_repeated_spans(rows, min_bytes):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1):
            if content[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(content[start : start + min_bytes])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        expected[doc_id] = (
            len(content),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            deduplicated,
        )
    return expected


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def find_pii_seed_spans(text):
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 16 <= len(digits := extract_digits(candidate)) <= 19
            and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (pii_type, *m.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def get_tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files.",
            pytrace=False,
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(path):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))
