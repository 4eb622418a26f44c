"""Tests for the license scan against a brute-force comparison of every block with every template."""

import random
import re
from itertools import pairwise

import pytest

from signalmill.llm.license_scan import scan_licenses
from signalmill.llm.license_templates import PHRASES, TEMPLATES
from tests.llm.corpus import documents, apply_random_edits, generate_text

NOTICES = [(label, text) for label, texts in TEMPLATES.items() for text in texts]


def tokenize(text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def brute_force_license_scan(text: str, threshold_pct: int) -> tuple:
    words = tokenize(text)
    stride = 2 * max(len(tokenize(notice)) for _, notice in NOTICES)
    tokenized_phrases = [(tokenize(phrase), label) for phrase, label in PHRASES.items()]
    phrase_matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in tokenized_phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    notice_matches = set()
    for start in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
        for label, notice in NOTICES:
            template_bigrams = set(pairwise(tokenize(notice)))
            if 100 * len(block_bigrams & template_bigrams) >= threshold_pct * len(
                template_bigrams
            ):
                notice_matches.add(
                    (
                        start,
                        label,
                        len(block_bigrams & template_bigrams) / len(template_bigrams),
                    )
                )
    return len(words), phrase_matches, sorted(notice_matches)


@pytest.mark.parametrize("percent", [60, 90])
def test_findings_match_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = [
        f"{generate_text(rng, rng.randint(0, 150))}\n{apply_random_edits(rng, notice, rng.randint(0, 2))} {generate_text(rng, 20)}"
        for _, notice in NOTICES * 8
    ]
    texts += [
        None,
        "",
        "mit",
        "license",
        "MIT_LICENSE, cc-by CC BY",
        "émit license",
        f"{generate_text(rng, 20_000)} Apache\nLicense",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[5])]
    actual = scan_licenses(
        documents(spark, [*rows, (None, texts[0])]), percent=percent
    ).collect()
    assert sorted(actual) == sorted(
        (doc_id, *brute_force_license_scan(text or "", percent))
        for doc_id, text in rows
    )
    assert sum(bool(row.notices) for row in actual) > 80


def test_detects_notice_across_comment_lines_and_distinguishes_variants(spark):
    header = (
        "/* Redistribution and use in source\n * and binary forms, with or without\n"
        " * modification, are permitted provided\n"
    )
    texts = [
        f"{header} * that the following conditions hold",
        "Licensed under CC BY-NC 4.0.",
    ]
    actual = (
        scan_licenses(documents(spark, enumerate(texts)))
        .select("doc_id", "notices.label")
        .collect()
    )
    assert sorted(actual) == [(0, ["bsd"]), (1, ["cc-by-nc-4.0"])]
