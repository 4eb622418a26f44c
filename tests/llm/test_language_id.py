"""Tests for language identification on held-out texts, covering each type of evidence. All sites are fictional."""

import random

import pytest

from signalmill.llm.language_id import (
    extract_document_evidence,
    extract_page_evidence,
    identify_languages,
    filter_by_language,
)
from signalmill.llm.language_model import fit_language_model
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, documents, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# A word that all three languages use equally often.
AMBIGUOUS_WORD = "radio"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f"{generate_text(rng, 40, lang)} {AMBIGUOUS_WORD}", lang, None)
        for doc_id, lang in enumerate([*SYLLABLES] * 200)
    ]
    edge_case_rows = [
        (-1, None, "en", None),
        (-2, "ignored", None, None),
        (None, "ignored", "xx", None),
    ]
    return fit_language_model(
        documents(spark, rows + edge_case_rows, DOCUMENTS_SCHEMA),
        examples_per_language=100,
    )


def test_context_disambiguates_short_texts_without_overriding_long_texts(spark, model):
    rng = random.Random(2)
    site_languages = {
        "a.shop.com": "fr",
        "b.blog.com": "en",
        "c.blog.com": "en",
        "zeitung.de": "de",
    }
    baseline_cases = [
        (site, lang, generate_text(rng, 30, lang), lang)
        for site, lang in site_languages.items()
        for _ in range(40)
    ]
    cases = [
        ("a.shop.com", None, AMBIGUOUS_WORD, "fr"),
        ("new.shop.com", None, AMBIGUOUS_WORD, "fr"),
        ("unseen.de", None, AMBIGUOUS_WORD, "de"),
        ("unseen.net", None, AMBIGUOUS_WORD, "en"),
        ("other.org", "FR-ca", AMBIGUOUS_WORD, "fr"),
        ("zeitung.de", "de", generate_text(rng, 60, "en"), "en"),
        ("zeitung.de", "ru", "Совсем другой язык и другое письмо", "und"),
        ("zeitung.de", "de", "12 345 !", "und"),
    ]
    hidden_html = f"<script>{generate_text(rng, 99, 'de')}</script><!-- {generate_text(rng, 99, 'de')} -->"
    pages = [
        (
            page_id,
            f"http://{site}/",
            f"""<html {f'lang="{declared_lang}"' if declared_lang else ""}>{hidden_html}<p>{text}</p>""",
        )
        for page_id, (site, declared_lang, text, _) in enumerate(cases + baseline_cases)
    ]
    evidence_df = extract_page_evidence(
        documents(
            spark, [*pages, (999, None, None)], "page_id long, url string, html string"
        )
    )
    actual = collect_sorted_rows(
        identify_languages(evidence_df, model, keys=["page_id"]),
        "page_id",
        "language",
        "accepted",
    )
    expected = [
        (page_id, case[3], case[3] != "und")
        for page_id, case in enumerate(cases + baseline_cases)
    ]
    assert actual == [*expected, (999, "und", False)]


def test_filter_keeps_requested_languages_and_deduplicates(spark, model):
    rng = random.Random(3)
    texts = [
        None,
        "",
        "1 2 3",
        generate_text(rng, 9, "fr"),
        generate_text(rng, 9, "de").upper(),
        generate_text(rng, 100_000, "en"),
    ]
    docs = documents(
        spark,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)] * 2,
        DOCUMENTS_SCHEMA,
    )
    filtered_df = filter_by_language(docs, model, wanted=["de", "en"])
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id", "language"
    ) == [(4, "extra"), (5, "extra")]
    assert filter_by_language(docs, fit_language_model(docs)).count() == len(texts)


def test_fits_and_accepts_rarest_of_hundreds_of_languages(spark):
    # Synthetic languages, each with its own three-character alphabet.
    texts = {
        f"x{i:03}": "".join(chr(0x4E00 + 3 * i + offset) for offset in range(3)) * 9
        for i in range(205)
    }
    labels = [*texts, *list(texts)[:200]]
    docs = documents(
        spark,
        [(doc_id, texts[lang], lang, None) for doc_id, lang in enumerate(labels)],
        DOCUMENTS_SCHEMA,
    )
    model = fit_language_model(docs)
    assert model.languages == ["und", *texts]
    actual = collect_sorted_rows(
        identify_languages(extract_document_evidence(docs), model),
        "doc_id",
        "language",
        "accepted",
    )
    assert actual == [(doc_id, lang, True) for doc_id, lang in enumerate(labels)]
