"""Languages with few documents in a large table."""

import random

import pytest

from tallybus.llm import language, quality


@pytest.fixture(scope="module")
def mostly_english(spark):
    # Texts made up for the test: 30 German ones among 3,000 English ones.
    rng = random.Random(5)
    words = {"en": "the cat sat on that mat with its old friend".split(), "de": "der hund lief über die wiese und bellte sehr laut".split()}
    rows = [(k, " ".join(rng.choices(words[x], k=120)), x) for k, x in enumerate(["en"] * 3000 + ["de"] * 30)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_a_rare_language_has_a_quality_reference(mostly_english):
    references = quality.fit_references(mostly_english)
    assert references.languages == ["de", "en"]
    german = mostly_english.where("lang = 'de'")
    assert all(r["word_distance"] < 0.3 for r in quality.quality_rules(german, references).collect())


def test_a_rare_language_is_predicted(mostly_english):
    model = language.fit_language_model(mostly_english, max_documents=100, max_items=400)
    found = language.identify_languages(mostly_english.where("lang = 'de'"), model).collect()
    assert {r["lang_pred"] for r in found} == {"de"}
