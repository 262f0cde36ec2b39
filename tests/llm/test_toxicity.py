"""Test fuzzy matching against a reference edit distance, context-aware scoring and held-out accuracy.

The insults here are made up for the tests.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from farelake.llm import lexicon, queries, toxicity
from farelake.operators.frames import literal_frame
from farelake.sources import datasets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents,
    prose,
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def make_labels(spark, rows):
    return literal_frame(spark, rows, "doc_id BIGINT, toxic INT")


def scores(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in sorted(
            toxicity.score(make_documents(spark, enumerate(texts)), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    """Fit a model on texts labelled toxic if they contain "grumbleton"; one has many near-duplicates."""
    rng = random.Random(0)
    phrases = ["grumbleton", "idiom", "bastard sword", *[""] * 7]
    texts = [
        " ".join([*prose(rng, 30), phrases[i % 10], *prose(rng, 10)])
        for i in range(400)
    ]
    texts += [f"{texts[0]} bystander {word}" for word in prose(rng, 30)]
    labels = [(doc_id, int("grumbleton" in text)) for doc_id, text in enumerate(texts)]
    rows = [*enumerate(texts), *enumerate(EDGE_CASE_TEXTS, 500), (None, "stray")]
    edge_case_labels = [(None, 1), (500, 1), (501, None), (503, 0), labels[0]]
    return toxicity.fit(
        with_conflicting_columns(make_documents(spark, rows)),
        with_conflicting_columns(make_labels(spark, labels + edge_case_labels)),
    )


def test_matcher_finds_nearest_term_within_max_edit_distance(monkeypatch):
    monkeypatch.setattr(lexicon, "_MAX_TRANSITIONS", 1000)
    rng = random.Random(1)
    terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(2, 10))) for _ in range(25)}
    )
    matcher = lexicon.LexiconMatcher(terms)
    for _ in range(2):
        words = [
            "".join(rng.choices("aabbé文", k=rng.randrange(12))) for _ in range(600)
        ]
        for word, term_id, distance in zip(words, *matcher.match(pa.array(words))):
            distances = ((edit_distance(word, term), i) for i, term in enumerate(terms))
            candidates = (
                pair
                for pair in distances
                if pair[0] <= lexicon.max_edit_distance(terms[pair[1]])
            )
            assert (distance, term_id) == min(candidates, default=(0, -1))


def test_detects_learned_and_seed_terms_including_misspellings(spark, model):
    texts = [
        "What a GRUMBLETON!",
        "such a grumbletonn",
        "a gr*mbelton, a grumbltn",
        "an 1d10t",
        "so—idiiot",
        "ba " * 50_000 + "moron",
    ]
    assert min(scores(spark, model, texts)) >= 0.5


def test_lookalikes_overridden_seeds_and_words_from_near_duplicates_score_zero(
    spark, model
):
    assert scores(spark, model, ["an idiom", "a bastard sword", "a bystander"]) == [
        0,
        0,
        0,
    ]


def test_context_distinguishes_abuse_from_quotation(spark, model):
    texts = [
        "you idiot",
        "what an idiot",
        'a 5" nail, idiot',
        "the word idiot is rude",
        "they wrote “what an idiot” there",
    ]
    targeted, plain, after_unmatched_quote, mentioned, quoted = scores(
        spark, model, texts
    )
    assert targeted > plain == after_unmatched_quote > 0.5 > mentioned > quoted > 0


def test_unmatched_quote_does_not_change_classification(spark, model):
    abusive_texts = [
        'a 5" nail, idiot, not a 6" one',
        '"never closed, idiot, and "this" is',
        "« ba » idiot « ba ».",
    ]
    quoted_texts = [
        'a 5" nail, and "what an idiot!" on it',
        "ba „ein Idiot“ ba",
        "ba « un idiot ».",
        '"idiot"',
    ]
    actual = scores(spark, model, abusive_texts + quoted_texts)
    assert [score >= 0.5 for score in actual] == [True] * len(abusive_texts) + [
        False
    ] * len(quoted_texts)


def test_repeated_characters_count_as_one_edit(spark, model):
    doubled, elongated, benign = scores(
        spark, model, ["idioot", "IDIOoooooOT", "sooooo goooood"]
    )
    assert doubled == elongated >= 0.5 and benign == 0


def test_matches_accumulate_only_within_same_window_and_document(spark, model):
    text = 'ba "idiot" ba '
    single, near, far, next_doc = scores(
        spark, model, [text, 2 * text, text + "ba " * 300 + text, text]
    )
    assert single == far == next_doc < near


def test_edge_case_rows_score_zero_and_are_not_dropped(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "a")])
    )
    assert {
        (row.score, row.predicted) for row in toxicity.score(docs_df, model).collect()
    } == {(0.0, 0)}
    assert toxicity.drop_toxic(docs_df, model).collect() == docs_df.collect()


@pytest.mark.parametrize(
    ("seeds", "caught"), [(toxicity.SEED_TERMS, True), ((), False)]
)
def test_fit_without_labels_uses_only_seed_terms(spark, seeds, caught):
    seed_only_model = toxicity.fit(
        make_documents(spark, []), make_labels(spark, []), seeds=seeds
    )
    assert [
        score >= 0.5 for score in scores(spark, seed_only_model, ["idiot", "hello"])
    ] == [caught, False]
    assert scores(spark, seed_only_model, []) == []


def test_production_query_is_accurate_on_held_out_labels(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    pdf = held_out_df.join(
        datasets.read(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (
        pdf.predicted[pdf.toxic == 1].mean() >= 0.9
        and pdf.predicted[pdf.toxic == 0].mean() <= 0.005
    )
