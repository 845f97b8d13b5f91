import copy

import numpy as np
import pytest

from porchlight.llm import plans
from porchlight.llm.byte_network import (
    PADDING,
    WINDOW_SIZE,
    ByteNetwork,
    TrainingConfig,
    split_into_windows,
)
from porchlight.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_identifier,
)
from tests.helpers import assert_same_rows, column
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("sch", "ung", "ür", "ei"),
    "cc": ("да", "ну", "ко", "ли"),
}
EXAMPLES = [
    (random_text(n, 60, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(20)
]
EXAMPLES += [(None, "aa"), ("", "dd"), ("1234", "dd"), ("no label", None)]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        spark.createDataFrame(EXAMPLES, LABELLED_SCHEMA),
        schedule=TrainingConfig(steps=40),
    )


def test_plan_is_accurate_on_held_out_documents(spark, data_dir, duck):
    labels = dict(duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    predictions = plans.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(3, 2, rng)
    windows = rng.integers(0, 257, (4, WINDOW_SIZE + 3))
    labels = np.array([0, 1, 2, 1])

    def perturbed_loss(param_index, flat_index, delta):
        perturbed = copy.deepcopy(network)
        perturbed.parameters[param_index].flat[flat_index] += delta
        return -np.log(perturbed.probabilities(windows)[np.arange(4), labels]).mean()

    for param_index, gradient in enumerate(network.gradients(windows, labels)):
        flat_index = np.abs(gradient).argmax()
        numerical_gradient = (
            perturbed_loss(param_index, flat_index, 1e-3)
            - perturbed_loss(param_index, flat_index, -1e-3)
        ) / 2e-3
        assert gradient.flat[flat_index] == pytest.approx(numerical_gradient, rel=0.05)


def test_windows_cover_every_byte_once():
    data = np.arange(700).astype(np.uint8)
    windows, text_indices = split_into_windows(
        data, np.array([0, 0, 5, 5 + WINDOW_SIZE, 700])
    )
    assert (
        windows[:, :WINDOW_SIZE][windows[:, :WINDOW_SIZE] != PADDING].tolist()
        == data.tolist()
    )
    assert text_indices.tolist() == [1, 2, 3, 3, 3, 3, 3]


def test_prediction_uses_full_text(spark, identifier):
    text = f"{random_text(1, 2000, SYLLABLES['aa'])} {'0123456789 ' * 9000} {random_text(2, 9000, SYLLABLES['bb'])}"
    (prediction,) = identify_languages(
        documents(spark, [(1, text)]), identifier
    ).collect()
    assert prediction.lang_pred == "bb" and 0.7 < prediction.score < 0.95


def test_edge_case_rows(spark, identifier):
    rows = [*EDGE_CASE_ROWS, (40, "12 + 34 … 🙂"), (41, "нуко")]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, rows)), identifier
    ).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.33 < row.score <= 1
        for row in predictions
    )
    assert identifier.languages == ("aa", "bb", "cc")


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, identifier):
    rows = [
        (1, random_text(50, 30, SYLLABLES["aa"])),
        (2, random_text(51, 30, SYLLABLES["cc"])),
        (3, "42"),
        (4, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert (
        filter_by_language(docs, identifier).collect()
        == docs.filter("doc_id < 3").collect()
    )
    assert column(filter_by_language(docs, identifier, ["cc"]), "doc_id") == [2]


def test_training_is_invariant_to_row_order_and_duplicates(spark, identifier):
    shuffled_df = spark.createDataFrame(
        EXAMPLES[::-1] + EXAMPLES[:1] * 50, LABELLED_SCHEMA
    ).repartition(3)
    retrained = train_identifier(shuffled_df, schedule=TrainingConfig(steps=40))
    assert np.array_equal(retrained.network.filters, identifier.network.filters)


def test_empty_training_set_and_empty_input(spark, identifier):
    untrained = train_identifier(spark.createDataFrame([], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, [(1, "word")]), untrained).collect() == [
        (1, "und", 0.0)
    ]
    assert (
        filter_by_language(documents(spark, [(1, "word")]), untrained).collect() == []
    )
    assert identify_languages(documents(spark, []), identifier).collect() == []
