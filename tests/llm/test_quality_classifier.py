"""Test the additive model on synthetic effects and the classifier on held-out documents."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from demandkit.llm import queries
from demandkit.llm.additive_model import AdditiveModel, BoostingParams
from demandkit.llm.quality_classifier import (
    FEATURES,
    explain_documents,
    export_lookup_tables,
    restore_model,
    score_documents,
    extract_text_features,
    train,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    prose,
    copy_with_label_overrides,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(count, seed):
    """Generate synthetic low-quality text by replacing the spaces in prose with symbols."""
    return prose(count, seed).replace(" ", ["$$$ ", " | ", "!! "][seed % 3])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (junk if k % 4 == 0 else prose)(20 + k, k) for k in range(300)
    ] + EDGE_CASE_TEXTS
    labels = [(k, int(k % 4 > 0 and k < 300)) for k in range(len(texts))]
    labels += [(None, 1), (1, None), (4, 1), (999, 0)]
    return train(
        make_documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_recovers_shape_function_and_ignores_noise_feature():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, (20_000, 2))
    labels = rng.random(len(features)) < 1 / (1 + np.exp(features[:, 0] ** 2 - 1))
    fitted = AdditiveModel.fit(features, labels * 1.0, BoostingParams(pairs=0))
    grid = np.column_stack([np.linspace(-1.9, 1.9, 20), np.zeros(20)])
    expected = 1 / (1 + np.exp(grid[:, 0] ** 2 - 1))
    assert fitted.chances(grid) == pytest.approx(expected, abs=0.07)
    assert fitted.terms[1].table.std() < 0.2 * fitted.terms[0].table.std()


def test_learning_an_interaction_requires_the_correct_feature_pair():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0) * 1.0

    def accuracy(fitted):
        return ((fitted.chances(features[4000:]) > 0.5) == labels[4000:]).mean()

    train_data = features[:4000], labels[:4000]
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(*train_data, BoostingParams(pairs=count)) for count in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(main_effects_model) < 0.6 and accuracy(pairwise_model) > 0.95


def test_text_features_match_hand_computed_values():
    actual = dict(
        zip(
            FEATURES, extract_text_features("Go on, go on 42.\n\nab#\nab#"), strict=True
        )
    )
    expected = {
        "capital_share": 1 / 25,
        "digit_share": 2 / 25,
        "sign_share": 2 / 25,
        "word_length": 18 / 7,
        "plain_word_share": 3 / 7,
        "top_word_share": 2 / 7,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not any(extract_text_features(""))


def test_scores_match_lookup_tables_for_edge_case_long_and_duplicate_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(100_000, 7),
        junk(100_000, 7),
        prose(50, 1000),
        prose(50, 1000),
    ]
    ids = [*range(len(texts) - 2), None, None]
    rows = collect_sorted_by_id(
        score_documents(make_documents(spark, texts, ids, SCORE=texts, row=ids), model)
    )
    assert [row.score >= 0.7 for row in rows[-4:]] == [True, False, True, True]
    assert all(row.row == row.doc_id and len(row) == 4 for row in rows)
    lookup_rows = export_lookup_tables(spark, model).collect()
    for row in rows:
        features, contributions = (
            dict(zip(FEATURES, extract_text_features(row.text or ""))),
            {},
        )
        for names, bounds, log_odds in lookup_rows:
            if all(features[name] <= bound for name, bound in zip(names, bounds)):
                contributions.setdefault(tuple(names), log_odds)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-sum(contributions.values())))
        )


def test_reasons_are_sorted_by_magnitude_and_reproduce_the_score(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(50, 1), prose(50, 1), junk(100_000, 3)]
    docs_df = make_documents(spark, texts, REASONS=texts, verdict=texts)
    full_rows, top_rows = (
        collect_sorted_by_id(explain_documents(docs_df, model, count))
        for count in (1000, 2)
    )
    for row, top_row, scored_row in zip(
        full_rows,
        top_rows,
        collect_sorted_by_id(score_documents(docs_df, model)),
        strict=True,
    ):
        assert row.score == scored_row.score
        contributions = [reason.log_odds for reason in row.reasons]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(contributions)))
        )
        assert contributions == sorted(contributions, key=abs, reverse=True)
        assert (
            top_row.reasons == row.reasons[:2]
            and row.verdict == row.text
            and len(row) == 5
        )
    assert top_rows[-1].reasons[0].log_odds < 0


def test_restore_model_round_trips_and_rejects_corrupt_tables(spark, model, tmp_path):
    export_lookup_tables(spark, model).repartition(3).write.parquet(
        str(tmp_path / "model")
    )
    stored_df = spark.read.parquet(str(tmp_path / "model"))
    features = np.array(
        [
            extract_text_features(make_text(k, k))
            for k in range(200)
            for make_text in (prose, junk)
        ]
    )
    assert restore_model(stored_df).chances(features) == pytest.approx(
        model.chances(features), abs=1e-12
    )
    no_intercept_df = stored_df.filter("size(features) > 0")
    no_last_bins_df = stored_df.filter("up_to != array(double('inf'))")
    for corrupt_df in (
        no_intercept_df,
        no_last_bins_df,
        stored_df.union(no_intercept_df.limit(1)),
    ):
        with pytest.raises(ValueError, match="intercept|missing or repeated"):
            restore_model(corrupt_df)


def test_empty_input_and_single_class_labels(spark):
    empty_model = train(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_documents(make_documents(spark, []), empty_model).collect() == []
    docs_df = make_documents(spark, ["Fine."] * 9)
    assert score_documents(docs_df, empty_model).first().score == 0.5
    assert explain_documents(docs_df, empty_model).first()[-2:] == (0.5, [])
    assert explain_documents(make_documents(spark, []), empty_model).collect() == []
    single_class_model = train(
        docs_df, docs_df.withColumn("quality", lit(1)), max_documents=5
    )
    assert 0.9 < score_documents(docs_df, single_class_model).first().score < 1


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flip_expr = "IF(crc32(binary(string(doc_id))) % 4 = 2, 1 - quality, quality)"
    data_dirs = sample_dir, copy_with_label_overrides(
        spark, sample_dir, tmp_path, quality=flip_expr
    )
    original_rows, flipped_rows = (
        collect_sorted_by_id(queries.quality_scores(spark, data_dir))
        for data_dir in data_dirs
    )
    assert original_rows == flipped_rows


def test_accuracy_on_held_out_split(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result_df = queries.quality_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    rows = collect_sorted_by_id(result_df)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    labels = {
        r.doc_id: r.quality
        for r in queries.read_table(spark, data_dir, "labels").collect()
    }
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_rejects, false_accepts, false_rejects = map(
        outcomes.count, [(0, 0), (0, 1), (1, 0)]
    )
    assert true_rejects >= 0.97 * (true_rejects + false_accepts + false_rejects)
