"""All abusive text in these tests is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import queries, voters
from meterflow.llm.label_model import LabelModel
from meterflow.llm.toxicity import ToxicityModel
from tests.helpers import make_df
from tests.llm.texts import (
    sort_by_id,
    documents,
    assign_fold,
    make_edge_case_rows,
    generate_prose,
    generate_prose_with_words,
)


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.05, 0.01, 0.03, 0.15]
    )
    independent_votes = rng.random(rates.shape) < rates
    votes = np.column_stack([independent_votes, independent_votes[:, 4]]).astype(
        np.int8
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), iterations=200, trust=0
    )

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[fired == 1].mean() for fired in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    pair_only_mask = (votes == [0, 0, 0, 0, 1, 1]).all(axis=1)
    assert model.posterior(votes[pair_only_mask][:1])[0] == pytest.approx(
        y_true[pair_only_mask].mean(), abs=0.02
    )


def test_labels_correct_for_misleading_voter():
    votes = np.array([[1, 0], [0, 1], [0, 0]], np.int8)
    labels = np.array([1.0, 0.0, 0.0])
    model = LabelModel.fit(votes, np.array([50, 200, 300]), labels)
    assert model.posterior(votes) == pytest.approx([1, 0, 0], abs=0.02)


def test_voters_flag_expected_texts():
    ensemble = voters.VoterEnsemble(
        {"mined": ["zor*", "blat"]}, {"dismissal": voters.PATTERNS["dismissal"]}
    )
    texts = ["ZORG, blat!", "zor blatant", "Oh, shut up.", "word " * 300 + "blat", ""]
    fired = [
        [name for name, vote in zip(ensemble.names, row) if vote]
        for row in ensemble.read(pa.array(texts))[0]
    ]
    assert fired == [["mined", "repeated", "dense"], [], ["dismissal"], ["mined"], []]


def test_term_mining_ignores_rare_words_in_duplicated_toxic_text(spark):
    rows = [(n, generate_prose_with_words(n, ["zorg"]), 1.0) for n in range(20)] + [
        (n, generate_prose(n, 60), 0.0) for n in range(20, 300)
    ]
    duplicates = [(n, "zorg said quux to zorg", 1.0) for n in range(300, 400)]
    examples_df = make_df(
        spark, "doc_id long, text string, toxic double", rows + duplicates
    ).coalesce(2)
    assert sorted(voters.mine_toxic_terms(examples_df, 0.8, 100)) == ["zor*", "zorg"]


def test_learns_unknown_insults_from_sample_without_flagging_edge_cases(spark):
    rows = [
        (
            n,
            (
                generate_prose(n, 60)
                if n % 8
                else generate_prose_with_words(n, ["zorgak", "zorgim", "idiot"])
            ),
        )
        for n in range(1000, 1600)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(1000, 1300)] + [
        (1000, 0),
        (1301, None),
        (None, 1),
        (7777, 1),
    ]
    labels_df = make_df(spark, "doc_id long, toxic int", label_rows)
    model = ToxicityModel.fit(
        documents(spark, rows + make_edge_case_rows()), labels_df, sample_rows=250
    )

    eval_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (50, generate_prose_with_words(50, ["zorgul"])),
            (51, generate_prose_with_words(51, ["zorgak"])),
        ],
    )
    scored = model.score(eval_df).collect()
    assert len(scored) == len(make_edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.predicted} == {50, 51}
    assert sort_by_id(model.keep(eval_df).collect()) == sort_by_id(
        documents(spark, make_edge_case_rows()).collect()
    )


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    insults = ["idiot", "stupid", "scum", "zorg"]
    rows = [
        (
            n,
            (
                generate_prose(n, 60)
                if n % 6
                else f"{generate_prose_with_words(n, insults)} {generate_prose_with_words(-n, insults)}"
            ),
        )
        for n in range(600)
    ]
    model = ToxicityModel.fit(documents(spark, rows))
    texts = [
        generate_prose(900, 60),
        generate_prose_with_words(900, ["zorg"]),
        "Stupid scum, what an idiot.",
    ]
    clean, out_of_lexicon, in_lexicon = (
        row.score
        for row in sorted(model.score(documents(spark, enumerate(texts))).collect())
    )
    assert clean < 0.05 and out_of_lexicon > 1.5 * clean and in_lexicon > 0.9


def test_model_fit_on_empty_corpus_predicts_non_toxic(spark):
    model = ToxicityModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, [(1, "hello")])).first().predicted == 0


def test_toxicity_scores(spark, sample_dir, sample_docs, sample_labels):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (n, assign_fold(n, 4) == 2) for n in sorted(sample_docs)
    ]
    eval_rows = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    toxic, predicted = np.array(
        [(sample_labels[row.doc_id]["toxic"], row.predicted) for row in eval_rows]
    ).T
    assert predicted[toxic == 1].mean() >= 0.8 and predicted[toxic == 0].mean() <= 0.03
