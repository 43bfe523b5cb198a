from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from scenebook.llm import language, queries
from scenebook.llm.batches import GOLDEN_RATIO_64
from tests.llm import corpus
from tests.support import rows, values

# Three synthetic languages. The first two share most of their syllables, so that short texts are often ambiguous.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra ti",
    "bb": "ka lo mi nu pe sö vu",
    "cc": "жа ли мо ну",
}
TRAINING_CONFIG = language.TrainingConfig(max_docs=600, steps=12_000)


def make_samples(seed, count, lengths):
    rng = Random(seed)

    def generate_text(lang):
        word_lengths = rng.choices([1, 2, 3], k=rng.choice(lengths))
        return " ".join(
            "".join(rng.choices(SYLLABLES[lang].split(), k=length))
            for length in word_lengths
        )

    return [
        (generate_text(lang), lang) for lang in rng.choices(list(SYLLABLES), k=count)
    ]


def make_labelled_df(spark, samples):
    return spark.createDataFrame(samples, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [(None, "dd"), ("123", "dd"), ("words", None)]
    return language.train(
        make_labelled_df(spark, make_samples(1, 900, [5, 40]) + invalid_samples),
        TRAINING_CONFIG,
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    assert list(model.languages) == list(SYLLABLES)
    misleading_prefix_sample = ("жали мону " * 3000 + "kati ralo " * 100_000, "aa")
    predictions = rows(
        language.identify_language(
            make_labelled_df(
                spark,
                [*make_samples(2, 300, [30]), misleading_prefix_sample, ("VUSÖ", "bb")],
            ),
            model,
        )
    )
    assert all(row["lang_pred"] == row["lang"] for row in predictions)


def test_scores_match_reference_forward_pass(spark, model):
    def hash_to_bucket(ngram):
        hashed = int.from_bytes(b"\x01" + ngram) * int(GOLDEN_RATIO_64) % 2**64 >> 32
        return (hashed * (len(model.embeddings) - 1) >> 32) + 1

    for row in rows(
        language.identify_language(
            make_labelled_df(
                spark, [*make_samples(4, 60, [1, 3, 9]), ("KA 12 lo!", None)]
            ),
            model,
        )
    ):
        words = [
            f" {word} ".encode()
            for word in row["text"].lower().split()
            if any(map(str.isalpha, word))
        ]
        ngrams = [
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        ]
        mean_embedding = np.mean(
            [
                model.embeddings[hash_to_bucket(ngram)]
                for ngram in ngrams
                if ngram != b" "
            ],
            axis=0,
            dtype=float,
        )
        exp_logits = np.exp(mean_embedding @ model.weights / model.temperature)
        assert row["lang_pred"] == model.languages[exp_logits.argmax()]
        assert row["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), abs=1e-4
        )


def test_scores_are_calibrated_and_rejection_improves_precision(spark, model):
    predictions = rows(
        language.identify_language(
            make_labelled_df(spark, make_samples(3, 3000, [1, 2, 3, 5, 10])), model
        )
    )
    is_correct = np.array([row["lang_pred"] == row["lang"] for row in predictions])
    is_accepted = ~np.array([row["rejected"] for row in predictions])
    assert np.mean([row["score"] for row in predictions]) == pytest.approx(
        is_correct.mean(), abs=0.03
    )
    assert is_correct.mean() < 0.97 < is_correct[is_accepted].mean()
    assert is_accepted.mean() > 0.7


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = corpus.frame(
        spark,
        [
            (None, text)
            for text in [*corpus.EDGE_CASE_TEXTS, "12 + 3 = 15 🙂", "one", "日"]
        ],
    )
    predictions = rows(
        language.identify_language(
            corpus.with_conflicting_columns(docs_df, "score"), model
        )
    )
    assert len(predictions) == len(corpus.EDGE_CASE_TEXTS) + 3
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
    corpus.assert_columns_preserved(predictions[0])


@pytest.mark.parametrize(
    ("pairs", "expected"), [([], "und"), ([("only text", "aa")], "aa")]
)
def test_trains_on_empty_or_single_row_input(spark, pairs, expected):
    trained_model = language.train(
        make_labelled_df(spark, pairs), language.TrainingConfig(steps=10)
    )
    assert values(
        language.identify_language(corpus.frame(spark, [(1, "kalo")]), trained_model),
        "lang_pred",
    ) == [expected]


def test_model_is_independent_of_row_order_and_survives_save_and_load(
    spark, model, tmp_path
):
    samples = make_samples(1, 900, [5, 40]) + [("123", "dd")]
    language.train(
        make_labelled_df(spark, samples[::-1]).repartition(5), TRAINING_CONFIG
    ).save(tmp_path / "model")
    loaded_model = language.LanguageModel.load(tmp_path / "model")
    assert np.allclose(
        loaded_model.embeddings, model.embeddings
    ) and loaded_model.min_score == pytest.approx(model.min_score)


def test_classifies_held_out_documents_without_label_leakage(spark, test_data, data):
    docs_df = queries.read_table(spark, str(test_data / "sf0.01"), "documents")
    masked_lang = expr(
        "if(crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0, 'xx', lang)"
    )
    docs_df.withColumn("lang", masked_lang).write.parquet(f"{data}/documents.parquet")
    label_pairs = values(
        queries.document_languages(spark, str(data))
        .filter("held_out")
        .join(docs_df, "doc_id"),
        "lang_pred",
        "lang",
    )
    assert (
        len(label_pairs) > 100
        and np.mean([predicted == actual for predicted, actual in label_pairs]) > 0.98
    )
