"""Language identification: averaged embeddings of hashed subwords, a linear softmax, and calibrated rejection.

The model follows Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient Text Classification" (2017).
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from scenebook.llm.batches import (
    GOLDEN_RATIO_64,
    EncodedWords,
    lengths_to_offsets,
    byte_view,
    flatten_list_array,
    segment_ids,
    segment_sums,
)
from scenebook.llm.frames import (
    Fields,
    with_arrow_columns,
    map_chunks,
    share,
    sanitized_text,
)

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
# Excerpt lengths, in words, to train on in addition to each full text, since short texts are the hardest to classify.
EXCERPT_WORDS = (1, 2, 3, 5, 10, 30)
# One in this many sampled texts is held out for calibration.
CALIBRATION_FOLDS = 5
# Padding bucket for byte positions where no subword of a given length starts. Its embedding stays zero.
NO_SUBWORD = 0

EXAMPLES_SCHEMA = (
    "draw long, excerpt int, lang string, buckets array<int>, shares array<float>"
)

# A text's distinct subword buckets, their relative frequencies, and its language index.
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most `max_docs` labelled texts are sampled, balanced across languages where data allows.

    The rejection threshold is the lowest score that achieves the target `precision` on the calibration examples.
    """

    max_docs: int = 2000
    n_buckets: int = 1 << 16
    dimensions: int = 16
    steps: int = 40_000
    learning_rate: float = 0.5
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Its size depends on `TrainingConfig` and the number of languages, not on the corpus."""

    languages: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0

    def save(self, path: str) -> None:
        with open(path, "xb") as file:
            np.savez_compressed(file, **asdict(self))

    @classmethod
    def load(cls, path: str) -> Self:
        with np.load(path) as archive:
            return cls(**{name: value[()] for name, value in archive.items()})


def train(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model to a bounded sample of `text` and `lang`, skipping rows with a null in either or with no letters.

    Executors convert the sample to bags of subwords, and only those are collected. The sample and the model depend only
    on the texts and labels, not on row order or partitioning. If no rows are usable, the model has no languages.
    """
    sample = _sample_training_texts(
        labelled_docs.select("text", "lang").dropna(), config
    )
    features = map_chunks(
        sample,
        "text",
        partial(_build_examples, n_buckets=config.n_buckets),
        EXAMPLES_SCHEMA,
    ).toArrow()
    features = features.sort_by(
        [(column, "ascending") for column in ("draw", "lang", "excerpt")]
    )
    languages, labels = np.unique(
        np.array(features["lang"].to_pylist(), str), return_inverse=True
    )
    (buckets, offsets), (frequencies, _) = flatten_list_array(
        features["buckets"]
    ), flatten_list_array(features["shares"])
    examples = list(
        zip(
            np.split(buckets.to_numpy(), offsets[1:-1]),
            np.split(frequencies.to_numpy(), offsets[1:-1]),
            labels,
        )
    )

    held_out = features["draw"].to_numpy() % CALIBRATION_FOLDS == 0
    held_out &= np.isin(labels, labels[~held_out])
    model = _fit([examples[i] for i in np.flatnonzero(~held_out)], languages, config)
    return _calibrate(
        model, [examples[i] for i in np.flatnonzero(held_out)], config.precision
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (the most likely language of each full text), its probability `score`, and `rejected`.

    A prediction is rejected if its score is below the model's calibrated threshold; `lang_pred` is still populated. If
    the text is null or has no letters, or the model has no languages, the result is `und` with score 0 and is rejected.
    Ties are broken by language name, ascending. Only `text` is read.
    """
    # Project embeddings onto the span of the weights: logits depend only on it, and its rank is at most the language count.
    basis, weights = np.linalg.qr(model.weights)
    projected_model = replace(
        model, embeddings=np.asfortranarray(model.embeddings @ basis), weights=weights
    )
    shared_model = share(docs.sparkSession, projected_model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(
        docs,
        [sanitized_text()],
        lambda texts: _predict(shared_model.value, texts),
        schema,
    )


def _words_with_letters(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.split(pc.utf8_lower(texts))
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    return EncodedWords(
        words.vocabulary,
        words.codes[has_letter],
        lengths_to_offsets(segment_sums(has_letter, words.bounds)),
    )


def _hash_subwords(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the byte n-gram at each position, for each n-gram length, along with the word offsets.

    Each word is padded with spaces, so that its prefixes and suffixes produce distinct subwords.
    """
    data, offsets = byte_view(
        pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
    )
    remaining_bytes = offsets[1:][segment_ids(offsets)] - np.arange(len(data))
    padded = np.append(data, np.zeros(MAX_SUBWORD_LENGTH, np.uint8))
    ngrams = np.ones(len(data), np.uint64)
    buckets_by_length = []
    for length in range(1, MAX_SUBWORD_LENGTH + 1):
        ngrams = ngrams << np.uint64(8) | padded[length - 1 : length - 1 + len(data)]
        buckets = (
            (ngrams * GOLDEN_RATIO_64 >> np.uint64(32)) * np.uint64(n_buckets - 1)
            >> np.uint64(32)
        ).view(np.int64) + 1
        buckets[remaining_bytes < length if length > 1 else data == ord(" ")] = (
            NO_SUBWORD
        )
        buckets_by_length.append(buckets)
    return buckets_by_length, offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict(model: LanguageModel, texts: pa.Array) -> Fields:
    """Predict the language of each text. Embeddings are summed per distinct word first, then per text."""
    if not len(model.languages):
        n_texts = len(texts)
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": [0.0] * n_texts,
            "rejected": [True] * n_texts,
        }
    words = _words_with_letters(texts)
    buckets_by_length, offsets = _hash_subwords(words.vocabulary, len(model.embeddings))

    def sum_per_text(bucket_values: np.ndarray) -> np.ndarray:
        word_sums = segment_sums(
            sum(bucket_values[buckets] for buckets in buckets_by_length), offsets
        )
        return segment_sums(word_sums[words.codes], words.bounds)

    n_subwords = sum_per_text(
        (np.arange(len(model.embeddings)) != NO_SUBWORD).astype(np.float32)
    )
    mean_embeddings = (
        np.column_stack([sum_per_text(column) for column in model.embeddings.T])
        / np.maximum(n_subwords, 1)[:, None]
    )
    probabilities = _softmax(mean_embeddings @ model.weights / model.temperature)
    has_subwords = n_subwords > 0
    return {
        "lang_pred": np.where(
            has_subwords, model.languages[probabilities.argmax(axis=1)], UNDETERMINED
        ),
        "score": probabilities.max(axis=1) * has_subwords,
        "rejected": ~has_subwords | (probabilities.max(axis=1) < model.min_score),
    }


def _sample_training_texts(
    labelled_docs: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct texts by hash, stratified by language. Only the `max_docs` most frequent languages are used."""
    top_languages = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(config.max_docs)
    )
    counts = top_languages.toArrow()
    docs_per_language = config.max_docs / max(len(counts), 1)
    text_hash = pmod(xxhash64("text", lit(config.seed)), lit(1 << 52))
    hashed_docs = labelled_docs.join(
        broadcast(labelled_docs.sparkSession.createDataFrame(counts)), "lang"
    ).select(
        "lang",
        sanitized_text().alias("text"),
        text_hash.alias("draw"),
        (text_hash / (1 << 52) * col("count")).alias("place"),
    )
    return (
        hashed_docs.filter(col("place") < docs_per_language)
        .distinct()
        .orderBy("place", "lang")
        .limit(config.max_docs)
    )


def _build_examples(sample: pa.RecordBatch, n_buckets: int) -> Fields:
    words = _words_with_letters(sample["text"])
    rows, excerpt_ids, bucket_counts = [], [], []
    for row in np.flatnonzero(words.counts):
        codes = words.codes[words.bounds[row] : words.bounds[row + 1]]
        for excerpt_id, excerpt in enumerate(
            _generate_excerpts(codes, sample["draw"][row].as_py())
        ):
            buckets = np.concatenate(
                _hash_subwords(words.vocabulary.take(excerpt), n_buckets)[0]
            )
            bucket_counts.append(
                np.unique(buckets[buckets != NO_SUBWORD], return_counts=True)
            )
            rows.append(row)
            excerpt_ids.append(excerpt_id)
    rows = pa.array(rows, pa.int64())
    return {
        "draw": sample["draw"].take(rows),
        "excerpt": excerpt_ids,
        "lang": sample["lang"].take(rows),
        "buckets": [buckets.astype(np.int32) for buckets, _ in bucket_counts],
        "shares": [
            (counts / counts.sum()).astype(np.float32) for _, counts in bucket_counts
        ],
    }


def _generate_excerpts(codes: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """Yield the full text, then one random contiguous excerpt for each shorter length in `EXCERPT_WORDS`."""
    rng = np.random.default_rng(seed)
    yield codes
    for length in EXCERPT_WORDS:
        if length < len(codes):
            start = rng.integers(len(codes) - length + 1)
            yield codes[start : start + length]


def _fit(
    examples: list[Example], languages: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    """Minimize cross-entropy by SGD, one example per step, with a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.n_buckets, config.dimensions), np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages))
    ).astype(np.float32)
    example_indices = rng.integers(len(examples), size=config.steps) if examples else []
    for index, learning_rate in zip(
        example_indices,
        np.linspace(config.learning_rate, 0, config.steps, dtype=np.float32),
    ):
        buckets, frequencies, label = examples[index]
        bucket_embeddings = embeddings[buckets]
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(mean_embedding @ weights)
        error[label] -= 1
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, learning_rate * weights @ error
        )
        weights -= np.outer(mean_embedding, learning_rate * error)
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel, examples: list[Example], target_precision: float
) -> LanguageModel:
    """Select the temperature that maximizes the likelihood of held-out examples, then the rejection threshold.

    As in Platt scaling, the targets are smoothed to avoid overconfidence on a small calibration set with no errors.
    """
    if not examples:
        return model
    logits = (
        np.array(
            [
                frequencies @ model.embeddings[buckets]
                for buckets, frequencies, _ in examples
            ],
            float,
        )
        @ model.weights
    )
    labels = np.array([label for *_, label in examples])
    targets = (np.eye(len(model.languages))[labels] * len(labels) + 1) / (
        len(labels) + len(model.languages)
    )
    temperature = max(
        np.geomspace(0.25, 16, 61),
        key=lambda t: (targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
    )

    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores)
    cumulative_precision = np.cumsum(
        (logits.argmax(axis=1) == labels)[order]
    ) / np.arange(1, len(order) + 1)
    min_score = scores[order][cumulative_precision >= target_precision].min(initial=1.0)
    return replace(model, temperature=float(temperature), min_score=float(min_score))
