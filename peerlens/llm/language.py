"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from every labelled document. The weights are fitted on a bounded sample by FTRL-Proximal
(McMahan et al., 2013) with L1 and L2 penalties: a fixed number of shards each make one pass from the shared state,
and their states are averaged after every epoch. Temperature scaling, fitted on a held-out part of the sample,
converts the scores into calibrated probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.llm.arrays import Ragged, chunks, run_offsets
from peerlens.llm.frames import map_texts, quoted, store

UNDETERMINED = "und"
LETTER_PATTERN = literal(r"\p{L}")
MAX_NGRAM_LENGTH = 3
# N-grams are hashed to this many bits. The remaining bits of a 32-bit key hold the text's index within its chunk.
FEATURE_BITS = 18
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
TEMPERATURES = np.geomspace(0.05, 20, 61)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The fitted model does not depend on cluster size.

    At most `max_per_language` documents are sampled per language, and one in `calibrate_on_every` of those is held
    out for calibration. More than `max_languages` labels raises an error, because the model must fit in memory.
    """

    max_per_language: int = 2000
    max_languages: int = 200
    calibrate_on_every: int = 5
    shards: int = 8
    epochs: int = 3
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, grad_sum: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the FTRL-Proximal weights from the adjusted gradient sum and the sum of squared gradients."""
        thresholded = np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0)
        return -thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.learning_rate + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """`slots` maps a hashed n-gram to its row in `idf` and `weights`. Unseen n-grams map to row 0, which is zero."""

    languages: tuple[str, ...]
    slots: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's feature indices and their L2-normalized sublinear TF-IDF values."""
        ngrams, counts = count_ngrams(texts)
        slots = Ragged(self.slots[ngrams.values], ngrams.offsets)
        values = (1 + np.log(counts.astype(np.float32))) * self.idf[slots.values]
        norms = np.sqrt(Ragged(values * values, slots.offsets).sums())
        return slots, values / np.repeat(np.where(norms > 0, norms, 1), slots.lengths)

    def scores(self, slots: Ragged, values: np.ndarray) -> np.ndarray:
        """Return uncalibrated scores, with one row per text and one column per language."""
        by_language = [
            Ragged(column[slots.values] * values, slots.offsets).sums()
            for column in self.weights.T
        ]
        return np.column_stack(by_language).astype(np.float64)


def fit_language_model(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter; other rows and columns are ignored.

    Duplicate texts all count towards the document frequencies, but are deduplicated in the sample. If there are no
    usable rows, the model has no languages.
    """
    examples = labelled.select(
        *aliased_columns(
            text=_valid_text_or_null(text_col), label=f"string({quoted(label_col)})"
        )
    ).dropna()
    label_counts, frequencies = _count_document_frequencies(
        examples, config.max_languages
    )
    vocab = np.flatnonzero(frequencies)
    slots = np.zeros(len(frequencies), np.int32)
    slots[vocab] = np.arange(1, len(vocab) + 1)
    idf = np.append(
        0, 1 + np.log((1 + sum(label_counts.values())) / (1 + frequencies[vocab]))
    ).astype(np.float32)
    model = LanguageModel(
        tuple(label_counts),
        slots,
        idf,
        np.zeros((len(idf), len(label_counts)), np.float32),
    )
    if not label_counts:
        return model

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        slots, values = model.vectors(texts)
        return [slots.to_lists(), Ragged(values, slots.offsets).to_lists()]

    sample = _sample(examples, model.languages, config.max_per_language)
    features = store(
        map_texts(
            sample,
            ["text"],
            vectorize,
            "slots array<int>, tfidf array<float>",
            ["language", "place"],
        )
    )
    is_holdout = F.col("place") % config.calibrate_on_every == 0
    fitted = replace(
        model,
        weights=_fit_weights(features.where(~is_holdout), model.weights.shape, config),
    )
    return replace(
        fitted, temperature=_fit_temperature(features.where(is_holdout), fitted)
    )


def predict_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: all), the predicted language (`lang_pred`) and its probability (`score`).

    Predictions use only the text, without truncation. The result is `und` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties are broken by language name. Duplicate rows are preserved, empty
    input produces empty output, and the new columns replace input columns of the same name.
    """

    def predict(texts: pa.Array) -> list[pa.Array]:
        label_idx = np.full(len(texts), len(model.languages))
        score = np.zeros(len(texts))
        if model.languages:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            probabilities = np.exp(
                log_softmax(
                    model.scores(*model.vectors(texts))[is_valid] / model.temperature
                )
            )
            label_idx[is_valid], score[is_valid] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return [
            pa.array([*model.languages, UNDETERMINED]).take(label_idx),
            pa.array(score),
        ]

    return map_texts(
        docs,
        [_valid_text_or_null(text_col)],
        predict,
        "lang_pred string, score double",
        keep,
    )


def count_ngrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct hashed n-grams and counts, ignoring case and treating ASCII non-letters as spaces."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
    )
    chars = np.frombuffer(
        Ragged.of_bytes(padded).values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    chars = np.where(
        (chars < ord("a")) | ((chars > ord("z")) & (chars < 0x80)),
        np.uint32(ord(" ")),
        chars,
    )
    base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << np.uint32(FEATURE_BITS)
    text_keys = np.repeat(base_keys[:-1], pc.utf8_length(padded).to_numpy())
    keys = []
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + chars[offset:]) * NGRAM_HASH_MULTIPLIER
        within_text = text_keys[offset:] == text_keys[: len(hashes)]
        keys.append(
            (text_keys[offset:] | (hashes >> np.uint32(32 - FEATURE_BITS)))[within_text]
        )
        hashes ^= hashes >> np.uint32(15)
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys)
    distinct = keys[runs[:-1]]
    return Ragged(
        distinct & np.uint32((1 << FEATURE_BITS) - 1),
        np.searchsorted(distinct, base_keys),
    ), np.diff(runs)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _valid_text_or_null(text_col: str) -> str:
    return f"if({quoted(text_col)} RLIKE {LETTER_PATTERN}, make_valid_utf8({quoted(text_col)}), NULL)"


def _count_document_frequencies(
    examples: DataFrame, max_languages: int
) -> tuple[dict[str, int], np.ndarray]:
    """Count documents per label (sorted by name) and per hashed n-gram in a single pass."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["label", "gram", "n"]
        frequencies = np.zeros(1 << FEATURE_BITS, np.int64)
        for chunk in chunks(batches):
            frequencies += np.bincount(
                count_ngrams(chunk["text"])[0].values, minlength=len(frequencies)
            )
            labels, label_counts = chunk["label"].value_counts().flatten()
            yield pa.record_batch(
                [labels, pa.nulls(len(labels), pa.int64()), label_counts], names
            )
        ngrams = np.flatnonzero(frequencies)
        yield pa.record_batch(
            [pa.nulls(len(ngrams), pa.string()), ngrams, frequencies[ngrams]], names
        )

    partial_counts = examples.mapInArrow(
        count_partition, "label string, gram long, n long"
    )
    counts = store(
        partial_counts.groupBy("label", "gram").agg(*aliased_columns(n="sum(n)"))
    )
    label_counts = (
        counts.where("gram IS NULL")
        .select("label", "n")
        .limit(max_languages + 1)
        .collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"The labels name more than {max_languages} languages; raise max_languages if that is meant."
        )
    ngrams = counts.where("gram IS NOT NULL").toArrow()
    frequencies = np.zeros(1 << FEATURE_BITS, np.int64)
    frequencies[ngrams["gram"].to_numpy()] = ngrams["n"].to_numpy()
    return dict(sorted(label_counts)), frequencies


def _sample(examples: DataFrame, languages: Sequence[str], limit: int) -> DataFrame:
    """Sample up to `limit` distinct texts per language, with their rank by hash in `place`.

    A hash prefilter slightly oversamples, so that only the candidates are shuffled and ranked. Duplicates share a
    hash, so the sampling rate is based on the number of distinct hashes.
    """
    language = (
        f"int(array_position(array({', '.join(map(literal, languages))}), label)) - 1"
    )
    hashed = examples.select(
        "text",
        *aliased_columns(
            language=language, draw="shiftrightunsigned(xxhash64(text), 11)"
        ),
    )
    distinct_counts = dict(
        hashed.groupBy("language")
        .agg(*aliased_columns(n="count(DISTINCT draw)"))
        .collect()
    )
    rates = ", ".join(
        literal(1.25 * (limit + 50) / distinct_counts.get(i, 1))
        for i in range(len(languages))
    )
    return (
        hashed.where(f"draw < array({rates})[language] * {literal(2.0**53)}")
        .dropDuplicates()
        .select(
            "*",
            *aliased_columns(
                place="row_number() OVER (PARTITION BY language ORDER BY draw, text)"
            ),
        )
        .where(f"place <= {limit}")
    )


def _fit_weights(
    sample: DataFrame, shape: tuple[int, int], config: TrainingConfig
) -> np.ndarray:
    shards = sample.withColumn("shard", F.col("place") % config.shards)
    n_shards = shards.select("shard").distinct().count()
    state = np.zeros((2, *shape), np.float32)
    for _ in range(config.epochs):
        state_bc = sample.sparkSession.sparkContext.broadcast(state)
        deltas = (
            shards.groupBy("shard")
            .applyInArrow(
                lambda shard: _run_ftrl_epoch(shard, state_bc.value, config),
                "cell long, change float",
            )
            .groupBy("cell")
            # Sum as decimals so that the result does not depend on aggregation order.
            .agg(
                *aliased_columns(change="double(sum(CAST(change AS decimal(28, 12))))")
            )
            .toArrow()
        )
        state_bc.destroy()
        state.reshape(-1)[deltas["cell"].to_numpy()] += (
            deltas["change"].to_numpy() / n_shards
        )
    return config.weights(*state)


def _run_ftrl_epoch(
    shard: pa.Table, start: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Run FTRL-Proximal over a shard, one document at a time, and return the nonzero state deltas."""
    shard = shard.sort_by([("place", "ascending"), ("language", "ascending")])
    slots, tfidf = (
        Ragged.of_lists(shard[name].combine_chunks()) for name in ("slots", "tfidf")
    )
    grad_sum, grad_sq_sum = state = start.copy()
    for row, language in enumerate(shard["language"].to_numpy()):
        indices, values = slots[row], tfidf[row]
        old_sq_sum = grad_sq_sum[indices]
        weights = config.weights(grad_sum[indices], old_sq_sum)
        error = np.exp(log_softmax(values @ weights))
        error[language] -= 1
        gradient = np.outer(values, error)
        grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient * gradient
        grad_sum[indices] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum))
            / config.learning_rate
            * weights
        )
    delta = (state - start).ravel()
    changed_indices = np.flatnonzero(delta)
    return pa.table({"cell": changed_indices, "change": delta[changed_indices]})


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss on the holdout set, or 1 if the set is empty.

    As in Platt scaling, labels are smoothed based on the number of documents, so that a model with no holdout errors
    does not become arbitrarily confident.
    """
    epsilon = 1 / (holdout.count() + 2)

    def compute_loss(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(
                Ragged.of_lists(batch["slots"]), Ragged.of_lists(batch["tfidf"]).values
            )
            labels = (1 - epsilon) * np.eye(scores.shape[1])[
                batch["language"].to_numpy()
            ] + epsilon / scores.shape[1]
            loss = [
                -(labels * log_softmax(scores / temperature)).sum()
                for temperature in TEMPERATURES
            ]
            yield pa.record_batch({"temperature": TEMPERATURES, "loss": loss})

    totals = (
        holdout.mapInArrow(compute_loss, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min(totals.collect(), key=lambda row: row[::-1], default=(1.0,))[0]
