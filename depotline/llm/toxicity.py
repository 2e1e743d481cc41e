"""Toxicity scores from a small convolutional text classifier.

Words are embedded as the sum of hashed vectors for the whole word and for its
first four and five letters, so inflected and unseen forms share what is known about
their stem.  Filters over one, two and three neighbouring words respond to each
place in a text, the strongest response of each filter is kept, and a logistic
layer turns them into a score.  The network is trained in numpy on a bounded sample
of labelled documents.  A part of that sample sets the threshold of each language,
where the language is guessed from the text's most common words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.text import text_ranges

#: Common short words of each language, used only to guess a text's language.
COMMON_WORDS = {
    "en": "the of and to in is that it for was with as be this by at",
    "de": "der die und das den von zu mit ist im für auf ein eine nicht sich",
    "fr": "le les des et un une du est que dans qui pour sur au ce par",
    "es": "el los las que y en por con una del se su lo como para al",
}
LANGUAGE_OF = {word: number for number, words in enumerate(COMMON_WORDS.values(), start=1)
               for word in words.split()}
WIDTHS = (1, 2, 3)
STEMS = (4, 5)


@dataclass
class Settings:
    """``max_rows`` bounds the labelled documents used for training and calibration."""
    max_rows: int = 8000
    buckets: int = 1 << 15
    dimensions: int = 8
    filters: int = 8
    steps: int = 900
    batch: int = 64
    rate: float = 0.01
    seed: int = 7


@dataclass
class Texts:
    """Texts as positions into their distinct words; each text is followed by
    blank places so that no filter reaches into the next one."""
    words: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    language: np.ndarray
    blank: np.ndarray


@dataclass
class ToxicityModel:
    """Filter responses of every hash bucket, output weights and thresholds."""
    responses: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    def logits(self, texts: Texts) -> np.ndarray:
        """Evidence for toxicity, before thresholds."""
        filters = self.bias.shape[1]
        table = np.vstack([self.responses[texts.words].sum(axis=1),
                           np.zeros((1, self.responses.shape[1]), np.float32)])
        pooled, column = [], 0
        for number, width in enumerate(WIDTHS):
            total = np.zeros((len(texts.places) - max(WIDTHS) + 1, filters), np.float32)
            for offset in range(width):
                total += table[texts.places[offset:offset + len(total)], column:column + filters]
                column += filters
            pooled.append(_strongest(total, texts) + self.bias[number])
        return np.maximum(np.hstack(pooled), 0) @ self.output + self.intercept

    def scores(self, texts: Texts) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold of the text's language.  A text without
        words holds nothing toxic and scores 0."""
        margin = self.logits(texts) - self.thresholds[texts.language]
        return np.where(texts.blank, 0.0, 1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _strongest(responses: np.ndarray, texts: Texts) -> np.ndarray:
    cuts = np.column_stack([texts.starts, texts.starts + texts.lengths]).ravel()
    cuts = cuts[:-1] if cuts[-1] >= len(responses) else cuts
    return np.maximum.reduceat(responses, cuts, axis=0)[::2]


def read_texts(texts: pa.Array, buckets: int) -> Texts:
    """Hash the words of ``texts``; a null or blank text is one empty word."""
    plain = pc.ascii_trim_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")))
    split = pc.ascii_split_whitespace(plain)
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    known = [word.strip('.,;:!?()"\'') for word in coded.dictionary.to_pylist()]
    words = np.array([(xxhash.xxh32_intdigest(word) % buckets,
                       *(xxhash.xxh32_intdigest(word[:stem], seed=stem) % buckets for stem in STEMS))
                      for word in known])
    codes = coded.indices.to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(lengths)), lengths)
    common = np.array([LANGUAGE_OF.get(word, 0) for word in known])[codes]
    counts = np.bincount(text * (len(COMMON_WORDS) + 1) + common,
                         minlength=len(lengths) * (len(COMMON_WORDS) + 1)).reshape(len(lengths), -1)
    counts[:, 0] = 0
    gap = max(WIDTHS) - 1
    places = np.full(len(codes) + gap * len(lengths), len(words))
    places[np.arange(len(codes)) + gap * text] = codes
    starts = np.cumsum(lengths + gap) - lengths - gap
    blank = pc.equal(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)
    return Texts(words, places, starts, lengths, counts.argmax(axis=1), blank)


class _Adam:
    """Adam steps; with ``rows`` only those rows of the parameter are touched."""

    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.step = value, rate, 0
        self.mean, self.square = np.zeros_like(value), np.zeros_like(value)

    def update(self, gradient: np.ndarray, rows=slice(None)) -> None:
        self.step += 1
        self.mean[rows] = 0.9 * self.mean[rows] + 0.1 * gradient
        self.square[rows] = 0.999 * self.square[rows] + 0.001 * gradient ** 2
        mean = self.mean[rows] / (1 - 0.9 ** self.step)
        square = self.square[rows] / (1 - 0.999 ** self.step)
        self.value[rows] -= self.rate * mean / (np.sqrt(square) + 1e-8)


def train(texts: pa.Array, toxic: np.ndarray, settings: Settings = Settings(),
          weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Fit the network on four fifths of the rows of each label and the thresholds on
    the rest.  ``weights`` tells how many documents a harmless and a toxic row stand for."""
    rng = np.random.default_rng(settings.seed)
    size, filters = settings.dimensions, settings.filters
    embedding = _Adam(rng.normal(0, 0.3, (settings.buckets, size)).astype(np.float32), settings.rate)
    kernels = [_Adam(rng.normal(0, 0.3, (width * size, filters)).astype(np.float32), settings.rate)
               for width in WIDTHS]
    bias = _Adam(np.zeros((len(WIDTHS), filters), np.float32), settings.rate)
    output = _Adam(rng.normal(0, 0.3, len(WIDTHS) * filters).astype(np.float32), settings.rate)
    intercept = _Adam(np.zeros(1, np.float32), settings.rate)
    order = rng.permutation(len(texts))
    held = np.concatenate([own[:len(own) // 5] for own in (order[toxic[order] == 0], order[toxic[order] != 0])])
    fitted = order[~np.isin(order, held)]
    batches = [(read_texts(texts.take(pa.array(rows)), settings.buckets), toxic[rows])
               for rows in (fitted[at:at + settings.batch] for at in range(0, len(fitted), settings.batch))]
    for number in rng.permuted(np.resize(np.arange(len(batches)), min(settings.steps, max(20 * len(batches), 200)))):
        batch, truth = batches[number]
        _learn(batch, truth, embedding, kernels, bias, output, intercept)
    responses = np.hstack([embedding.value @ kernel.value[offset * size:(offset + 1) * size]
                           for width, kernel in zip(WIDTHS, kernels) for offset in range(width)])
    model = ToxicityModel(responses, bias.value, output.value,
                          float(intercept.value[0] + np.log(weights[1] / weights[0])))
    if len(np.unique(toxic[held])) == 2:
        _calibrate(model, [(read_texts(texts.take(pa.array(rows)), settings.buckets), toxic[rows])
                           for rows in (held[at:at + 500] for at in range(0, len(held), 500))], weights)
    return model


def _learn(batch: Texts, truth, embedding, kernels, bias, output, intercept) -> None:
    size = embedding.value.shape[1]
    vectors = np.vstack([embedding.value[batch.words].sum(axis=1), np.zeros((1, size), np.float32)])[batch.places]
    usable = len(vectors) - max(WIDTHS) + 1
    pooled, windows = [], []
    for number, (width, kernel) in enumerate(zip(WIDTHS, kernels)):
        response = sum(vectors[offset:offset + usable] @ kernel.value[offset * size:(offset + 1) * size]
                       for offset in range(width))
        best = np.array([start + response[start:start + length].argmax(axis=0)
                         for start, length in zip(batch.starts, batch.lengths)])
        windows.append(best)
        pooled.append(np.take_along_axis(response, best, axis=0) + bias.value[number])
    active = np.maximum(np.hstack(pooled), 0)
    guess = 1 / (1 + np.exp(-np.clip(active @ output.value + intercept.value[0], -30, 30)))
    error = ((guess - truth) / len(truth)).astype(np.float32)
    back = np.outer(error, output.value) * (active > 0)
    output.update(active.T @ error)
    intercept.update(error.sum(keepdims=True))
    filters = bias.value.shape[1]
    touched, steps, bias_step = [], [], np.zeros_like(bias.value)
    for number, (width, kernel) in enumerate(zip(WIDTHS, kernels)):
        part = back[:, number * filters:(number + 1) * filters]
        bias_step[number] = part.sum(axis=0)
        step = np.zeros_like(kernel.value)
        for offset in range(width):
            rows = slice(offset * size, (offset + 1) * size)
            at = windows[number] + offset
            step[rows] = np.einsum("tfd,tf->df", vectors[at], part)
            touched.append(batch.places[at].ravel())
            steps.append((part[:, :, None] * kernel.value[rows].T[None]).reshape(-1, size))
        kernel.update(step)
    bias.update(bias_step)
    places, steps = np.concatenate(touched), np.concatenate(steps)
    real = places < len(batch.words)
    rows, inverse = np.unique(batch.words[places[real]].ravel(), return_inverse=True)
    gradient = np.zeros((len(rows), size), np.float32)
    np.add.at(gradient, inverse, np.repeat(steps[real], batch.words.shape[1], axis=0))
    embedding.update(gradient, rows)


def _calibrate(model: ToxicityModel, held: list[tuple[Texts, np.ndarray]], weights: tuple[float, float]) -> None:
    """Per language the threshold with the fewest errors on the documents that the
    held-back rows stand for; in the middle of the range of equally good ones."""
    logits = np.concatenate([model.logits(texts) for texts, _ in held])
    language = np.concatenate([texts.language for texts, _ in held])
    toxic = np.concatenate([truth for _, truth in held]).astype(bool)
    for number in range(len(model.thresholds)):
        own = language == number
        if toxic[own].sum() < 5 or (~toxic[own]).sum() < 5:
            own = np.ones(len(language), bool)
        values, truth = np.sort(logits[own]), toxic[own]
        cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
        missed = np.searchsorted(np.sort(logits[own][truth]), cuts)
        alarms = (~truth).sum() - np.searchsorted(np.sort(logits[own][~truth]), cuts)
        errors = weights[1] * missed + weights[0] * alarms
        best = np.flatnonzero(errors == errors.min())
        model.thresholds[number] = (cuts[best[0]] + cuts[best[-1]]) / 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> ToxicityModel | None:
    """Train on ``labels`` (``doc_id``, ``toxic``) joined to the texts of ``docs``.

    At most ``settings.max_rows`` labelled documents are used, chosen by a hash of
    their id: half of them for each label, or more where the other label has fewer.
    Without labels of both kinds there is nothing to learn: None.
    """
    known = labels.where("toxic is not null").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    sizes = [known.where(kind).count() for kind in ("toxic = 0", "toxic != 0")]
    if not all(sizes):
        return None
    most = [min(size, max(settings.max_rows // 2, settings.max_rows - other)) for size, other in zip(sizes, sizes[::-1])]
    harmless, bad = [known.where(kind).orderBy(F.xxhash64("id"), "id").limit(limit)
                     for kind, limit in zip(("toxic = 0", "toxic != 0"), most)]
    rows = (docs.select(F.col("doc_id").alias("id"), "text").join(harmless.union(bad), "id")
            .orderBy("id", "toxic", "text").select(F.coalesce("text", F.lit("")).alias("text"),
                                                  "toxic")
            .toArrow())
    toxic = rows.column("toxic").to_numpy()
    if not len(toxic) or toxic.min() == toxic.max():
        return None
    texts = rows.column("text").combine_chunks()
    return train(texts, toxic, settings, (sizes[0] / most[0], sizes[1] / most[1]))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1 of each text, null and blank ones included; 0.5 and more
    means toxic.  Without a model every score is 0."""
    if model is None:
        return F.lit(0.0)
    buckets = len(model.responses)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        parts = [model.scores(read_texts(texts.slice(start, end - start), buckets))
                 for start, end in text_ranges(texts)]
        return pa.array(np.concatenate(parts).astype(np.float64))

    return score(text.cast("string"))


def without_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs`` that score below 0.5."""
    return docs.where(toxicity_score(F.col("text"), model) < 0.5)
