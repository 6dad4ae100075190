"""Language identification with a convolutional network over bytes.

A text is cut into windows of equal length. Every byte becomes a small vector; filters of
several widths run over the window, the largest response of each filter is kept, and a softmax
layer turns these into one probability for each language. The whole text is judged by the
mean of its windows' log-probabilities. Training and prediction are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_words import slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
DIMENSIONS = 6
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_BATCH = 512


class ByteNetwork:
    """Multi-width byte filters, max pooling and softmax, trained with Adam on (windows, classes)."""

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages, self.training = languages, False
        scale = lambda *shape: random.normal(0, 1 / np.sqrt(np.prod(shape[:-1])), shape).astype(np.float32)
        self.weights = {"bytes": random.normal(0, 1, (256, DIMENSIONS)).astype(np.float32)}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = scale(width * DIMENSIONS, FILTERS)
            self.weights[f"bias{width}"] = np.zeros(FILTERS, np.float32)
        self.weights["out"] = scale(len(WIDTHS) * FILTERS, len(languages))
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _patches(self, windows: np.ndarray) -> dict[int, np.ndarray]:
        vectors = self.weights["bytes"][windows]
        flat = vectors.reshape(len(windows), -1)
        step = flat.strides[1] * DIMENSIONS
        shape = lambda width: (len(windows), WINDOW - width + 1, width * DIMENSIONS)
        strided = np.lib.stride_tricks.as_strided
        return {w: strided(flat, shape(w), (flat.strides[0], step, flat.strides[1])) for w in WIDTHS}

    def _pooled(self, patches: dict[int, np.ndarray]) -> tuple[np.ndarray, dict]:
        pooled, places = [], {}
        for width, patch in patches.items():
            responses = (patch.reshape(-1, patch.shape[2]) @ self.weights[f"filter{width}"]).reshape(*patch.shape[:2], -1)
            places[width] = responses.argmax(axis=1) if self.training else None
            pooled.append(responses.max(axis=1) + self.weights[f"bias{width}"])
        return np.maximum(np.concatenate(pooled, axis=1), 0), places

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row for each window, one column for each language."""
        out = []
        for at in range(0, len(windows), _BATCH):
            pooled, _ = self._pooled(self._patches(windows[at : at + _BATCH]))
            scores = pooled @ self.weights["out"] + self.weights["bias"]
            scores -= scores.max(axis=1, keepdims=True)
            out.append(scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)

    def _gradients(self, windows: np.ndarray, classes: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        patches = self._patches(windows)
        pooled, places = self._pooled(patches)
        scores = pooled @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        scores /= scores.sum(axis=1, keepdims=True)
        scores[np.arange(len(classes)), classes] -= 1
        scores *= (weight / weight.sum())[:, None]
        found = {"out": pooled.T @ scores, "bias": scores.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (scores @ self.weights["out"].T) * (pooled > 0)
        rows = np.arange(len(windows))[:, None]
        for number, width in enumerate(WIDTHS):
            own = back[:, number * FILTERS : (number + 1) * FILTERS].astype(np.float32)
            best = patches[width][rows, places[width]]  # the stretch that each filter answered to
            found[f"filter{width}"] = np.einsum("nfd,nf->df", best, own)
            found[f"bias{width}"] = own.sum(axis=0)
            to_bytes = own[:, :, None] * self.weights[f"filter{width}"].T
            at = places[width][:, :, None] + np.arange(width)
            np.add.at(found["bytes"], windows[rows[:, :, None], at], to_bytes.reshape(*at.shape, DIMENSIONS))
        return found

    def fit(self, windows: np.ndarray, classes: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 5) -> None:
        """Every language weighs the same, however many windows it has."""
        random, self.training = np.random.default_rng(seed), True
        weight = (1 / np.bincount(classes, minlength=len(self.languages)).clip(1))[classes]
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for at in range(0, len(order), 64):
                step, part = step + 1, order[at : at + 64]
                for name, gradient in self._gradients(windows[part], classes[part], weight[part]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * gradient
                    square[name] = 0.99 * square[name] + 0.01 * gradient**2
                    move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                    self.weights[name] = (self.weights[name] - rate * move).astype(np.float32)
        self.training = False


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows, first): all texts in windows of equal length, the last filled up with zero bytes."""
    length = np.diff(offsets)
    count = -(-length // WINDOW)
    first = np.concatenate([[0], np.cumsum(count)])
    windows = np.zeros(int(first[-1]) * WINDOW, np.uint8)
    shift = np.repeat(first[:-1] * WINDOW - offsets[:-1], length)
    windows[np.arange(len(data)) + shift] = data
    return windows.reshape(-1, WINDOW), first


def training_sample(labelled: DataFrame, per_language: int, windows: int) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(windows, classes, languages) of about ``per_language`` documents of each language.

    Documents are chosen by a hash of their id; ``windows`` evenly spaced windows of each leave
    the executors, so the sample's size doesn't follow the length of the texts.
    """
    counts = labelled.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in counts)
    if not languages:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, np.int64), []
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, per_language / row["count"]))])
    luck = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            parts, first = text_windows(*text_bytes(batch.column("text")))
            for lang, low, high in zip(batch.column("lang").to_pylist(), first, first[1:], strict=False):
                chosen = np.unique(np.linspace(low, high - 1, windows).astype(int)) if high > low else []
                rows = [parts[i].tobytes() for i in chosen]
                yield pa.record_batch({"lang": pa.array([lang] * len(rows), pa.string()), "part": pa.array(rows, pa.binary())})

    sample = labelled.where(luck < share[F.col("lang")]).select("lang", "text").mapInArrow(cut, "lang string, part binary").toArrow()
    parts = np.frombuffer(b"".join(sample["part"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    number = {lang: i for i, lang in enumerate(languages)}
    order = np.lexsort(parts.T[:8])  # rows arrive in any order; training depends on it
    return parts[order], np.array([number[x] for x in sample["lang"].to_pylist()], np.int64)[order], languages


def train_language_id(labelled: DataFrame, per_language: int = 600, windows: int = 4) -> ByteNetwork:
    """Learns from rows of (doc_id, text, lang); rows without text or language are left out."""
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    parts, classes, languages = training_sample(labelled, per_language, windows)
    network = ByteNetwork(languages)
    if len(languages) > 1:
        network.fit(parts, classes)
    return network


def judge_texts(network: ByteNetwork, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """(language, score) of each text; ``und`` and 0 for texts without a letter."""
    windows, first = text_windows(*text_bytes(texts))
    languages, scores = [], np.zeros(len(texts))
    has_letter = [text is not None and _LETTER.search(text) is not None for text in texts.to_pylist()]
    if network.languages:
        sums = np.concatenate([np.zeros((1, len(network.languages))), np.cumsum(network.log_probabilities(windows), axis=0, dtype=np.float64)])
    for i, known in enumerate(has_letter):
        if not known or not network.languages:
            languages.append(UNDETERMINED)
            continue
        mean = (sums[first[i + 1]] - sums[first[i]]) / (first[i + 1] - first[i])
        chances = np.exp(mean - mean.max())
        languages.append(network.languages[int(mean.argmax())])
        scores[i] = chances.max() / chances.sum()
    return languages, scores


def predict_language(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1); columns of those names are replaced.

    Only the text is looked at, all of it. NULL texts and texts without a letter are ``und`` with
    score 0, and so is everything if the network has learned no language.
    """
    documents = documents.drop("lang_pred", "score")
    kept = documents.columns
    model = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            languages, scores = judge_texts(model.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"])

    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema.fields]
    return documents.mapInArrow(predict, ", ".join([*kinds, "lang_pred string", "score double"]))


def keep_known_languages(
    documents: DataFrame, network: ByteNetwork, wanted: list[str] | None = None, lead: float = 1.05
) -> DataFrame:
    """The rows whose text the network takes for one of the ``wanted`` languages, by default any it has learned.

    A text also goes if the network can't tell its language: if the best score isn't ``lead`` times that
    of an even guess, or if there is no letter in it. All columns stay as they are.
    """
    wanted = network.languages if wanted is None else wanted
    least = lead / len(network.languages) if len(network.languages) > 1 else 0.0
    model = documents.sparkSession.sparkContext.broadcast(network)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            languages, scores = judge_texts(model.value, batch.column("text"))
            yield batch.filter(pa.array(np.isin(languages, wanted) & (scores >= least)))

    return documents.mapInArrow(keep, documents.schema)
