"""Language of whole texts by a small byte convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes in a window; a text is cut into windows without gaps, the last one padded by spaces.
WINDOW = 256
#: Filters of each width (2, 3 and 4 bytes).
FILTERS = 16
#: Windows that go through the network at a time.
BATCH = 128


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts in a row, and how many each text has; A-Z lower-cased."""
    n = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    padded = b"".join(t.lower().ljust(k * WINDOW) for t, k in zip(texts, n.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), n


class ByteConvNet:
    """Filters over two, three and four bytes, max pooling over a window, and a softmax layer."""

    #: A text goes by no learned language from this probability of the class ``und`` on, if there is one.
    foreign_from = 1.0

    def __init__(self, langs: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.langs = langs
        self.weights = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in (2, 3, 4)]
        self.weights += [np.zeros(3 * FILTERS, np.float32), rng.normal(0, 0.1, (3 * FILTERS, len(langs))).astype(np.float32), np.zeros(len(langs), np.float32)]

    def _pairs(self) -> list[np.ndarray]:
        """What each filter gives to every pair of bytes, so that a lookup serves two bytes."""
        two, three, four = self.weights[:3]
        return [(a[:, None] + b[None]).reshape(65_536, FILTERS) for a, b in ((two[0], two[1]), (three[0], three[1]), (four[0], four[1]), (four[2], four[3]))]

    def _responses(self, windows: np.ndarray, pairs: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Filter responses at every place, (window, place, filter), one width after another."""
        pair = windows[:, :-1].astype(np.int64) * 256 + windows[:, 1:]
        yield pairs[0].take(pair, axis=0)
        three = pairs[1].take(pair[:, :-1], axis=0)
        three += self.weights[1][2].take(windows[:, 2:], axis=0)
        yield three
        four = pairs[2].take(pair[:, :-2], axis=0)
        four += pairs[3].take(pair[:, 2:], axis=0)
        yield four

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled + self.weights[3], 0) @ self.weights[4] + self.weights[5]
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 5, rate: float = 0.01, seed: int = 7) -> ByteConvNet:
        """Train by Adam on the first window of each text."""
        windows, n = _windows(texts)
        windows, rng = windows[np.cumsum(n) - n], np.random.default_rng(seed)
        mean, square, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(labels)), -(-len(labels) // BATCH)):
                x, grads, places, pooled = windows[rows], [np.zeros_like(w) for w in self.weights], [], []
                for r in self._responses(x, self._pairs()):
                    places.append(r.argmax(1))
                    pooled.append(np.take_along_axis(r, places[-1][:, None], 1)[:, 0])
                joined = np.concatenate(pooled, 1)
                active = np.maximum(joined + self.weights[3], 0)
                error = self._softmax(joined)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.weights[4].T) * (active > 0)
                grads[3:] = [back.sum(0), active.T @ error, error.sum(0)]
                for k, at in enumerate(places):
                    for j in range(k + 2):  # only the place that won the pooling learns
                        np.add.at(grads[k][j], (np.take_along_axis(x, at + j, 1), np.arange(FILTERS)[None]), back[:, k * FILTERS:(k + 1) * FILTERS])
                step += 1
                for w, g, m, v in zip(self.weights, grads, mean, square):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language for each whole text: the mean over its bytes' windows."""
        windows, n = _windows(texts)
        pairs = self._pairs()
        each = np.concatenate([
            self._softmax(np.concatenate([r.max(1) for r in self._responses(windows[i:i + BATCH], pairs)], 1))
            for i in range(0, len(windows), BATCH)
        ])
        first = np.cumsum(n) - n
        real = np.full(len(windows), WINDOW, np.float64)
        real[first + n - 1] = [max(1, len(t) - (k - 1) * WINDOW) for t, k in zip(texts, n.tolist())]
        return np.add.reduceat(each * real[:, None], first) / np.add.reduceat(real, first)[:, None]


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of their id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _foreign(texts: list[str], seed: int = 7) -> list[str]:
    """The texts as another language might look: each letter stands for a drawn one of some alphabet."""
    rng = np.random.default_rng(seed)
    alphabets = [range(*x) for x in ((97, 123), (0x3B1, 0x3CA), (0x430, 0x450), (0x5D0, 0x5EB), (0x627, 0x64B), (0x905, 0x93A), (0xE01, 0xE2F), (0x3042, 0x3094), (0x4E00, 0x5E00), (0xAC00, 0xBC00))]
    found = []
    for text in texts:
        letters = sorted({c for c in text.lower() if c.isalpha()})
        alphabet = alphabets[0 if rng.random() < 0.4 else rng.integers(1, len(alphabets))]
        drawn = rng.choice(np.array(alphabet), len(letters), replace=len(letters) > len(alphabet))
        found.append(text.lower().translate({ord(c): int(d) for c, d in zip(letters, drawn)}))
    return found


def _examples(known: DataFrame, most: int) -> list:
    """A window each of about ``most`` labelled texts, drawn by their ids, with an equal share for every language."""
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(most).collect()}
    if not sizes:
        return []
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.coalesce(*(F.when(F.col("lang") == k, most / len(sizes) / n) for k, n in sizes.items()))
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))) + 1
    rows = known.where(draw < wanted).where(F.col("text").rlike(r"\p{L}")).select(
        "lang", F.col("text").substr(place.cast("int"), F.lit(WINDOW)).alias("text")
    ).limit(2 * most).collect()
    return sorted(rows, key=lambda r: (r["lang"], r["text"]))  # so that a fit doesn't depend on the tasks' order


def train_language_model(docs: DataFrame, max_examples: int = 8_000, foreign: bool = False) -> ByteConvNet | None:
    """Fit the network on one window each of about ``max_examples`` labelled documents.

    Every language gets an equal share, drawn by a hash of the id, and the window lies at a
    place drawn the same way. Held-out documents and those without label, id or letters are
    left out; with none left there is no model.

    With ``foreign`` the network also learns to tell texts of no learned language, from examples whose
    letters were exchanged. How sure it must be is set on a quarter as many held-out documents, none of which it may reject.
    """
    labelled, kept_back = docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text"), held_out(F.col("doc_id"))
    rows = _examples(labelled.where(~kept_back), max_examples)
    if not rows:
        return None
    langs = sorted({r["lang"] for r in rows})
    texts, labels = [r["text"] for r in rows], [langs.index(r["lang"]) for r in rows]
    if foreign:
        texts += _foreign(texts[::len(langs)] + texts[1::len(langs)])
        labels += [len(langs)] * (len(texts) - len(labels))
    model = ByteConvNet(langs + ["und"] * foreign).fit([t.encode() for t in texts], np.array(labels))
    if foreign:
        checked = _examples(labelled.where(kept_back), max_examples // 4)
        known = model.predict([r["text"].encode() for r in checked])[:, -1].max() if checked else 0.0
        model.foreign_from = float(max(0.97, (1 + known) / 2))
    return model


def _predicted(texts: pa.Array, model: ByteConvNet | None) -> tuple[list[str], np.ndarray]:
    texts = texts.cast(pa.binary()).to_pylist()
    langs, scores = ["und"] * len(texts), np.zeros(len(texts))
    rows = [i for i, t in enumerate(texts) if t is not None] if model else []
    if rows:
        found = model.predict([texts[i] for i in rows])
        foreign = found[:, -1] >= model.foreign_from if "und" in model.langs else np.zeros(len(rows), bool)
        found = found[:, :len(model.langs) - ("und" in model.langs)]
        scores[rows] = np.where(foreign, 0, np.clip(found.max(1), 0, 1))
        for i, k, other in zip(rows, found.argmax(1).tolist(), foreign.tolist()):
            langs[i] = "und" if other else model.langs[k]
    return langs, scores


def detect_language(docs: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """Predict the language of every whole text.

    Returns a row per input row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the
    mean probability of that language over the text. Null texts and texts without a letter
    are ``und`` with score 0, as are all texts without a model, and those that a model trained for
    it takes for foreign. Only the text is looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs, scores = _predicted(b.column("text"), model)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("held_out"), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "held_out", "lang_pred", "score"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("held_out", T.BooleanType()),
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    ])
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")).mapInArrow(run, schema)


def keep_learned_languages(docs: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """Drop rows whose text has no letter, is null, or is foreign to a model that tells this.

    Without a model every text with a letter stays. All columns stay as they are, repeated rows too.
    """
    rows = docs.where(F.col("text").rlike(r"\p{L}"))
    if model is None:
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            langs, _ = _predicted(b.column(b.schema.names.index("text")), model)
            yield b.filter(pa.array([x != "und" for x in langs], pa.bool_()))

    return rows.mapInArrow(run, rows.schema)
