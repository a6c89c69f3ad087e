"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained in numpy by backpropagation through time on a bounded
sample of labelled texts. It reads a text's UTF-8 bytes in windows, forwards and
backwards, and gives every position a probability for each language; a
document's probabilities are the means over its positions. Update and reset
gates are clipped lines instead of logistic curves, which makes reading whole
texts several times cheaper.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dwellspark.llm.sampling import labelled_sample
from dwellspark.llm.words import text_bytes

WINDOW = 64
BLOCK_WINDOWS = 2048
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


class ByteTagger:
    """Two gated recurrent layers, one per reading direction, and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], hidden: int, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {
            name: draw.normal(0, scale, shape).astype(np.float32)
            for way in "fb"
            for name, scale, shape in (
                (f"in_{way}", 0.3, (3 * hidden, 256)),
                (f"state_{way}", 0.3, (3 * hidden, hidden)),
                (f"out_{way}", 0.3, (len(languages), hidden)),
            )
        }
        self.weights["bias"] = np.zeros((len(languages), 1), dtype=np.float32)

    def _read(self, windows: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Language scores ``(position, language, window)`` of one direction; ``keep`` collects what training needs."""
        h = self.hidden
        into, state, out = (self.weights[f"{x}_{way}"] for x in ("in", "state", "out"))
        now = np.zeros((h, windows.shape[1]), dtype=np.float32)
        scores = np.empty((len(windows), len(out), windows.shape[1]), dtype=np.float32)
        for t in range(len(windows)) if way == "f" else range(len(windows) - 1, -1, -1):
            new = into.take(windows[t], axis=1)
            carried = state @ now
            gates = new[: 2 * h] + carried[: 2 * h]
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            update, reset = gates[:h], gates[h:]
            candidate = np.tanh(new[2 * h :] + reset * carried[2 * h :])
            before, now = now, candidate + update * (now - candidate)
            if keep is not None:
                keep.append((t, before, now, update, reset, candidate, carried[2 * h :]))
            np.matmul(out, now, out=scores[t])
        return scores

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """``(position, language, window)`` probabilities of byte windows ``(position, window)``."""
        scores = self._read(windows, "f") + self._read(windows, "b") + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray, there: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over the positions that are ``there``, by backpropagation through time."""
        kept = {"f": [], "b": []}
        scores = self._read(windows, "f", kept["f"]) + self._read(windows, "b", kept["b"]) + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[:, labels, np.arange(len(labels))] -= 1
        error *= there[:, None, :] / there.sum()
        found = {"bias": error.sum(axis=(0, 2))[:, None]}
        h = self.hidden
        for way, steps in kept.items():
            state, out = self.weights[f"state_{way}"], self.weights[f"out_{way}"]
            d_state, d_out = np.zeros_like(state), np.zeros_like(out)
            d_new = np.empty((len(windows), 3 * h, windows.shape[1]), dtype=np.float32)
            d_now = np.zeros((h, windows.shape[1]), dtype=np.float32)
            for t, before, now, update, reset, candidate, carried in reversed(steps):
                d_out += error[t] @ now.T
                d_now = d_now + out.T @ error[t]
                d_candidate = d_now * (1 - update) * (1 - candidate**2)
                d_update = d_now * (before - candidate) * ((update > 0) & (update < 1))
                d_reset = d_candidate * carried * ((reset > 0) & (reset < 1))
                d_new[t] = np.concatenate((d_update, d_reset, d_candidate))
                d_carried = np.concatenate((d_update, d_reset, d_candidate * reset))
                d_state += d_carried @ before.T
                d_now = d_now * update + state.T @ d_carried
            places = windows.ravel()
            rows = d_new.transpose(1, 0, 2).reshape(3 * h, -1)
            found[f"in_{way}"] = np.stack([np.bincount(places, row, minlength=256) for row in rows])
            found[f"state_{way}"], found[f"out_{way}"] = d_state, d_out
        return found

    def fit(self, sample: pd.DataFrame, steps: int, batch: int = 256, rate: float = 0.01, seed: int = 6) -> ByteTagger:
        """Adam on random windows of the sample's texts; half of them are cut short so that short texts are learnt too."""
        draw = np.random.default_rng(seed)
        texts = [np.frombuffer(t.encode(), dtype=np.uint8) for t in sample["text"]]
        known = {language: i for i, language in enumerate(self.languages)}
        labels = np.array([known[label] for label in sample["label"]], dtype=np.int64)
        # Every language is drawn equally often, however rare its texts are.
        chance = 1.0 / np.bincount(labels, minlength=len(known))[labels]
        chance /= chance.sum()
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            picked = draw.choice(len(texts), batch, p=chance)
            windows, there = np.zeros((WINDOW, batch), dtype=np.uint8), np.zeros((WINDOW, batch), dtype=np.float32)
            for column, i in enumerate(picked):
                size = WINDOW if column % 2 else int(draw.integers(4, WINDOW + 1))
                start = int(draw.integers(0, max(1, len(texts[i]) - size + 1)))
                piece = texts[i][start : start + size]
                windows[: len(piece), column], there[: len(piece), column] = piece, 1
            if not there.any():
                continue
            for name, slope in self.gradients(windows, labels[picked], there).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                size = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8
                pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.weights[name] -= (pace * mean[name] / (1 - 0.9**step) / size).astype(np.float32)
        return self

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all byte positions of each text; zeros for an empty text."""
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        sums = np.zeros((len(self.languages), len(texts)))
        joined = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist())), dtype=np.uint8)
        joined = joined.reshape(-1, WINDOW)
        filled = np.full(len(joined), WINDOW)
        ends = np.cumsum(counts)[counts > 0] - 1
        filled[ends] = (sizes - (counts - 1) * WINDOW)[counts > 0]
        for at in range(0, len(joined), BLOCK_WINDOWS):
            block = np.ascontiguousarray(joined[at : at + BLOCK_WINDOWS].T)
            there = np.arange(WINDOW)[:, None] < filled[at : at + BLOCK_WINDOWS]
            pooled = np.einsum("tlb,tb->lb", self.probabilities(block), there.astype(np.float32))
            for language, row in enumerate(pooled):
                sums[language] += np.bincount(owner[at : at + BLOCK_WINDOWS], row, minlength=len(texts))
        return (sums / np.maximum(sizes, 1)).T


def train_tagger(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    n_rows: int = 4000,
    n_chars: int = 2000,
    hidden: int = 8,
    steps: int = 300,
) -> ByteTagger | None:
    """Train on about ``n_rows`` of the labelled texts, at most ``n_chars`` characters of each; None without any."""
    sample = labelled_sample(labelled, text_col, lang_col, n_rows, n_chars)
    sample = sample[sample["text"] != ""]
    if sample.empty:
        return None
    return ByteTagger(sorted(sample["label"].unique()), hidden).fit(sample, steps)


def identify_language(docs: DataFrame, tagger: ByteTagger | None, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the pooled probability of that language, to every row of ``docs``.

    The whole text is read. A NULL or empty text, one without any letter, and
    every text without a trained ``tagger`` get ``und`` with score 0. Input
    columns with the two names are replaced; all others, repeated rows included,
    come back unchanged. An empty table gives an empty result.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            languages, scores = [], []
            for start in range(0, batch.num_rows, 1000):
                texts = text_bytes(batch.column(at).slice(start, 1000))
                texts = [t if model and LETTER.search(t.decode("utf-8", "replace")) else b"" for t in texts]
                if not any(texts):
                    languages += [UNDETERMINED] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                pooled = model.document_probabilities(texts)
                best = pooled.argmax(axis=1)
                languages += [model.languages[i] if t else UNDETERMINED for i, t in zip(best, texts)]
                scores += np.where([len(t) > 0 for t in texts], pooled[np.arange(len(best)), best], 0.0).clip(0, 1).tolist()
            columns = [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(run, schema)
