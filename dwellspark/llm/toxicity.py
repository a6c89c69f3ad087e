"""Toxic documents and their offending sentences by multiple-instance learning.

Only whole documents carry labels, but it is single sentences that make them
toxic. Every sentence gets a probability from the words in it, and a document is
toxic unless all of its sentences are clean (noisy-or). Fitting that product to
the document labels teaches the sentence scores, which then point out the
sentences to blame. A sentence without any telling word is clean, so length alone
makes no document toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.llm.sampling import draw_documents

SENTENCE = re.compile(r"[^.!?\n]+")
NOT_WORD = re.compile(r"\W+")
WEIGHT_BITS = 18
PREFIXES = (3, 4, 5)
LEAST_WEIGHT = 1e-9  # tells a telling word from all others


def word_features(word: str) -> list[int]:
    """Slots of a word and its first letters, which related words share; none for a word without letters or digits."""
    word = NOT_WORD.sub("", word.lower())
    parts = {word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)} if word else ()
    return [xxhash.xxh3_64_intdigest(part.encode("utf-8", "replace")) >> (64 - WEIGHT_BITS) for part in parts]


class WordWeights(dict):
    """The summed weight of each word it is asked for, remembered up to a bounded size."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = float(self.weights[word_features(word)].sum())
        return value


class SentenceScorer:
    """A logistic sentence score; a document's is one minus the chance that every sentence is clean."""

    def __init__(self):
        self.weights = np.zeros(1 << WEIGHT_BITS, dtype=np.float64)
        self.bias = -6.0

    def fit(self, documents: list[tuple[float, list[tuple[list[int], int]]]], steps: int, decay: float = 1e-5, rate: float = 0.2) -> SentenceScorer:
        """Fit sentence weights to document labels by Adam on the noisy-or log loss of the whole sample.

        Each document is its label and its sentences with telling words, as their slots and how often they occur.
        """
        parts = [(doc, slots, n) for doc, (_, sentences) in enumerate(documents) for slots, n in sentences]
        if not parts:
            return self
        labels = np.array([label for label, _ in documents], dtype=float)
        owners, times = (np.array([part[i] for part in parts], dtype=np.int64) for i in (0, 2))
        sentences = np.repeat(np.arange(len(parts)), [len(part[1]) for part in parts])
        slots = np.concatenate([part[1] for part in parts]).astype(np.int64)
        used, slots = np.unique(slots, return_inverse=True)
        values = np.append(np.zeros(len(used)), self.bias)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            scores = values[-1] + np.bincount(sentences, values[slots], minlength=len(owners))
            toxic = 1 / (1 + np.exp(-scores.clip(-30, 30)))
            clean = np.exp(np.bincount(owners, times * np.log1p(-toxic.clip(0, 1 - 1e-12)), minlength=len(labels)))
            blame = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)[owners] * toxic * times
            slope = np.append(np.bincount(slots, blame[sentences], minlength=len(used)), blame.sum()) / len(labels)
            slope[:-1] += decay * values[:-1]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            values[:-1] = values[:-1].clip(LEAST_WEIGHT)
        self.weights[used], self.bias = values[:-1], float(values[-1])
        return self

    def score(self, text: str, words: WordWeights) -> tuple[float, list[dict]]:
        """The document's probability and the sentences that are more likely toxic than not."""
        clean, offending = 0.0, []
        for match in SENTENCE.finditer(text):
            told = sum(map(words.__getitem__, set(match[0].split())))
            if not told:
                continue
            score = self.bias + told
            clean -= np.log1p(np.exp(score)) if score < 30 else score
            if score >= 0:
                offending.append({"start": match.start(), "end": match.end(), "score": 1 / (1 + np.exp(-min(score, 500.0)))})
        return float(-np.expm1(clean)), offending


def _sentence_slots(text: str, memo: dict[str, list[int]]) -> Iterator[set[int]]:
    """The slots of each sentence's words."""
    for sentence in SENTENCE.findall(text):
        found = set()
        for word in sentence.split():
            if word not in memo:
                if len(memo) > 1_000_000:
                    memo.clear()
                memo[word] = word_features(word)
            found.update(memo[word])
        yield found


def _document_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(slot, label)`` for every slot of every document, once each."""
    memo: dict[str, list[int]] = {}
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1)):
            slots = pa.array(sorted(set().union(*_sentence_slots(text.as_py(), memo))), pa.int32())
            yield pa.RecordBatch.from_arrays([slots, pa.array([label.as_py()] * len(slots), pa.float64())], ["slot", "label"])


def _telling_sentences(telling: np.ndarray):
    """Per document, its label and its sentences with telling words; equal ones are counted."""
    wanted = set(telling.tolist())
    kind = pa.list_(pa.struct([("slots", pa.list_(pa.int32())), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, list[int]] = {}
        for batch in batches:
            found = []
            for text in batch.column(0):
                counts = Counter(tuple(sorted(slots & wanted)) for slots in _sentence_slots(text.as_py(), memo))
                found.append([{"slots": slots, "n": n} for slots, n in sorted(counts.items()) if slots])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, kind)], ["label", "sentences"])

    return run


def train_scorer(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", n_rows: int = 6000, steps: int = 200, min_excess: float = 8.0
) -> SentenceScorer:
    """Fit on all sentences of about ``n_rows`` documents that ``labels`` marks as toxic (1) or clean (0).

    Texts stay in Spark; the driver gets the sentences that hold a telling word. A
    word tells if it stands in toxic documents more often than chance has it, by
    ``min_excess`` standard deviations or, with few toxic documents, by half of what
    a word in all of them and no other would reach.
    """
    sample = draw_documents(docs, labels, id_col, text_col, label_col, n_rows).select("text", F.col("label").cast("double").alias("label"))
    sample = materialize(sample, "toxicity_sample")
    usual, n_toxic = sample.agg(F.avg("label"), F.sum("label")).first()
    if not usual:
        return SentenceScorer()
    slots = sample.mapInArrow(_document_slots, "slot int, label double").groupBy("slot").agg(F.count(F.lit(1)).alias("in_docs"), F.sum("label").alias("in_toxic")).toPandas()
    excess = slots["in_toxic"] - usual * slots["in_docs"]
    min_excess = min(min_excess, np.sqrt(n_toxic * (1 - usual) / usual) / 2)
    telling = slots["slot"][excess > min_excess * np.sqrt(usual * (1 - usual) * slots["in_docs"] + 1e-9)].to_numpy()
    rows = sample.mapInArrow(_telling_sentences(telling), "label double, sentences array<struct<slots:array<int>,n:bigint>>").collect()
    return SentenceScorer().fit(sorted((row.label, [(part.slots, part.n) for part in row.sentences]) for row in rows), steps)


def score_toxicity(docs: DataFrame, scorer: SentenceScorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, offending)`` per row of ``docs``, whole texts read.

    ``score`` is the probability that the document is toxic. ``offending`` lists
    the character span and score of each sentence at 0.5 or more. A NULL, empty
    or blank text has no sentence that could be toxic and scores 0. Repeated rows
    score alike, other columns are not read, an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words = WordWeights(model.weights)
        for batch in batches:
            found = [model.score(text.as_py() or "", words) for text in batch.column(1)]
            columns = [pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "score", "offending"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"doc_id {kind}, score double, offending array<struct<start:int,end:int,score:double>>"
    )
