"""Text-quality classifier with learned subword embeddings.

Every word, pair of neighbouring words and run of three characters of a text
is hashed to a row of an embedding table. The rows are averaged over the
whole text, and a softmax layer turns the average into the chance that the
text is good. Table and layer are learned together by stochastic gradient
descent on labelled texts.

Once trained, the layer acts on each row alone, so scoring needs one number
per hashed feature: texts of any length are scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logward.llm.shingles import mixed, text_groups, word_hashes

#: Rows of the embedding table (a power of two) and their length.
BITS, LENGTH = 17, 8
#: Labelled texts used for training, at most. The fit runs on the driver.
TRAINING_TEXTS = 3_000
EPOCHS, RATE = 8, 2.0


def _features(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per group of texts: feature numbers, the text that each belongs to, and the number of texts.

    A word that follows itself gives one feature whatever the word, so that
    endless repetition looks alike in every language.
    """
    shift = np.uint64(64 - BITS)
    for held in text_groups(texts):
        group = [t.encode("utf-8", "replace") for t in held]
        words, bounds = word_hashes(group)
        of_word = np.repeat(np.arange(len(group)), np.diff(bounds))
        pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
        pairs[words[:-1] == words[1:]] = 0
        inside = of_word[:-1] == of_word[1:]

        letters = np.frombuffer(b"\n".join([*group, b""]).decode("utf-8").encode("utf-32-le"), np.uint32)
        blank = (letters == 32) | ((letters >= 9) & (letters <= 13))
        ends = np.cumsum([len(t.decode("utf-8")) + 1 for t in group])
        of_letter = np.repeat(np.arange(len(group)), np.diff(ends, prepend=0))
        folded = np.where(blank, np.uint32(32), letters).astype(np.uint64)
        runs = mixed((folded[:-2] << np.uint64(42)) + (folded[1:-1] << np.uint64(21)) + folded[2:])
        whole = ~blank[1:-1] & (of_letter[:-2] == of_letter[2:])

        yield (np.concatenate([words, pairs[inside], runs[whole]]) >> shift).astype(np.int64), \
            np.concatenate([of_word, of_word[:-1][inside], of_letter[1:-1][whole]]), len(group)


@dataclass(frozen=True)
class QualityModel:
    """``worth[f]`` is what feature f adds to the log odds of a good text."""

    worth: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Chance (0 to 1) that each text is good. Null counts as empty, which has the prior chance."""
        means = [np.empty(0)]
        for feature, owner, size in _features([t or "" for t in texts]):
            total = np.bincount(owner, self.worth[feature], size)
            means.append(total / np.maximum(1, np.bincount(owner, minlength=size)))
        return 1 / (1 + np.exp(-(np.concatenate(means) + self.bias)))

    def score(self, text: Column) -> Column:
        """The same as a column."""
        return F.pandas_udf(lambda texts: pd.Series(self.scores(texts.tolist())), "double")(text)


def fit(texts: Sequence[str], good: Sequence[int], seed: int = 0) -> QualityModel:
    """Learn from labelled texts; without any, every text scores one half."""
    counted = []
    for text in texts:
        features = np.concatenate([f for f, _, _ in _features([text or ""])] or [np.empty(0, np.int64)])
        if len(features):
            names, counts = np.unique(features, return_counts=True)
            counted.append((names, (counts / len(features)).astype(np.float32)))
        else:
            counted.append((features, np.empty(0, np.float32)))
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / LENGTH, 1 / LENGTH, (1 << BITS, LENGTH)).astype(np.float32)
    layer, bias = np.zeros((2, LENGTH), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(counted)
    for step in range(steps):
        if step % len(counted) == 0:
            order = rng.permutation(len(counted))
        k = order[step % len(counted)]
        names, share = counted[k]
        mean = share @ table[names]
        raw = layer @ mean + bias
        chance = np.exp(raw - raw.max())
        wrong = chance / chance.sum() - np.eye(2, dtype=np.float32)[int(good[k])]
        rate = RATE * (1 - step / steps)
        table[names] -= rate * share[:, None] * (wrong @ layer)
        layer -= rate * np.outer(wrong, mean)
        bias -= 0.1 * rate * wrong
    return QualityModel((table @ (layer[1] - layer[0])).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on at most ``most`` of the labelled texts, chosen by a hash of their ids.

    Rows with a null id or label teach nothing.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
              .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").toPandas().sort_values("id"))
    return fit(rows["text"].tolist(), rows["good"].tolist())
