"""Quality rules learned as a decision list over text statistics.

Rules are found one after the other (sequential covering). Each grows
threshold by threshold, taking the condition that gains most information
about bad texts, and is then pruned on texts it has not seen. What a rule
covers is set aside before the next one grows. The list ends when a new rule
would be wrong too often. The result is a readable list of conditions and,
as a Spark column, one ``CASE WHEN``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts used for learning, at most. The rules are learned on the driver.
TRAINING_TEXTS = 20_000
#: Thresholds tried per statistic and step, and conditions per rule.
THRESHOLDS, CONDITIONS = 64, 6
#: Words in a row that make a repeated passage.
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
          "n_digits", "n_marks", "n_distinct_words", "n_top_word"]

#: What the rules may ask about. No condition holds for a share of nothing.
STATISTICS = {
    "words": "n_words",
    "letters per word": "try_divide(word_chars, n_words)",
    "symbols per word": "try_divide(n_symbols, n_words)",
    "marks per word": "try_divide(n_marks, n_words)",
    "digits per letter": "try_divide(n_digits, word_chars)",
    "capitals per letter": "try_divide(n_capitals, word_chars)",
    "words per line": "try_divide(n_words, n_lines)",
    "repeated lines": "try_divide(n_dup_lines, n_lines)",
    "repeated words": "try_divide(n_repeat_words, n_words)",
    "distinct words": "try_divide(n_distinct_words, n_words)",
    "most frequent word": "try_divide(n_top_word, n_words)",
}

_KINDS = {name: np.isin(np.arange(256), list(members)) for name, members in {
    "blanks": b" \t\n\v\f\r", "n_symbols": SYMBOLS, "n_capitals": bytes(range(0x41, 0x5B)),
    "n_digits": b"0123456789", "n_marks": b"!?.,;:\"'()[]{}-_=+/\\~^@`", "inner": bytes(range(0x80, 0xC0))}.items()}


def repeated_words(numbers: np.ndarray, window: int = WINDOW) -> int:
    """Words inside a run of ``window`` words (a power of two) that occurs twice or more.

    Runs are numbered by doubling their length, so equal numbers mean equal runs.
    """
    if len(numbers) <= window:
        return 0
    size = 1
    while size < window:
        codes = numbers[:-size] * (int(numbers.max()) + 1) + numbers[size:]
        numbers = np.unique(codes, return_inverse=True)[1]
        size *= 2
    twice = np.bincount(numbers)[numbers] > 1
    inside = np.zeros(len(twice) + window - 1, bool)
    for k in range(window):
        inside[k:k + len(twice)] |= twice
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The numbers ``COUNTS`` of one whole text; null has no words."""
    data = (text or "").encode("utf-8", "replace")
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    of = {name: int(by_byte[members].sum()) for name, members in _KINDS.items()}
    words = data.split()
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    lines = Counter(line for line in data.split(b"\n") if line and not line.isspace())
    return (len(words), len(data) - of["inner"] - of["blanks"], of["n_symbols"], lines.total() - len(lines),
            repeated_words(numbers), lines.total(), of["n_capitals"], of["n_digits"], of["n_marks"],
            len(known), int(np.bincount(numbers).max()) if words else 0)


def count_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the columns ``COUNTS`` of every whole text; repeated rows are counted each on their own.

    Words are runs of anything but ASCII white space. ``n_repeat_words``
    counts the words in passages of eight words that the text has twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_counts(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([row[k] for row in rows], pa.int64()) for k in range(len(COUNTS)))],
                ["id", *COUNTS])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, " + ", ".join(f"{name} long" for name in COUNTS))


@dataclass(frozen=True)
class Condition:
    statistic: str
    at_least: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.statistic]
        return values >= self.threshold if self.at_least else values < self.threshold

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """A text is bad if all conditions of any rule hold; the first such rule decides."""

    rules: list[list[Condition]] = field(default_factory=list)

    def rule_number(self) -> Column:
        """Number (from 1) of the first rule that rejects the row, or null."""
        case = None
        for n, rule in enumerate(self.rules, 1):
            holds = rule[0].column()
            for condition in rule[1:]:
                holds = holds & condition.column()
            case = F.when(holds, n) if case is None else case.when(holds, n)
        return F.lit(None).cast("int") if case is None else case

    def __str__(self) -> str:
        return "\n".join(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules)


def _all(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(table) for condition in rule])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition with the highest information gain until no good text is covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < CONDITIONS and (inside & ~bad).any():
        now = math.log2((bad & inside).sum() / inside.sum())
        best, gain = None, 1e-9
        for name, values in table.items():
            held = values[inside]
            for threshold in np.unique(np.quantile(held, np.linspace(0, 1, THRESHOLDS + 2)[1:-1], method="nearest")):
                above = held >= threshold
                for at_least, covered in ((True, above), (False, ~above)):
                    hits = (bad[inside] & covered).sum()
                    if hits:
                        better = hits * (math.log2(hits / covered.sum()) - now)
                        if better > gain:
                            best, gain = Condition(name, at_least, float(threshold)), better
        if best is None:
            break
        # A later threshold on the same side of a statistic is the tighter one.
        rule = [c for c in rule if (c.statistic, c.at_least) != (best.statistic, best.at_least)] + [best]
        inside &= best.holds(table)
    return rule


def _prune(rule: list[Condition], table: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Drop the last conditions that do not pay on texts kept aside."""
    def worth(length: int) -> float:
        covered = _all(rule[:length], table)
        return ((bad & covered).sum() - (~bad & covered).sum()) / max(1, covered.sum())
    return rule[:max(range(1, len(rule) + 1), key=lambda length: (worth(length), -length))]


def learn(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 0) -> DecisionList:
    """Learn from statistics and labels; without bad texts the list is empty and rejects nothing."""
    rng = np.random.default_rng(seed)
    left, rules = np.ones(len(bad), bool), []
    while True:
        aside = rng.random(len(bad)) < 1 / 3
        growing, pruning = left & ~aside, left & aside
        if not (bad & growing).any():
            break
        rule = _grow({name: v[growing] for name, v in table.items()}, bad[growing])
        if not rule:
            break
        if pruning.any():
            rule = _prune(rule, {name: v[pruning] for name, v in table.items()}, bad[pruning])
        covered = _all(rule, table) & left
        if (bad & covered).sum() < max(2, 0.9 * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return DecisionList(rules)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most: int = TRAINING_TEXTS, judged: str = "n_words > 0") -> DecisionList:
    """Learn from at most ``most`` labelled texts, chosen by a hash of their ids.

    Label 0 means bad. ``judged`` is an SQL condition on ``COUNTS`` for the
    texts that the rules are meant for; the others teach nothing, nor do
    rows with a null id or label or texts without words. Of repeated rows
    one counts.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
              .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id", "left_semi"))
    rows = (count_texts(texts, "id").where("n_words > 0").where(judged).dropDuplicates(["id"]).join(F.broadcast(chosen), "id")
            .select("id", "good", *[F.expr(value).cast("double").alias(name) for name, value in STATISTICS.items()])
            .toPandas().sort_values("id"))
    return learn({name: rows[name].to_numpy() for name in STATISTICS}, rows["good"].to_numpy() == 0)
