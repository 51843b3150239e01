"""Secret scan with a random forest that removes false positives.

Every long string could be a credential, and so could any string beside a
word such as "password". Most are not: order numbers, checksums, file names. A random forest, trained on labelled
findings, tells them apart by the candidate's length, how often it changes
between letters, cases and digits, how much of it ordinary words cover, the
path of its document and the words beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_case(*words: str) -> str:
    """A pattern for the rest of any of the words, behind its first letter."""
    return f"(?i:{'|'.join(f'(?<={w[0]}){w[1:]}' for w in words)})"


#: At least 16 characters of keys, tokens and encoded bytes, wherever they stand.
LONG = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_.-]))?")
_NAMES = _any_case("password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "credential", "bearer",
                   "api[ ._-]?key", "access[ ._-]?key", "private[ ._-]?key")
_SHORT_NAMES = _any_case("pass", "pw", "key", "pin", "auth")  # parts of many words, so only before "=" or ":"
_ASSIGNED = r"""["'\])]*\s*(?:=>|:?=|:)\s*"""
_VALUE = r"""(?="([^"\n]+)"|'([^'\n]+)'|["'(<]*([^\s"'<>&,;]+))"""
#: The name of a credential and the string behind it, of any length; in quotes it may hold blanks.
#: The set of first letters stands in front, so that the search skips most text.
NAMED = re.compile(rf"""[ABCKPSTabckpst](?:({_NAMES}[\w.-]*)(?:{_ASSIGNED}|["']?\s+(?:(?:is|was)\s+)?)?|({_SHORT_NAMES}\d*){_ASSIGNED})"""
                   rf"(?:{_VALUE})?")
#: The string before such a name, as in "... is the password".
_ARTICLE = r"(?:the|my|your|our|an?)\s+"
_LEADING = re.compile(rf"""(?<![^\s"'<>&,;])(?!{_ARTICLE})([^\s"'<>&,;]+)["']?\s+(?:(?:is|was|as)\s+)?(?:{_ARTICLE})?\(?$""")
FINDING = "id long, path string, start long, candidate string, before string, after string"
#: Neighbouring words and path parts are hashed to this many features.
CONTEXT_FEATURES = 64
#: Labelled findings used for training, at most.
TRAINING_FINDINGS = 20_000


def _word_beside(text: str, at: int, step: int) -> str:
    """The word before (-1) or after (1) a place; words of over 60 characters are cut."""
    near = text[max(0, at - 62):at] if step < 0 else text[at:at + 62]
    words = near.split()
    return words[min(step, 0)] if words else ""


def _possible(text: str) -> Iterator[tuple[int, str, str, str]]:
    """Start, candidate and the words beside it; of candidates inside each other only the longest."""
    found: dict[tuple[int, int], tuple[int, int]] = {}  # the span, and where the words beside it end and start
    for m in NAMED.finditer(text):
        if m.lastindex > 2:
            found[m.span(m.lastindex)] = m.end(1 if m[1] else 2), m.end(m.lastindex)
        near = max(0, m.start() - 200)
        if leading := _LEADING.search(text[near:m.start()]):
            start, end = near + leading.start(1), near + leading.end(1)
            found.setdefault((start, end), (start, m.start()))
    for m in LONG.finditer(text):
        found.setdefault(m.span(), m.span())
    reach = 0
    for start, end in sorted(found, key=lambda span: (span[0], -span[1])):
        if end > reach:
            reach = end
            before, after = found[start, end]
            yield start, text[start:end], _word_beside(text, before, -1), _word_beside(text, after, 1)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(name, path, *candidate)
                 for name, path, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                 for candidate in _possible(text or "")]
        types = [pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 3]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in found], t) for k, t in enumerate(types)],
            [field.split()[0] for field in FINDING.split(", ")])


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               path_col: str = "source") -> DataFrame:
    """Every possible secret of every text (columns: ``FINDING``); null texts have none."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(path_col).cast("string").alias("path"),
                       F.col(text_col).alias("text")).mapInArrow(_find, FINDING)


def _described(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features; null strings count as empty."""
    text: dict[str, Column] = {c: F.coalesce(c, F.lit("")) for c in ("candidate", "path", "before", "after")}
    length = F.length(text["candidate"])
    changes = F.regexp_count(text["candidate"], F.lit(
        "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]|(?<=[^a-zA-Z0-9])[a-zA-Z0-9]"))
    words = "|".join(re.escape(w) for w in sorted(dictionary, key=len, reverse=True)) or "$^"
    uncovered = F.length(F.regexp_replace(F.lower(text["candidate"]), words, ""))
    beside = F.split(F.lower(F.concat_ws(" ", "before", "after", F.translate(text["path"], "/._-", "    "))), "[^a-z]+")
    return findings.withColumns({
        "length": length.cast("double"), "changes": changes / F.greatest(length, F.lit(1)),
        "covered": 1 - uncovered / F.greatest(length, F.lit(1)), "context": beside})


def train(findings: DataFrame, dictionary: list[str], trees: int = 40, seed: int = 0,
          most: int = TRAINING_FINDINGS) -> PipelineModel:
    """Fit the forest on ``findings`` (``FINDING`` and ``secret``: 1 real, 0 false alarm; null is ignored).

    ``dictionary`` lists ordinary words; a few hundred are enough. Of more
    than ``most`` findings, those with the smallest hashes are used.
    """
    known = findings.where("secret IS NOT NULL").withColumn("secret", F.col("secret").cast("double"))
    rows = _described(known.orderBy(F.xxhash64("candidate", "id", "start")).limit(most), dictionary)
    return Pipeline(stages=[
        HashingTF(inputCol="context", outputCol="beside", numFeatures=CONTEXT_FEATURES, binary=True),
        VectorAssembler(inputCols=["length", "changes", "covered", "beside"], outputCol="features"),
        RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=8, seed=seed),
    ]).fit(rows)


def judge(found: DataFrame, model: PipelineModel, dictionary: list[str]) -> DataFrame:
    """Add ``chance`` (0 to 1) that each candidate is a real secret, and ``secret`` (chance of one half or more)."""
    chance = vector_to_array("probability")[1]
    return (model.transform(_described(found, dictionary)).withColumn("chance", chance)
            .select(*[field.split()[0] for field in FINDING.split(", ")], "chance",
                    (F.col("chance") >= 0.5).alias("secret")))


def common_words(docs: DataFrame, text_col: str = "text", most: int = 200) -> list[str]:
    """The ``most`` most frequent words of four letters or more, over all texts."""
    words = F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0)))
    ranked = docs.select(words.alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word")
    return [r["word"] for r in ranked.limit(most).collect()]
