"""Language identification in two steps: first the language family, then the language within it.

Related languages share most of their letter sequences, so a classifier over
all languages spends its weights on the easy differences. Here one set of
linear support vector machines tells families apart, and each family has its
own set that tells its languages apart. In both, every two classes have one
machine, and the class that wins most of its comparisons is taken.

Texts become counts of hashed three-byte sequences of their letters. Only these
counts reach a machine. The machines are trained on the driver from a bounded
sample; every text is then classified whole, where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscreen.llm.workers import releasing

#: Languages by family; one that is in none of them is a family by itself.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
}
UNKNOWN = "und"

#: Sampled training texts at most: for each language, and over all.
TRAIN_PER_LANGUAGE, TRAIN_ROWS = 1200, 6000
FEATURES = 4096
STEPS, PENALTY = 300, 1e-4

LETTER_OR_NUMBER_SIGN = re.compile(r"[^\W\d_]")
#: ASCII characters other than letters count as spaces.
ONLY_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Bytes of letters from which on a text shows whether its language was learned.
TELLING = 120


def has_letter(text: str) -> bool:
    """Number signs such as ½ or ② are no letters."""
    return any(found[0].isalpha() for found in LETTER_OR_NUMBER_SIGN.finditer(text))


def features(text: str) -> np.ndarray:
    """Square roots of the counts of hashed three-byte sequences, scaled to length one."""
    raw = np.frombuffer(b"  " + text.lower().encode().translate(ONLY_LETTERS) + b"  ", np.uint8).astype(np.uint32)
    codes = (raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(codes, minlength=FEATURES)
    counts[(0x202020 * 2654435761 & 0xFFFFFFFF) >> 20] = 0  # runs of spaces
    root = np.sqrt(counts, dtype=np.float32)
    return root / max(float(np.linalg.norm(root)), 1e-9)


def train_machine(x: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), the last one the bias; ``sign`` is +1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(sign > 0, 0.5 / (sign > 0).sum(), 0.5 / (sign < 0).sum()).astype(np.float32)  # both classes weigh the same
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(STEPS):  # accelerated gradient descent; rows have length sqrt(2) at most
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead + 0.25 * (2 * (share * sign * slack) @ x - PENALTY * ahead)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


@dataclass
class Voters:
    """One machine for every two classes; the first of the two has the positive side."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def train(cls, x: np.ndarray, labels: np.ndarray) -> Voters:
        classes, machines = sorted(set(labels)), []
        for i, one in enumerate(classes):
            for other in classes[i + 1 :]:
                rows = (labels == one) | (labels == other)
                machines.append(train_machine(x[rows], np.where(labels[rows] == one, 1, -1).astype(np.float32)))
        return cls(classes, np.array(machines, np.float32).reshape(-1, FEATURES + 1))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning class number of each row, and how sure its least sure comparison is (0 to 1)."""
        n = len(self.classes)
        margins = np.zeros((len(x), n, n))
        upper = np.triu_indices(n, 1)
        margins[:, upper[0], upper[1]] = x @ self.weights[:, :-1].T + self.weights[:, -1]
        margins -= margins.transpose(0, 2, 1)
        total = margins.sum(2)
        won = ((margins > 0).sum(2) + 0.5 / (1 + np.exp(-total))).argmax(1)  # equal wins: the larger total margin
        own = margins[np.arange(len(x)), won]
        own[np.arange(len(x)), won] = np.inf
        return won, 1 / (1 + np.exp(-4 * own.min(1, initial=np.inf)))


@dataclass
class LanguageModel:
    families: Voters
    languages: list[Voters]
    #: Perpendicular directions that span the learned languages' mean texts.
    learned: np.ndarray

    def familiarity(self, text: str | None) -> float:
        """How much of the text the learned languages account for (0 to 1), mixed or not; 1 if it is too short to tell."""
        if len((text or "").encode().translate(ONLY_LETTERS).replace(b" ", b"")) < TELLING:
            return 1.0
        return float(np.linalg.norm(features(text) @ self.learned))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and has_letter(t)]
        for a in range(0, len(rows) if self.languages else 0, 500):
            part = np.array(rows[a : a + 500])
            x = np.array([features(texts[i]) for i in part])
            family, sure = self.families.decide(x)
            for f, voters in enumerate(self.languages):
                own = np.flatnonzero(family == f)
                if len(own):
                    language, within = voters.decide(x[own])
                    for i, k, score in zip(part[own], language, sure[own] * within):
                        names[i], scores[i] = voters.classes[k], float(score)
        return names, scores


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of at most about TRAIN_ROWS rows, alike for every language.

    Rows without text, letters or ``lang`` teach nothing. Without any row that
    does, the model answers UNKNOWN to everything.
    """
    labelled = docs.select("text", F.col("lang").cast("string").alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    wanted = min(TRAIN_PER_LANGUAGE, TRAIN_ROWS // max(1, len(counts)))
    sample = labelled.sampleBy("lang", {lang: min(1.0, wanted / n) for lang, n in counts.items()}, seed=5)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(t, lang) for t, lang in zip(*(c.to_pylist() for c in b.columns)) if has_letter(t)]
            x = [features(t).astype(np.float16).tobytes() for t, _ in rows]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["x", "lang"])

    rows = sample.mapInArrow(releasing(counted), "x binary, lang string").collect()
    family_of = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
    x = np.array([np.frombuffer(r.x, np.float16) for r in rows], np.float32).reshape(-1, FEATURES)
    langs = np.array([r.lang for r in rows], object)
    families = np.array([family_of.get(lang, lang) for lang in langs], object)
    voters = Voters.train(x, families)
    means = np.array([x[langs == lang].mean(0) for lang in sorted(set(langs))], np.float32).reshape(-1, FEATURES)
    languages = [Voters.train(x[families == f], langs[families == f]) for f in voters.classes]
    return LanguageModel(voters, languages, np.linalg.qr(means.T)[0])


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for every text; null and letterless texts are UNKNOWN with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        found = releasing(lambda own: (model.predict(texts.tolist()) for texts in own))
        yield from (pd.DataFrame({"lang_pred": names, "score": scores}) for names, scores in found(batches))

    return predict(text)


def familiarity_of(model: LanguageModel, text: Column) -> Column:
    """How much of every text the learned languages account for."""

    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from releasing(lambda own: (pd.Series([model.familiarity(t) for t in texts], dtype=float) for texts in own))(batches)

    return measure(text)


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.0, min_familiarity: float = 0.0) -> DataFrame:
    """The rows of ``docs``, every column as it is, whose language is known with at least ``min_score``.

    The score compares learned languages only. A text in another language has a
    low familiarity instead.
    """
    found = language_of(model, F.col("text"))
    known = (found["lang_pred"] != UNKNOWN) & (found["score"] >= min_score)
    return docs.filter(known & (familiarity_of(model, F.col("text")) >= min_familiarity))
