"""Language identification in two steps: first the family, then the language in it.

Both steps vote over linear support vector machines that each separate two
classes by the character n-grams of a text. Within a family the machines only
have to tell closely related languages apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import Stored, id_and_text, in_slices, stored

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNDETERMINED = "und"
#: Hash buckets of the n-gram features.
FEATURES = 1 << 12
#: Characters looked at together, so that a very long text needs bounded memory.
CHUNK = 1 << 20

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    global _letters
    if _letters is None:
        _letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    return _letters


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed one- to three-letter sequences of a text, word ends included, in chunks.

    Anything but letters counts as one word end; a text without letters yields nothing.
    """
    for at in range(0, len(text), CHUNK):
        points = np.frombuffer(text[at : at + CHUNK].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letter_table()[points]
        if not letter.any():
            continue
        points = np.where(letter, points, 32).astype(np.uint32)
        points = np.concatenate(([32], points[letter | np.append(True, letter[:-1])], [32])).astype(np.uint32)
        two = points[:-1] * np.uint32(0x9E3779B1) + points[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + points[2:]
        mixed = np.concatenate((points[1:-1], two, three)) * np.uint32(0xC2B2AE35)
        yield (mixed ^ (mixed >> np.uint32(15))) % np.uint32(FEATURES)


def features(text: str) -> dict[str, list]:
    """The hashed n-grams of a text and the share each has among all of them."""
    counts = np.zeros(FEATURES)
    for hashed in ngrams(text):
        counts += np.bincount(hashed, minlength=FEATURES)
    used = np.flatnonzero(counts)
    return {"at": used.tolist(), "share": (counts[used] / max(1, counts.sum())).tolist()}


def separate(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine for labels -1 and 1.

    Minimises the mean squared hinge loss and the weights' squared length by
    accelerated gradient steps, on features scaled to unit deviation.
    """
    spread = x.std(axis=0)
    scale = np.where(spread > 0, 1 / np.maximum(spread, 1e-9), 0).astype(np.float32)
    centre = x.mean(axis=0) * scale
    x = x * scale - centre
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(15):  # power iteration for the steepest curvature
        probe = x.T @ (x @ (probe / np.linalg.norm(probe)))
    step = 1 / (2.2 * np.linalg.norm(probe) / len(x) + 2 + penalty)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_b = w, b
    for k in range(rounds):
        short = np.maximum(0, 1 - y * (x @ ahead + ahead_b)) * y
        new = ahead + step * (2 * (short @ x) / len(x) - penalty * ahead)
        new_b = ahead_b + step * 2 * short.mean()
        ahead, ahead_b = new + k / (k + 3) * (new - w), new_b + k / (k + 3) * (new_b - b)
        w, b = new, new_b
    return w * scale, float(b - centre @ w)


@dataclass
class Votes:
    """One-versus-one machines over some classes; ``columns`` are their places in the weight matrix."""

    classes: list[str]
    columns: dict[tuple[int, int], int] = field(default_factory=dict)

    def winner(self, margins: np.ndarray) -> tuple[str, float]:
        """The class that wins most duels (ties: by total margin), and its narrowest win."""
        wins, total = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        worst = np.full(len(self.classes), np.inf)
        for (a, b), column in self.columns.items():
            m = margins[column]
            wins[a if m > 0 else b] += 1
            total[a] += m
            total[b] -= m
            worst[a], worst[b] = min(worst[a], m), min(worst[b], -m)
        top = max(range(len(wins)), key=lambda i: (wins[i], total[i]))
        return self.classes[top], float(worst[top])


@dataclass
class LanguageModel:
    """Weights of all machines, one column each, with the families and their languages."""

    weights: np.ndarray
    intercepts: np.ndarray
    families: Votes
    languages: dict[str, Votes]

    def predict(self, text: str) -> tuple[str, float | None]:
        """A learned language and a score from 0 to 1, or ``und``: with 0 without letters, with None if none was learned."""
        total, n = np.zeros(len(self.intercepts)), 0
        for hashed in ngrams(text):
            counts = np.bincount(hashed, minlength=FEATURES)
            total += counts @ self.weights
            n += len(hashed)
        if not n:
            return UNDETERMINED, 0.0
        if not self.languages:
            return UNDETERMINED, None
        margins = total / n + self.intercepts
        family, sure = self.families.winner(margins)
        language, surer = self.languages[family].winner(margins)
        return language, float(1 / (1 + np.exp(-2 * np.clip(min(sure, surer), -20, 20))))


def train_languages(labelled: DataFrame, per_language: int = 1000, family_of: dict[str, str] = FAMILY_OF) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled documents.

    About ``per_language`` texts of each language are drawn at random, which
    bounds the cost whatever the size of the table, and each two classes
    are separated in a task of their own; rows without a
    text or a language are not used. Without any labelled row the model predicts
    ``und``; a language alone in its family needs no machine of its own.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row a language
    if not counts:
        return LanguageModel(np.zeros((FEATURES, 0)), np.zeros(0), Votes([]), {})
    families = sorted({family_of.get(x, x) for x in counts})
    family = F.create_map(*[F.lit(x) for lang in counts for x in (lang, family_of.get(lang, lang))])
    vector = F.udf(features, "at array<int>, share array<float>")
    drawn = rows.sampleBy("lang", {lang: min(1.0, per_language / n) for lang, n in counts.items()}, seed=7)
    sample = Stored(drawn.select("lang", family[F.col("lang")].alias("family"), vector("text").alias("x")), "language-sample")

    # One duel for each two families, and for each two languages of a family.
    by_family = Votes(families)
    languages = {f: Votes(sorted(x for x in counts if family_of.get(x, x) == f)) for f in families}
    duels = []
    for column, votes in [("family", by_family), *(("lang", v) for v in languages.values())]:
        for a, b in combinations(range(len(votes.classes)), 2):
            votes.columns[a, b] = len(duels)
            duels.append((len(duels), column, votes.classes[a], votes.classes[b]))
    weights, intercepts = np.zeros((FEATURES, len(duels))), np.zeros(len(duels))
    if duels:
        sides = [F.when(F.col(c) == a, 1).when(F.col(c) == b, -1) for _, c, a, b in duels]
        taken = F.array(*[F.struct(F.lit(n).alias("duel"), side.alias("y")) for n, side in enumerate(sides)])
        fought = sample.df.select("x", F.inline(taken)).where("y is not null")
        trained = fought.groupBy("duel").applyInPandas(_train_duel, "duel int, weights array<double>, intercept double")
        for duel, w, b in trained.collect():  # one row a duel
            weights[:, duel], intercepts[duel] = w, b
    sample.drop()
    return LanguageModel(weights, intercepts, by_family, languages)


def _train_duel(rows: pd.DataFrame) -> pd.DataFrame:
    """Train one machine on the drawn texts of its two classes."""
    x = np.zeros((len(rows), FEATURES), np.float32)
    for n, text in enumerate(rows.x):
        x[n, text["at"]] = text["share"]
    w, b = separate(x, rows.y.to_numpy(np.float32))
    return pd.DataFrame({"duel": rows.duel.iloc[:1], "weights": [w.tolist()], "intercept": [b]})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text of ``docs``.

    Only the text is looked at. A null text and one without letters give ``und``
    with score 0; if no language was learned, texts with letters give ``und`` with
    a null score. Repeated rows stay repeated, an empty table gives an empty
    table, and other columns, ``lang`` among them, are ignored.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(rows):
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = id_and_text(docs)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"doc_id {id_type}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep the documents whose text has a language, all columns unchanged.

    A document goes only if its text is null or has no letters at all, also where
    no language was learned.
    """
    wordless = (F.col("lang_pred") == UNDETERMINED) & F.col("score").isNotNull()
    rejected = identify_languages(docs, model).where(wordless).select("doc_id").distinct()
    return docs.join(stored(rejected, "rejected"), "doc_id", "left_anti").select(docs.columns)
