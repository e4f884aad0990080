"""Language identification by error-correcting output codes.

Each language has a codeword of bits.  One linear classifier over hashed letter sequences
predicts each bit; the language whose codeword loses least against all predictions wins, and
a few wrong bits do no harm.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.quality_model import in_fold
from pitwall.llm.texts import documents, map_texts, training_share

#: Most training rows of each language, about; a larger table gives a sample.
ROWS_PER_LANGUAGE = 600
#: Slots into which sequences of one to three octets are hashed.
SLOTS = 2048
#: A text whose best language is less likely than this is ambiguous.
SURE_AT = 0.6

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[:64] = 32  # digits, signs and white space only separate words


def profile(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed sequences of one to three octets; length one."""
    octets = _LOWER[np.frombuffer(text.decode(errors="replace").lower().encode(), np.uint8)]
    counts = np.zeros(SLOTS)
    for part in range(0, len(octets), 1 << 18):
        run = octets[part : part + (1 << 18) + 2]
        two = run[:-1] * 257 + run[1:] + 1
        three = two[:-1] * 263 + run[2:] * 31 + 7
        for codes in (run[: 1 << 18], two[: 1 << 18], three[: 1 << 18]):
            counts += np.bincount(((codes * 0x9E3779B1) >> 12) % SLOTS, minlength=SLOTS)
    return np.sqrt(counts / max(1.0, counts.sum()))


def codewords(classes: int, bits: int = 15, seed: int = 5) -> np.ndarray:
    """One row of +1 and -1 for each class, far apart.

    Few classes use every way to part them in two; more take the best of random codes.
    """
    if classes <= 5:
        ways = [(1, *rest) for rest in product((1, -1), repeat=max(0, classes - 1)) if -1 in rest]
        return np.array(ways or [(1,) * classes], float).T
    random = np.random.default_rng(seed)
    bits = max(bits, 4 * int(np.ceil(np.log2(classes))))
    codes = [random.choice([-1.0, 1.0], (classes, bits)) for _ in range(200)]
    near = lambda code: (code @ code.T - 2 * bits * np.eye(classes)).max()
    return min((c for c in codes if (np.abs(c.sum(0)) < classes).all()), key=near, default=codes[0])


class LanguageModel:
    """Codewords, and a logistic classifier with a trust weight for each of their bits."""

    def __init__(self, x: np.ndarray, languages: np.ndarray, steps: int = 150, ridge: float = 1e-5):
        self.names = sorted(set(languages.tolist()))
        self.code = codewords(len(self.names))
        target = self.code[np.searchsorted(self.names, languages)] if self.names else np.zeros((0, 0))
        self.mean = x.mean(axis=0) if len(x) else np.zeros(SLOTS)
        x = np.c_[x - self.mean, np.ones(len(x))].astype(np.float32)
        target = target.astype(np.float32)
        self.weight = np.zeros((SLOTS + 1, self.code.shape[1]), np.float32)
        speed = np.zeros_like(self.weight)
        steepest = np.full(SLOTS + 1, SLOTS**-0.5, np.float32)
        for _ in range(12):  # the largest curvature bounds the step
            steepest = x.T @ (x @ steepest)
            curve = float(np.linalg.norm(steepest)) or 1.0
            steepest /= curve
        scale = 3 * len(x) / curve
        for _ in range(steps if len(x) else 0):
            ahead = self.weight + 0.9 * speed
            slope = -x.T @ (target / (1 + np.exp(np.clip(target * (x @ ahead), -50, 50)))) / len(x) + ridge * ahead
            speed = 0.9 * speed - scale * slope
            self.weight = self.weight + speed
        right = (np.sign(x @ self.weight) == target).mean(axis=0) if len(x) else np.ones(self.code.shape[1])
        self.trust = np.clip(2 * right - 1, 1e-3, 1)

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword and its probability among all.

        The loss of a codeword is the logistic loss of each bit times the bit's trust.
        """
        margin = (profiles - self.mean) @ self.weight[:-1] + self.weight[-1]
        loss = np.logaddexp(0, -margin[:, None, :] * self.code[None]) @ self.trust
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        return chance.argmax(axis=1), chance.max(axis=1)

    def languages(self, texts: list[bytes]) -> list[list]:
        """Language, its probability, and whether it is ambiguous, of each text."""
        if not self.names:
            return [["und"] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        best, chance = self.predict(np.array([profile(text) for text in texts]))
        letters = [any(map(str.isalpha, text.decode(errors="replace"))) for text in texts]
        named = [self.names[b] if ok else "und" for b, ok in zip(best.tolist(), letters, strict=True)]
        score = [c if ok else 0.0 for c, ok in zip(chance.tolist(), letters, strict=True)]
        return [named, score, [s < SURE_AT for s in score]]


def fit_language_model(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn ``lang`` from whole texts of ``docs(doc_id, text, lang)``; null languages are left out.

    Takes all rows up to about ``rows_per_language`` of each language, and a sample by hash
    of ``doc_id`` beyond.  Only their profiles come to the driver.
    """
    chosen = training_share(docs.select("doc_id", "text", "lang"), F.col("lang"), rows_per_language)
    profiles = map_texts(chosen, lambda texts: [[profile(t) for t in texts]], "x array<float>", keep=["doc_id", "lang"])
    rows = profiles.toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, SLOTS)
    return LanguageModel(x, np.array(rows["lang"].to_pylist(), dtype=object))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of each row of ``docs(doc_id, text)``.

    A text that is null or has no letter is ``und``, with score 0; so is every text if the
    model has learned no language.
    """
    return map_texts(docs, model.languages, "lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document's whole text.

    ``held_out`` marks the third of the documents that the model never learns from.
    """
    docs = documents(spark, tables)
    model = fit_language_model(docs.where(~in_fold(3, 1)))
    held_out = F.coalesce(in_fold(3, 1), F.lit(False)).alias("held_out")
    return identify_languages(docs, model).select("doc_id", held_out, "lang_pred", "score", "ambiguous")
