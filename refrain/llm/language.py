"""Language identification: family first, then the languages within it."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm.tokens import slices

#: Closely related languages by ISO 639-1 code.  A language that is not listed is its own family.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FEATURES = 1 << 13
UNKNOWN = "und"

_SPACED = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.uint8)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of lower-cased texts, and where each text's trigrams begin."""
    parts = [b" " + t.lower().encode() + b"  " for t in texts]
    raw = _SPACED[np.frombuffer(b"".join(parts), np.uint8)].astype(np.uint32)
    grams = (raw[:-2] * np.uint32(0x01000193) ^ raw[1:-1] * np.uint32(0x9E3779B1) ^ raw[2:] * np.uint32(0x85EBCA6B))
    begins = np.cumsum([0, *map(len, parts[:-1])])
    return ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(19), begins


@F.udf(VectorUDT())
def _features(text):
    found, n = np.unique(trigrams([text])[0], return_counts=True)
    return SparseVector(FEATURES, found.tolist(), (n / n.sum()).tolist())


class LanguageModel:
    """Linear support vector machines for every pair of families, and of languages in a family."""

    def __init__(self, families: dict[str, list[str]], duels: list[tuple[str, str]], weights: np.ndarray,
                 bias: np.ndarray):
        self.families, self.duels, self.weights, self.bias = families, duels, weights, bias

    def _winner(self, names: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The name that wins most duels per text (then the largest sum of margins), and its weakest win."""
        wins, weakest = np.zeros((n, len(names))), np.full((n, len(names)), np.inf)
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            m = margins[a, b]
            for k, own in ((i, m), (j, -m)):
                wins[:, k] += (own > 0) + np.tanh(own) / (4 * len(names))
                weakest[:, k] = np.minimum(weakest[:, k], own)
        best = wins.argmax(1)
        return best, weakest[np.arange(n), best]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence of texts that have letters."""
        grams, begins = trigrams(texts)
        size = np.diff(np.append(begins, len(grams)))
        margins = {}
        for k, duel in enumerate(self.duels):
            margins[duel] = np.add.reduceat(self.weights[k][grams], begins, dtype=np.float64) / size + self.bias[k]
        names = list(self.families)
        family, sure = self._winner(names, margins, len(texts))
        lang = np.empty(len(texts), object)
        for i, name in enumerate(names):
            rows = family == i
            own, low = self._winner(self.families[name], {d: m[rows] for d, m in margins.items()}, int(rows.sum()))
            lang[rows] = np.array(self.families[name], object)[own]
            sure[rows] = np.minimum(sure[rows], low)
        return lang, 1 / (1 + np.exp(-np.clip(sure, -30, 30)))


def fit_languages(docs: DataFrame, sample_rows: int = 5_000, least_rows: int = 100, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", families: dict[str, list[str]] = FAMILIES) -> LanguageModel | None:
    """Fit on labelled texts of every language, chosen by a hash of their id; None without any.

    ``sample_rows`` bounds only the rows used to fit.  Each language has an equal part of them, or ``least_rows`` if that
    is more, and all its rows if it has fewer.  Rows without a label or letters are not used.
    """
    rows = docs.select(id_col, text_col, F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    langs, most, steps = sorted(counts), max(least_rows, sample_rows // len(counts)), 10**12
    parts = F.create_map(*(F.lit(x) for lang in langs for x in (lang, int(steps * min(1, most / counts[lang])))))
    family_of = {lang: name for name, langs in families.items() for lang in langs}
    # The sample is small and the fits iterate, so few partitions save most of their time.
    sample = (rows.where(F.pmod(F.xxhash64(id_col), F.lit(steps)) < parts[F.col("lang")])
              .select(id_col, "lang", _features(text_col).alias("features"))
              .repartition(2, id_col).sortWithinPartitions(id_col).persist())
    used = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    langs = sorted(used)
    groups: dict[str, list[str]] = {}
    for lang in langs:
        groups.setdefault(family_of.get(lang, lang), []).append(lang)
    sides = {(a, b): (groups[a], groups[b]) for a, b in combinations(groups, 2)}
    sides |= {(a, b): ([a], [b]) for own in groups.values() for a, b in combinations(own, 2)}
    weights, bias = np.zeros((len(sides), FEATURES), np.float32), np.zeros(len(sides))
    for k, (left, right) in enumerate(sides.values()):
        # Both sides weigh the same, so that a rare language is not outvoted.
        own, other = (sum(used[lang] for lang in side) for side in (left, right))
        label = F.col("lang").isin(left)
        pair = sample.where(F.col("lang").isin(left + right)).select(
            label.cast("double").alias("label"), F.when(label, (own + other) / (2 * own)).otherwise((own + other) / (2 * other)).alias("weight"),
            "features")
        model = LinearSVC(maxIter=8, regParam=0.01, weightCol="weight").fit(pair)
        weights[k], bias[k] = model.coefficients.toArray(), model.intercept
    sample.unpersist()
    return LanguageModel(groups, list(sides), weights, bias)


def language(model: LanguageModel | None, text: Column) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of whole texts; ``und`` and 0 for a text without letters."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        rows = np.flatnonzero([model is not None and has_letter(t) for t in texts])
        known = [texts.iloc[i] for i in rows]
        for a, b in slices(list(map(len, known))):
            lang[rows[a:b]], score[rows[a:b]] = model.predict(known[a:b])
        return pd.DataFrame({"lang_pred": lang, "score": score})

    return predict(text)


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of all ids that no model is fitted on."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       **options) -> DataFrame:
    """Learn languages from the labelled rows and predict every row's from its text alone.

    Returns ``id_col, held_out, lang_pred, score``.  Without labelled rows all texts are ``und``.
    """
    model = fit_languages(docs.where(~held_out(id_col)), id_col=id_col, text_col=text_col, lang_col=lang_col, **options)
    return docs.select(id_col, held_out(id_col).alias("held_out"), language(model, F.col(text_col)).alias("found")).select(
        id_col, "held_out", "found.*")
