"""Spark ML stages for the text steps, so a saved pipeline carries its own text processing."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.functions.stemming import stem_words
from refrain.functions.text import ENGLISH_STOP_WORDS, text_to_words


class LyricsToVerse(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Text to a verse of stemmed words: clean, tokenize, drop stop words, stem.

    Null text gives an empty verse, so downstream stages never see a null array; callers
    decide what an empty verse means (scoring gives it no prediction).
    """

    stopWords = Param(Params._dummy(), "stopWords", "words to remove, ignoring case",
                      typeConverter=TypeConverters.toListString)
    stem = Param(Params._dummy(), "stem", "whether to stem the words", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol: str = "lyrics", outputCol: str = "verse", stopWords=None, stem: bool = True):
        super().__init__()
        self._setDefault(inputCol="lyrics", outputCol="verse", stopWords=list(ENGLISH_STOP_WORDS), stem=True)
        kwargs = self._input_kwargs
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        words = text_to_words(self.getInputCol(), self.getOrDefault(self.stopWords))
        if self.getOrDefault(self.stem):
            words = stem_words(words)
        return dataset.withColumn(self.getOutputCol(), F.coalesce(words, F.array().cast("array<string>")))


class _ColumnStage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that adds ``outputCol`` computed from ``inputCol`` by one column function."""

    _default_in = "in"
    _default_out = "out"

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._setDefault(inputCol=self._default_in, outputCol=self._default_out)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _column(self, c):
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self._column(F.col(self.getInputCol())))


class CleanText(_ColumnStage):
    """Lower-case and delete every character that is neither a letter nor ASCII whitespace."""

    _default_in, _default_out = "lyrics", "clean"

    def _column(self, c):
        from refrain.functions.text import clean_text

        return clean_text(c)


class TokenizeText(_ColumnStage):
    """Split at each single ASCII whitespace character (Spark ML ``Tokenizer`` semantics, null-safe)."""

    _default_in, _default_out = "clean", "tokens"

    def _column(self, c):
        from refrain.functions.text import tokenize

        return tokenize(c)


class RemoveStopWords(_ColumnStage):
    """Drop default English stop words, ignoring case, keeping order, repeats and empty tokens."""

    _default_in, _default_out = "tokens", "filtered_words"

    def _column(self, c):
        from refrain.functions.text import remove_stop_words

        return remove_stop_words(c)


class StemWords(_ColumnStage):
    """Replace each word of an array by its Porter2 stem; null arrays stay null."""

    _default_in, _default_out = "filtered_words", "verse"

    def _column(self, c):
        return stem_words(c)


def verse_stages(input_col: str = "lyrics", output_col: str = "verse") -> list[Transformer]:
    """The text steps as four separate stages, for pipelines that keep each intermediate column."""
    return [
        CleanText(inputCol=input_col, outputCol="clean"),
        TokenizeText(inputCol="clean", outputCol="tokens"),
        RemoveStopWords(inputCol="tokens", outputCol="filtered_words"),
        StemWords(inputCol="filtered_words", outputCol=output_col),
    ]
