"""Dialogues rendered from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def perspectives(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text", instructions: tuple[str, ...] = ("system",),
                 turns_per_part: int | None = None) -> DataFrame:
    """For each participant, the dialogue with that one as assistant and the others as named users.

    A turn is rendered as ``<|assistant|>``, ``<|user:NAME|>`` or, for speakers in ``instructions``,
    ``<|system|>``, a line break, the text and another line break.  ``<|`` inside names and texts becomes
    ``<\\|``, so no text can open a turn.  ``loss_spans`` are the character ranges to learn: the
    assistant's own texts with the closing line break.

    A dialogue is one example, ``part`` 0, however long it is.  With ``turns_per_part`` it is cut at multiples of that
    many turn numbers; the parts in order are then the whole dialogue, and every participant gets every part.
    Repeated rows count once; different rows of one turn stay, ordered by speaker and text.
    A null text is empty, a null speaker is called ``unknown``, a null turn number comes first, in
    part 0.  A dialogue with instructions alone has no participant and gives no row.

    Returns ``id_col, speaker, part, n_turns, text, loss_spans``.
    """
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("<\\|"))
    rows = turns.select(
        F.col(id_col), F.col(turn_col).alias("turn"), F.coalesce(speaker_col, F.lit("unknown")).alias("by"),
        F.coalesce(text_col, F.lit("")).alias("said"),
        F.coalesce(F.floor(F.col(turn_col) / F.lit(turns_per_part)), F.lit(0)).cast("long").alias("part")).distinct()
    speakers = rows.where(~F.col("by").isin(*instructions)).select(id_col, F.col("by").alias("speaker")).distinct()
    head = (F.when(F.col("by") == F.col("speaker"), "<|assistant|>\n")
            .when(F.col("by").isin(*instructions), "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user:"), safe(F.col("by")), F.lit("|>\n"))))
    rendered = rows.join(speakers, id_col).withColumn("head", head).withColumn(
        "body", F.concat(safe(F.col("said")), F.lit("\n")))
    order = Window.partitionBy(id_col, "speaker", "part").orderBy("turn", "by", "said")
    end = F.sum(F.length("head") + F.length("body")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = rendered.select(
        id_col, "speaker", "part", F.row_number().over(order).alias("nth"), F.concat("head", "body").alias("shown"),
        F.when(F.col("by") == F.col("speaker"), F.struct((end - F.length("body")).alias("start"), end.alias("end"))).alias("span"))
    return placed.groupBy(id_col, "speaker", "part").agg(
        F.count("*").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("nth", "shown"))).alias("shown"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"),
    ).select(id_col, "speaker", "part", "n_turns", F.array_join("shown.shown", "").alias("text"), "loss_spans")
