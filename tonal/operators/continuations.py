"""Which chord comes next: a back-off model of chord sequences.

The model counts what followed each chord, and each pair of chords. It is made
once for every fold of recordings, always from the other folds, so that a
recording's own chords never speak for it. With 115 chords it stays small
whatever the corpus, and can be stored and sent to all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonal.operators.sequences import positioned_chords

FOLDS = 5
#: Chords before the next one that the model looks at.
MOST_BEFORE = 2
#: A context counts as if it had been seen this often more, each time with another chord after it.
DOUBT = 10


def fold() -> Column:
    return F.pmod(F.col("id"), F.lit(FOLDS)).cast("int").alias("fold")


def with_contexts(chords: DataFrame) -> DataFrame:
    """(id, measure, chord_value, fold, context0, context1, ...): each chord row with what came before.

    ``context<n>`` names the n chords before, and is null where there are fewer.
    """
    placed = positioned_chords(chords.select("id", "measure", "chord_value"))
    found = placed.withColumns({"fold": fold(), "context0": F.lit("any")})
    for n in range(1, MOST_BEFORE + 1):
        before = placed.select("id", (F.col("_gpos") + n).alias("_gpos"), F.col("chord_value").alias("_before"))
        context = F.concat("_before", F.lit(" > "), f"context{n - 1}")
        found = found.join(before, ["id", "_gpos"], "left").withColumn(f"context{n}", context).drop("_before")
    return found


def continuation_model(chords: DataFrame) -> DataFrame:
    """(fold, context, chord, certainty): the likeliest next chord of each context, learned from all other folds.

    Ties go to the first chord in code-point order.
    """
    contexts = F.explode(F.array(*[f"context{n}" for n in range(MOST_BEFORE + 1)]))
    counts = (with_contexts(chords).select("fold", "chord_value", contexts.alias("context")).where("context is not null")
              .groupBy("context", "chord_value").agg(
                  F.count("*").alias("total"),
                  *[F.count(F.when(F.col("fold") == f, 1)).alias(f"own{f}") for f in range(FOLDS)]))
    others = F.inline(F.array(*[F.struct(F.lit(f).alias("fold"), (F.col("total") - F.col(f"own{f}")).alias("n"))
                                for f in range(FOLDS)]))
    best = (counts.select("context", "chord_value", others).where("n > 0").groupBy("fold", "context")
            .agg(F.min(F.struct(-F.col("n"), "chord_value")).alias("best"), F.sum("n").alias("total")))
    return best.select("fold", "context", F.col("best.chord_value").alias("chord"),
                       (-F.col("best.col1") / (F.col("total") + DOUBT)).alias("certainty"))


def next_chords(chords: DataFrame, model: DataFrame) -> DataFrame:
    """(id, measure, chord_value, predicted) of every chord row but each recording's first.

    Of a row's contexts the one that is most certain about the next chord
    decides. Without any known context the prediction is ''.
    """
    found, choices = with_contexts(chords).where("context1 is not null"), []
    for n in range(MOST_BEFORE + 1):
        known = model.select("fold", F.col("context").alias(f"context{n}"), F.struct("certainty", "chord").alias(f"choice{n}"))
        found = found.join(F.broadcast(known), ["fold", f"context{n}"], "left")
        choices.append(f"choice{n}")
    return found.select("id", "measure", "chord_value",
                        F.coalesce(F.greatest(*choices)["chord"], F.lit("")).alias("predicted"))
