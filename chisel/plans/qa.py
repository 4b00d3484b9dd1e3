"""Questions and answers from conversation turns.

A question is a turn-0 row; an answer is an assistant row after turn 0 of the
same conversation.  Repeated identical rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.operators.aggregate import collect_arrays


def _split(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    questions = rows.where(F.col("turn") == 0)
    answers = rows.where((F.col("role") == "assistant") & (F.col("turn") > 0))
    return questions, answers


def question_answer_pairs(turns: DataFrame) -> DataFrame:
    """One row per question and each answer of its conversation."""
    questions, answers = _split(turns)
    q = questions.select(F.col("conv_id").alias("question_id"), F.col("text").alias("question")).distinct()
    a = answers.select(F.col("conv_id").alias("question_id"), F.col("turn").alias("answer_turn"), F.col("text").alias("answer"))
    return q.join(a, "question_id")


def question_answer_lists(turns: DataFrame) -> DataFrame:
    """Per conversation with a question or an answer: question texts and answers, either possibly empty.

    One grouping pass: question texts in text order, answers by turn then text.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    is_q = F.col("turn") == 0
    is_a = (F.col("role") == "assistant") & (F.col("turn") > 0)
    return collect_arrays(
        rows.where(is_q | is_a).withColumnRenamed("conv_id", "question_id"),
        ["question_id"],
        F.transform(
            F.sort_array(F.collect_list(F.when(is_q, F.struct(F.col("text").alias("t"))))), lambda s: s["t"]
        ).alias("questions"),
        F.transform(
            F.sort_array(F.collect_list(F.when(is_a, F.struct("turn", F.col("text").alias("t"))))), lambda s: s["t"]
        ).alias("answers"),
    )
