"""Model-driven answer jobs; the caller supplies the chat models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import answers, retrieval, sqlguard
from eventide.plans import common
from eventide.plans.common import open_tables


def _retrieval(t):
    questions = retrieval.usable_vectors(answers.searchable_questions(t.questions), "embedding")
    hits = retrieval.retrieve(questions, t.chunk_index)
    return questions, hits


def batch_generate(spark: SparkSession, folder: str, model, json_mode: bool = True) -> DataFrame:
    """Planning prompts for every searchable question, sent to the model."""
    t = open_tables(spark, folder)
    questions, hits = _retrieval(t)
    prompts = retrieval.build_prompts(questions, hits, answers.PLANNING_INSTRUCTION)
    return answers.generate(prompts.select("question_id", "prompt"), model, json_mode)


def _answer(spark, t, replies: DataFrame, summarizer, hits: DataFrame) -> DataFrame:
    plans = answers.route_plans(replies)
    session = sqlguard.guarded_session(spark, common.models(t))
    ran = sqlguard.run_statements(spark, session, plans.where(F.col("route") == "sql"), "safe_sql")
    results = (plans.where(F.col("route") == "sql").join(ran, "safe_sql")
               .select("reply_id", F.col("rows").alias("rows_json"), "row_count", "error"))
    follow = answers.follow_up_prompts(plans, t.questions,
                                       results.where(F.col("error").isNull())
                                       .select("reply_id", "rows_json"))
    follow_replies = answers.generate(follow, summarizer, json_mode=False)
    return answers.assemble_answers(plans, results.select("reply_id", "rows_json"),
                                    follow_replies, hits, summarizer.name)


def answer_assemble(spark: SparkSession, folder: str, summarizer) -> DataFrame:
    """Final answers for the stored model replies."""
    t = open_tables(spark, folder)
    _, hits = _retrieval(t)
    return _answer(spark, t, t.model_replies, summarizer, hits)


def question_answering(spark: SparkSession, folder: str, planner, summarizer) -> DataFrame:
    """Retrieve, plan, run accepted SQL and compose the final answers."""
    t = open_tables(spark, folder)
    questions, hits = _retrieval(t)
    prompts = retrieval.build_prompts(questions, hits, answers.PLANNING_INSTRUCTION)
    planned = answers.generate(prompts.select("question_id", "prompt"), planner, True)
    replies = planned.select(F.col("question_id").alias("reply_id"), "question_id", "reply")
    return _answer(spark, t, replies, summarizer, hits)
