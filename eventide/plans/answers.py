"""Question intake, plan routing and SQL screening jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventide.operators import answers, reports, sqlguard, sqltables
from eventide.plans.common import open_tables


def question_intake(spark: SparkSession, folder: str) -> DataFrame:
    return answers.question_intake(open_tables(spark, folder).questions)


def plan_route(spark: SparkSession, folder: str) -> DataFrame:
    return answers.route_plans(open_tables(spark, folder).model_replies)


def sql_screen(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return sqlguard.screen_sql(t.sql_requests, "sql_text").select(
        "request_id", "accepted", "safe_sql", "reason")


def sql_request_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sql_request_audit(open_tables(spark, folder).sql_requests)


def sql_table_access(spark: SparkSession, folder: str) -> DataFrame:
    """The tables each accepted request reads, and whether it may."""
    screened = sqlguard.screen_sql(open_tables(spark, folder).sql_requests, "sql_text").where("accepted")
    statements = screened.select("request_id", sqlguard.strip_statement(F.col("sql_text")).alias("statement"))
    return sqltables.table_access(statements).select("request_id", "tables", "allowed")


def guarded_query(spark: SparkSession, folder: str, limit: int = sqlguard.DEFAULT_LIMIT) -> DataFrame:
    """Run every accepted request in a guarded session over the serving
    tables and marts, at most ``limit`` rows each.

    Returns per request: accepted, reason, row_count, rows (JSON lines) and
    error.
    """
    from eventide.plans import common
    t = open_tables(spark, folder)
    session = sqlguard.guarded_session(spark, common.models(t))
    screened = sqlguard.screen_sql(t.sql_requests, "sql_text")
    outcome = sqlguard.run_statements(spark, session, screened.where("accepted"), "sql_text", limit)
    return (screened.join(outcome, "sql_text", "left")
            .select("request_id", "accepted", "reason", "row_count", "rows", "error"))
