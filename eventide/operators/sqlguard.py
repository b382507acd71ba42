"""Read-only SQL screening and guarded execution.

Screening is a column expression over a table of submitted statements, so a
day of requests is screened in one pass. The rules, in order:

1. ``length``: text null or not 6..10000 characters (before stripping);
2. strip, drop one trailing ';', strip again;
3. ``statement_or_comment``: still contains ';', '--' or '/*';
4. ``not_select``: does not start with the word select or with;
5. ``forbidden_keyword``: any write or session keyword as a whole word,
   in any case, even inside quotes;
6. otherwise accepted, with ' LIMIT 100' appended unless the text already
   ends in ``limit <digits>``.

The guard is a screen, not a security boundary; ``run_sql`` adds a session
that cannot read files by path and refuses calls into the JVM.
"""

from __future__ import annotations

import re
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.functions import text
from eventide.operators.sqltables import tables_read
from eventide.session import new_run_dir

# Words that make a statement more than a read.
FORBIDDEN_KEYWORDS = ["insert", "update", "delete", "drop", "alter", "create", "truncate",
                      "grant", "revoke", "load", "export", "set", "use", "call", "execute"]
DEFAULT_LIMIT = 100
MIN_LENGTH, MAX_LENGTH = 6, 10000

_W = text.WORD_CLASS
_LEADING = rf"(?i)^(select|with)(?!{_W})"
_TRAILING_LIMIT = rf"(?i)(?<!{_W})limit{text.WHITESPACE_CLASS}+\p{{Nd}}+$"
_FORBIDDEN = text.whole_word(FORBIDDEN_KEYWORDS)



def strip_statement(sql: Column) -> Column:
    """Strip, drop one trailing ';', strip again."""
    once = text.strip(sql)
    return F.when(once.endswith(";"),
                  text.strip(F.substr(once, F.lit(1), F.length(once) - 1))).otherwise(once)


def screen(sql: Column, check_length: bool = True):
    """(accepted, safe_sql, reason) columns for a column of SQL text."""
    body = strip_statement(sql)
    reason = F.when(F.lit(False), F.lit(None))
    if check_length:
        reason = reason.when(sql.isNull() | (F.length(sql) < MIN_LENGTH)
                             | (F.length(sql) > MAX_LENGTH), F.lit("length"))
    else:
        reason = reason.when(sql.isNull(), F.lit("length"))
    reason = (reason
              .when(body.contains(";") | body.contains("--") | body.contains("/*"),
                    F.lit("statement_or_comment"))
              .when(~body.rlike(_LEADING), F.lit("not_select"))
              .when(body.rlike(_FORBIDDEN), F.lit("forbidden_keyword")))
    limited = F.when(body.rlike(_TRAILING_LIMIT), body).otherwise(
        F.concat(body, F.lit(f" LIMIT {DEFAULT_LIMIT}")))
    accepted = reason.isNull()
    return accepted, F.when(accepted, limited), reason


def screen_sql(df: DataFrame, col: str = "sql_text", check_length: bool = True) -> DataFrame:
    """Adds ``accepted``, ``safe_sql`` and ``reason``."""
    accepted, safe, reason = screen(F.col(col), check_length)
    return df.withColumn("accepted", accepted).withColumn("safe_sql", safe) \
             .withColumn("reason", reason)


def guarded_session(spark: SparkSession, tables: dict[str, DataFrame]) -> SparkSession:
    """A separate session where only the given tables are visible as views
    and ``parquet.`path``` style reads are off."""
    import uuid
    guarded = spark.newSession()
    guarded.conf.set("spark.sql.runSQLOnFiles", "false")
    tag = uuid.uuid4().hex[:12]
    for name, df in tables.items():
        # A DataFrame belongs to its own session; hand it over through a
        # global view unique to this guarded session, keeping it lazy.
        shared = f"_guarded_{tag}_{name}"
        df.createOrReplaceGlobalTempView(shared)
        guarded.table(f"global_temp.{shared}").createOrReplaceTempView(name)
    guarded.conf.set(_TABLES, ",".join(name.lower() for name in tables))
    return guarded


#: Calls into Java, scripts (``using`` before a quoted command), and raw literals, which hide quotes.
_UNSAFE = re.compile(r"(?i)(?<![\w])(reflect|try_reflect|java_method)\s*\(|(?<![\w])(using|r)\s*['\"]")
_TABLES = "eventide.guarded.tables"


def run_sql(session: SparkSession, sql: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Screen one statement and run it in the guarded session, returning at
    most ``limit`` rows. Raises ValueError with the screening reason."""
    accepted, safe, reason = screen(F.lit(sql))
    row = session.range(1).select(accepted.alias("ok"), reason.alias("why")).first()
    if not row.ok:
        raise ValueError(row.why)
    if _UNSAFE.search(sql):
        raise ValueError("unsafe_call")
    tables = tables_read(session, sql)
    if tables is None:
        raise ValueError("invalid_query")
    if unknown := set(tables) - set(session.conf.get(_TABLES, "").split(",")):
        raise ValueError(f"unknown_table: {', '.join(sorted(unknown))}")
    return session.sql(sql).limit(limit)


def run_statements(spark: SparkSession, session: SparkSession, requests: DataFrame,
                   col: str, limit: int = DEFAULT_LIMIT, workers: int = 4,
                   chunk: int = 64) -> DataFrame:
    """Run each distinct statement of ``requests[col]`` once in the guarded
    session: (statement, row_count, rows as JSON lines, error).

    Statements cannot run inside tasks, so each is its own Spark query; up to
    ``workers`` run side by side. Results are written after every ``chunk``
    statements, so the driver holds at most ``limit`` rows of each of those.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(sql: str):
        try:
            df = run_sql(session, sql, limit)
            rows = [r.j for r in df.select(F.to_json(F.struct("*")).alias("j")).collect()]
            return (sql, len(rows), "\n".join(rows), None)
        except Exception as exc:  # a failing statement is reported, not raised
            return (sql, None, None, f"{type(exc).__name__}: {exc}")

    folder, schema = new_run_dir(spark, "statement-results"), f"{col} string, row_count int, rows string, error string"
    spark.createDataFrame([], schema).write.parquet(folder)
    statements = requests.select(F.col(col).alias("s")).distinct().toLocalIterator()
    with ThreadPoolExecutor(max_workers=workers) as pool:
        while pending := [row.s for row in islice(statements, chunk)]:
            (spark.createDataFrame(list(pool.map(one, pending)), schema).coalesce(1)
             .write.mode("append").parquet(folder))
    return spark.read.schema(schema).parquet(folder)
