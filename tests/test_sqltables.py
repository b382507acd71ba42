"""Tables that made-up statements read, and searches with a made-up model."""

import numpy as np
import pytest

from eventide.operators import sqlguard


def test_definition_does_not_open_a_table(spark):
    spark.range(2).write.mode("overwrite").saveAsTable("made_up_private")
    session = sqlguard.guarded_session(spark, {"a": spark.range(3)})
    with pytest.raises(ValueError, match="unknown_table"):
        sqlguard.run_sql(session, "with made_up_private as (select * from made_up_private) select * from made_up_private")
    spark.sql("drop table made_up_private")


def vowels(texts):
    return [[text.lower().count(c) for c in "aeiou"] for text in texts]


def consonants(texts):
    return [[text.lower().count(c) for c in "bcdfglmnprst"] for text in texts]
