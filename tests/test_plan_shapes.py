"""Physical-plan properties the jobs rely on for speed at scale."""

import os
import re

from conftest import DATA
from scrubline.functions import patterns as P
from scrubline.plans import batch

SF = os.path.join(DATA, "sf0.01")


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_natively_once(spark):
    plan = executed(batch.clean_text(spark, SF))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("from_json") == 1
    assert plan.count(P.MENTION_PATTERN) == 1
    assert "ReadSchema: struct<value:binary>" in plan


def test_lexicon_joins_are_broadcast(spark):
    for job in (batch.tag_tokens, batch.lemmatize_text, batch.lemma_word_count):
        plan = executed(job(spark, SF))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_lemmatize_regroup_reuses_position_partitioning(spark):
    plan = executed(batch.lemmatize_text(spark, SF))
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by_position = [k for k in keyed if k.startswith("topic") and "offset" in k]
    assert len(by_position) == 1


def test_word_count_combines_before_shuffle(spark):
    plan = executed(batch.word_count_after_cleaning(spark, SF))
    assert "partial_count" in plan


def test_content_words_need_no_shuffle_of_messages(spark):
    plan = executed(batch.keep_content_words(spark, SF))
    assert "hashpartitioning" not in plan and "INSET" in plan
