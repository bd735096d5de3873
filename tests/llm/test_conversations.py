"""Repairs of small conversations, written out by hand.  All turns are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from kirana.llm.conversations import lightest_repair, repair, summaries


def turns(spark, *rows):
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    # Columns of the input that the result uses as names, too.
    return frame.withColumn("place", F.lit("extra")).withColumn("step", F.lit(7)).withColumn("a.b", F.lit(1))


def test_repairs(spark):
    found = repair(turns(
        spark,
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 4, "user", "Bye"),
        (2, None, None, "Who?"), (2, 5, "assistant", None),
        (None, 1, "user", "Lost."),
    ))
    lines = {}
    for r in found.orderBy("conv_id", "step").collect():
        lines.setdefault(r.conv_id, []).append((r.edit, r.role, r.text, r.cost))
    assert lines == {
        1: [("K", "system", "Be brief.", 0), ("K", "user", "Hi.", 0), ("K", "assistant", "Hello.", 0), ("D", "assistant", "Hello.", 4), ("D", "user", "Bye", 4)],
        2: [("D", " ", "Who?", 4), ("D", "assistant", " ", 4)],
    }
    summary = {r.conv_id: r for r in summaries(found).collect()}
    text = "system:Be brief.\nuser:Hi.\nassistant:Hello."
    assert tuple(summary[1])[1:] == (0, 0, 1, 1, 1, 8, "KKKDD", hashlib.sha256(text.encode()).hexdigest())
    assert summary[2].gaps == 0 and summary[2].blank == 1 and summary[2].illegal == 1


def test_cheapest_edits():
    assert lightest_repair("") == (0, "")
    assert lightest_repair("sua") == (0, "KKK")
    assert lightest_repair("u") == (3, "KI")
    assert lightest_repair("a") == (3, "IK")
    assert lightest_repair("s") == (4, "D")
    assert lightest_repair("uu") == (3, "KR")
    # Cut short: keeping costs 3 and a missing answer 3 more, so the turn goes.
    assert lightest_repair("U") == (4, "D")
    assert lightest_repair("x" * 4) == (12, "RRRR")


def test_long_conversation(spark):
    n = 30_000
    rows = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    found = summaries(repair(rows.where("turn <> 15001"))).first()
    # The missing answer lets one of the two questions become one, or go with a later turn.
    assert (found.gaps, found.illegal, found.cost, len(found.audit)) == (1, 1, 3, n)


def test_empty_table(spark):
    assert summaries(repair(turns(spark, (1, 1, "user", "Hi.")).limit(0))).count() == 0
