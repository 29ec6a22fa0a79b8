"""What the tracker's texts are made of: writing systems and stack traces."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Tables = Mapping[str, DataFrame]

#: Unicode scripts that are told apart; letters of any other are counted together.
SCRIPTS = ["Latin", "Greek", "Cyrillic", "Hebrew", "Arabic", "Devanagari", "Thai", "Hangul", "Han", "Hiragana", "Katakana"]
OTHER = "Other"
#: A line of a stack trace: the method stands between ``at`` and the first parenthesis.
FRAME = r"(?:^|\n)[ \t]*at ([^ \t\r\n(]*\.[^ \t\r\n(]*)\("


def comment_language_mix(tables: Tables) -> DataFrame:
    """Per project, how many comments have letters of each script, and in how many no other script has more.

    The letters of one script after the other are taken out of a text, and the
    loss of length is their number; most texts are empty after the first
    script. Bodies are reduced to these counts before anything is shuffled,
    and copies of a comment count once.
    """
    bodies = tables["issueaction"].where("actionbody IS NOT NULL").select("id", "issueid", F.regexp_replace("actionbody", r"[\P{L}\p{IsCommon}\p{IsInherited}]+", "").alias("rest"))
    for script in SCRIPTS:
        bodies = bodies.withColumn("less", F.regexp_replace("rest", rf"\p{{Is{script}}}+", ""))
        bodies = bodies.withColumn(script, F.length("rest") - F.length("less")).drop("rest").withColumnRenamed("less", "rest")
    counts = F.array(*[F.struct(F.lit(s).alias("script"), F.col(s).alias("letters")) for s in SCRIPTS], F.struct(F.lit(OTHER).alias("script"), F.length("rest").alias("letters")))
    comments = bodies.select("id", "issueid", F.filter(counts, lambda c: c["letters"] > 0).alias("found")).groupBy("id").agg(F.first(F.struct("issueid", "found")).alias("c"))
    comments = comments.select("c.issueid", "c.found", F.array_max(F.transform("c.found", lambda c: c["letters"])).alias("most"))
    # The row without a script counts all comments, those without letters included.
    every = F.struct(F.lit(None).cast("string").alias("script"), F.lit(0).alias("letters"))
    per_issue = comments.select("issueid", "most", F.explode(F.concat(F.array(every), "found")).alias("s")).groupBy("issueid", "s.script").agg(
        F.count(F.lit(1)).alias("bodies"), F.count_if(F.col("s.letters") == F.col("most")).alias("leading")
    )
    projects = tables["project"].select(F.col("id").alias("project_id"), "pkey")
    placed = per_issue.join(tables["issue"].select("id", "project"), F.col("issueid") == F.col("id")).join(projects, F.col("project") == F.col("project_id"))
    sums = placed.groupBy("project_id", "pkey", "script").agg(F.sum("bodies").alias("bodies"), F.sum("leading").alias("leading"))
    totals = sums.where("script IS NULL").select("project_id", F.col("bodies").alias("all"))
    return sums.where("script IS NOT NULL").join(totals, "project_id").select("project_id", "pkey", "script", "bodies", (F.col("bodies") / F.col("all")).alias("share"), "leading")


def error_hotspots(tables: Tables) -> DataFrame:
    """The methods in pasted stack traces, with how many issues, texts and lines have them, and since when.

    Each text is reduced to its methods and their line counts where it is read.
    """
    comments = tables["issueaction"].select(F.col("id").alias("comment"), F.col("issueid").alias("issue"), "created", F.col("actionbody").alias("text"))
    texts = comments.unionByName(tables["issue"].select(F.lit(None).cast("bigint").alias("comment"), F.col("id").alias("issue"), "created", F.col("description").alias("text")))
    # The line's end stays for the next frame, so the pattern may begin with it.
    frames = texts.select("comment", "issue", "created", F.explode(F.regexp_extract_all("text", F.lit(FRAME), F.lit(1))).alias("method"))
    # Copies of a comment have equal rows, so each copy's lines are counted apart and one copy is kept.
    lines = frames.groupBy("method", "comment", "issue", "created").agg(F.count(F.lit(1)).alias("frames"))
    copies = tables["issueaction"].groupBy(F.col("id").alias("copy_of")).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    once = lines.join(copies, F.col("comment") == F.col("copy_of"), "left").withColumn("frames", (F.col("frames") / F.coalesce("copies", F.lit(1))).cast("bigint"))
    per_issue = once.groupBy("method", "issue").agg(F.count(F.lit(1)).alias("texts"), F.sum("frames").alias("frames"), F.min("created").alias("first_seen"), F.max("created").alias("last_seen"))
    return per_issue.groupBy("method").agg(
        F.count(F.lit(1)).alias("issues"), F.sum("texts").alias("texts"), F.sum("frames").alias("frames"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
