"""Learn from their words which system wrote sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions import text as X
from runaudit.operators import line_features as LF
from runaudit.plans.store import materialize

#: Words are hashed to this many numbers, so the learned table stays small whatever the logs hold.
WORDS = 4096
#: How many sessions' worth of the word's overall frequency each type's own frequency is mixed with.
WEIGHT = 2


def session_words(scan_results: DataFrame) -> DataFrame:
    """(logscan_id, word): the distinct words of each session, as numbers. Case doesn't matter."""
    folded = F.lower(F.upper(F.lower("matching_line")))
    words = F.array_distinct(F.regexp_extract_all(folded, F.lit("[a-z]{2,}"), F.lit(0)))
    lines = scan_results.select("logscan_id", F.explode(words).alias("word"))
    return lines.select("logscan_id", F.pmod(F.xxhash64("word"), F.lit(WORDS)).alias("word")).distinct()


def detect_system_type(scan_results: DataFrame) -> DataFrame:
    """Each session with content: its system type and the one that its words suggest.

    The files are split in two halves. How often each type's sessions use a word
    is learned in one half and judges the sessions of the other (naive Bayes), so
    no session is judged by what was learned from it or from another scan of its
    file. Without any typed session there is no prediction.
    """
    sessions = scan_results.groupBy("logscan_id").agg(
        F.min_by(F.struct("file_name", "system_type"), LF.line_order()).alias("head"),
        F.bool_or(X.audit_text(F.col("matching_line")) != "").alias("has_content"),
    ).where("has_content")
    half = F.pmod(F.xxhash64("head.file_name"), F.lit(2)).alias("half")
    sessions = materialize(sessions.select("logscan_id", F.upper("head.system_type").alias("system_type"), half))
    words = materialize(session_words(scan_results).join(sessions, "logscan_id"))
    # the system types of the scan rules: a handful
    types = sorted(r[0] for r in sessions.where("system_type is not null").select("system_type").distinct().collect())
    if not types:
        return sessions.select("logscan_id", "system_type", F.lit(None).cast("string").alias("predicted_type"))

    per_type = F.array(*[F.count_if(F.col("system_type") == t) for t in types])
    judged = (1 - F.col("half")).alias("half")
    sizes = sessions.groupBy(judged).agg(per_type.alias("sessions"), F.count("system_type").alias("all_sessions"))
    uses = words.groupBy(judged, "word").agg(per_type.alias("uses"), F.count("system_type").alias("all_uses"))
    usual = WEIGHT * (F.col("all_uses") + 0.5) / (F.col("all_sessions") + 1)
    gains = F.zip_with("uses", "sessions", lambda n, of: F.ln((n + usual) / (of + WEIGHT)))
    model = uses.join(F.broadcast(sizes), "half").select("half", "word", gains.alias("gains"))

    sums = F.array(*[F.sum(F.col("gains")[k]) for k in range(len(types))])
    scores = words.join(F.broadcast(model), ["half", "word"]).groupBy("logscan_id").agg(sums.alias("scores"))
    scored = sessions.join(F.broadcast(sizes), "half", "left").join(scores, "logscan_id", "left")

    def candidate(k: int):
        n = F.col("sessions")[k]
        # rounded, as the order of adding up must not decide
        score = F.round(F.ln(n) + F.coalesce(F.col("scores")[k], F.lit(0.0)), 6)
        return F.struct(F.coalesce(F.when(n > 0, score), F.lit(float("-inf"))).alias("score"), F.lit(types[k]).alias("type"))

    best = F.array_max(F.array(*map(candidate, range(len(types)))))
    return scored.select("logscan_id", "system_type", best["type"].alias("predicted_type"))
