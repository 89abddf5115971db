"""Scoring of recorded assistant responses against evaluation test cases.

A test case lists phrases (success criteria) a good answer should contain.  A
criterion is met when its lower-cased text occurs in the lower-cased
response; an empty criterion is met by any non-NULL response and a NULL
response meets nothing.  A case's success rate is the share of its criteria
met -- repeats counted each time -- and NULL for an empty or NULL list, so
run summaries take the mean of per-case rates rather than a pooled ratio.

Spark broadcasts the test cases to the responses as long as they are below its
size threshold, and joins by shuffle beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from boxscore.functions.text import contains_ignore_case

TIMEOUT_SECONDS = 300.0  # request limit of the serving endpoint


def unique_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; re-logged copies are identical."""
    return responses.dropDuplicates(["response_id"])


def scored_pairs(test_cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Every (response, distinct test case row with its case_name) pair with its score.

    Adds query, success_criteria, n_criteria, n_met and success_rate to the
    response columns.  Responses whose case_name has no test case are left out.
    """
    cases = test_cases.select(F.col("case_name").alias("_case"), "query", "success_criteria").distinct()
    r = unique_responses(responses)
    pairs = r.join(cases, r["case_name"] == cases["_case"]).drop("_case")
    n_met = F.size(
        F.filter("success_criteria", lambda c: contains_ignore_case(F.col("response"), c))
    )
    n = F.size("success_criteria")
    return pairs.withColumns(
        {
            "n_criteria": F.when(F.col("success_criteria").isNotNull(), n).cast("int"),
            "n_met": F.when(F.col("success_criteria").isNotNull(), n_met).cast("int"),
        }
    ).withColumn(
        "success_rate",
        F.when(F.col("n_criteria") > 0, F.col("n_met") / F.col("n_criteria")),
    )


def eval_criteria(test_cases: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per criterion of every scored pair.

    Columns: response_id, case_name, query, idx, criterion, met.  ``idx`` is
    the criterion's 0-based position; empty and NULL lists give no rows.
    """
    pairs = scored_pairs(test_cases, responses)
    exploded = pairs.select(
        "response_id", "case_name", "query", "response",
        F.posexplode("success_criteria").alias("idx", "criterion"),
    )
    return exploded.select(
        "response_id",
        "case_name",
        "query",
        F.col("idx").cast("int").alias("idx"),
        "criterion",
        contains_ignore_case(F.col("response"), F.col("criterion")).alias("met"),
    )


def eval_case_scores(test_cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Share of criteria met by each recorded response, with its latency.

    Columns: response_id, run_id, case_name, query, response, n_criteria,
    n_met, success_rate, response_time.
    """
    return scored_pairs(test_cases, responses).select(
        "response_id", "run_id", "case_name", "query", "response",
        "n_criteria", "n_met", "success_rate", "response_time",
    )


def eval_summary(scores: DataFrame) -> DataFrame:
    """Mean success rate and mean response time over all scored pairs.

    Columns: results, overall_success_rate, average_response_time.
    """
    return scores.agg(
        F.count("*").alias("results"),
        F.avg("success_rate").alias("overall_success_rate"),
        F.avg("response_time").alias("average_response_time"),
    )


def run_summaries(test_cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Per evaluation run: version, scored pairs, unmatched responses and means.

    Columns: run_id, agent_version, results, unmatched, overall_success_rate,
    average_response_time.  ``unmatched`` counts responses whose case_name
    has no test case.
    """
    scores = scored_pairs(test_cases, responses)
    per_run = scores.groupBy("run_id").agg(
        F.count("*").alias("results"),
        F.avg("success_rate").alias("overall_success_rate"),
        F.avg("response_time").alias("average_response_time"),
    )
    names = test_cases.select(F.col("case_name").alias("_case")).distinct()
    r = unique_responses(responses)
    flagged = r.join(names, r["case_name"] == names["_case"], "left").withColumn(
        "_unmatched", F.col("_case").isNull().cast("int")
    )
    runs = flagged.groupBy("run_id").agg(
        F.min("agent_version").alias("agent_version"),
        F.sum("_unmatched").cast("bigint").alias("unmatched"),
    )
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        "agent_version",
        F.coalesce(F.col("results"), F.lit(0)).cast("bigint").alias("results"),
        "unmatched",
        "overall_success_rate",
        "average_response_time",
    )


def eval_version_summary(test_cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Mean success rate and latency per assistant version across its runs.

    Columns: agent_version, runs, results, overall_success_rate,
    average_response_time.
    """
    scores = scored_pairs(test_cases, responses)
    return scores.groupBy("agent_version").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count("*").alias("results"),
        F.avg("success_rate").alias("overall_success_rate"),
        F.avg("response_time").alias("average_response_time"),
    )


def eval_run_comparison(test_cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Change in each case's success rate from the preceding run.

    Columns: run_id, prev_run_id, case_name, prev_rate, rate, change.  Runs
    are ordered by their earliest ``started_at``, then run_id; a run's rate
    for a case is the mean of its non-NULL rates.  The run order is computed
    on the small table of runs; the per-case rates join on (previous run,
    case_name), so no window spans a whole run.
    """
    scores = scored_pairs(test_cases, responses)
    rates = (
        scores.groupBy("run_id", "case_name")
        .agg(F.avg("success_rate").alias("rate"))
        .filter(F.col("rate").isNotNull())
    )
    runs = unique_responses(responses).groupBy("run_id").agg(F.min("started_at").alias("_start"))
    runs = runs.withColumn("prev_run_id", F.lag("run_id").over(W.orderBy("_start", "run_id")))
    prev = rates.select(
        F.col("run_id").alias("prev_run_id"), "case_name", F.col("rate").alias("prev_rate")
    )
    cur = rates.join(runs.select("run_id", "prev_run_id"), "run_id").filter(F.col("prev_run_id").isNotNull())
    both = cur.join(prev, ["prev_run_id", "case_name"])
    return both.select(
        "run_id", "prev_run_id", "case_name", "prev_rate", "rate",
        (F.col("rate") - F.col("prev_rate")).alias("change"),
    )


def criterion_hit_rates(test_cases: DataFrame, responses: DataFrame) -> DataFrame:
    """How often each exact criterion text is met across all scored pairs.

    Columns: criterion, uses, met, hit_rate.
    """
    crit = eval_criteria(test_cases, responses)
    agg = crit.groupBy("criterion").agg(
        F.count("*").alias("uses"),
        F.sum(F.col("met").cast("int")).cast("bigint").alias("met"),
    )
    return agg.withColumn("hit_rate", F.col("met") / F.col("uses"))


def response_timeouts(responses: DataFrame, limit_seconds: float = TIMEOUT_SECONDS) -> DataFrame:
    """Responses over the request limit, or with no response or time.

    Columns: response_id, run_id, case_name, response_time, reason
    (``timeout`` or ``no_response``).
    """
    r = unique_responses(responses)
    reason = F.when(F.col("response_time") > F.lit(limit_seconds), F.lit("timeout")).when(
        F.col("response").isNull() | F.col("response_time").isNull(), F.lit("no_response")
    )
    return (
        r.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("response_id", "run_id", "case_name", "response_time", "reason")
    )
