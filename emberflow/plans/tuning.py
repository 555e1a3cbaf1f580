"""Tuning the detection rule by what the models said about its hits."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.jsontext import field, is_truthy, json_kind_of_text, with_exact_json
from emberflow.operators import readings as R
from emberflow.operators import scoring as S
from emberflow.operators.confirmation_model import learn_confirmation, probability, save_tree
from emberflow.operators.encode import rule_message
from emberflow.operators.fence import filter_computed
from emberflow.plans.detection import messages, rule_hits
from emberflow.plans.scoring import latest_calls
from emberflow.session import checkpoint_root
from emberflow.sources.tables import materialize, read_table

# Jobs of this module, each (spark, data_dir) -> DataFrame.
__all__ = ["rule_threshold_backtest", "learn_hit_confirmation", "model_disagreement_by_device", "recover_unanswered_hits"]

TEMPERATURE_LIMITS = (35.0, 40.0, 45.0, 50.0, 55.0, 60.0)
HUMIDITY_LIMITS = (40.0, 30.0, 20.0, 10.0)
SMOKE_LIMITS = (0.7, 0.75, 0.8, 0.85, 0.9, 0.95)
AGREEING_LEVELS = ("HIGH", "CRITICAL")


def flagged_records(spark: SparkSession, data_dir: str, rule: R.RiskRule, gate: R.AbnormalGate | None = None) -> DataFrame:
    """Distinct records that are a rule ``hit`` or, with a gate, ``abnormal``, with their measures and arrival."""
    parsed = R.with_parsed_message(messages(spark, data_dir, "broker_ts")).withColumn("error", R.detection_error())
    v = R.reading_values()
    rows = parsed.select(*R.MESSAGE_KEY, "broker_ts", *(v[c].alias(c) for c in ("device_id", *R.MEASURES)), "error")
    abnormal = F.lit(False) if gate is None else R.abnormal(F.col("temperature"), F.col("smoke"), gate)
    rows = rows.withColumns({"hit": R.fire_risk(*map(F.col, R.MEASURES), rule), "abnormal": abnormal})
    return R.distinct_messages(filter_computed(rows, F.col("error").isNull() & (F.col("hit") | F.col("abnormal"))).drop("error"))


def with_verdict(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Add what the confirmation model's latest call said: ``confirmed``, ``rejected`` or ``unjudged``.

    A reply confirms whatever its status, as in ``replay_confirmations``; only an answer of status 200 rejects.
    """
    last = latest_calls(calls, "fire_model").select(*R.MESSAGE_KEY, "status", "reply")
    joined = with_exact_json(records.join(last, R.MESSAGE_KEY, "left"), "reply", "reply_json")
    confirmed, rejected, _ = _reply_verdict()
    verdict = F.when(confirmed, "confirmed").when(rejected & (F.col("status") == 200), "rejected")
    return joined.withColumn("verdict", verdict.otherwise("unjudged")).select(*records.columns, "verdict")


def _reply_verdict() -> tuple[Column, Column, Column]:
    """Whether ``reply`` (parsed: ``reply_json``) confirms or rejects a hit, and the level of the alert."""
    confirmed, level = S.confirmed_level(F.col("reply"), F.col("reply_json"))
    flag = field(F.col("reply_json"), "confirmed_risk")
    is_object = json_kind_of_text(F.col("reply"), F.col("reply_json")) == "object"
    return confirmed, is_object & flag.isNotNull() & ~F.coalesce(is_truthy(flag), F.lit(False)), level


def rule_threshold_backtest(
    spark: SparkSession, data_dir: str, temperature_limits: tuple[float, ...] = TEMPERATURE_LIMITS,
    humidity_limits: tuple[float, ...] = HUMIDITY_LIMITS, smoke_limits: tuple[float, ...] = SMOKE_LIMITS,
) -> DataFrame:
    """Rule hits that stricter limits would leave, with the confirmed and rejected ones among them.

    Limits go from the loosest, those of the rule in force, to the strictest. Each hit is counted once, in the cell of the strictest limits that it
    passes for each measure; the combinations then add up the few cells. ``recall`` is against the confirmed hits of the rule in force.
    """
    limits = {"temperature": temperature_limits, "humidity": humidity_limits, "smoke": smoke_limits}
    hits = flagged_records(spark, data_dir, R.RiskRule(*(own[0] for own in limits.values())))
    judged = with_verdict(hits, read_table(spark, data_dir, "inference_calls"))

    def passed(measure: str) -> Column:
        test = R.below if measure == "humidity" else R.above
        return sum((test(F.col(measure), limit).cast("int") for limit in limits[measure]), F.lit(0))

    cells = judged.select("verdict", *(passed(m).alias(f"passed_{m}") for m in limits)).groupBy(
        *(f"passed_{m}" for m in limits)
    ).agg(F.count("*").alias("hits"), *(F.count_if(F.col("verdict") == v).alias(v) for v in ("confirmed", "rejected", "unjudged")))

    def combinations(rows: DataFrame) -> DataFrame:
        for measure, own in limits.items():
            rows = rows.withColumn(measure, F.explode(F.sequence(F.lit(0), F.lit(len(own) - 1))))
        return rows

    left = combinations(cells).filter(
        "(passed_temperature > temperature and passed_humidity > humidity) or passed_smoke > smoke"
    ).groupBy(*limits).agg(*(F.sum(c).alias(c) for c in ("hits", "confirmed", "rejected", "unjudged")))
    every = combinations(spark.range(1)).join(left, list(limits), "left").fillna(0)
    in_force = F.col("temperature") + F.col("humidity") + F.col("smoke") == 0
    base = materialize(every, "threshold-counts")
    confirmed = base.filter(in_force).select("confirmed").scalar()
    counts = [F.col(c) for c in ("hits", "confirmed", "rejected", "unjudged")]
    return base.select(
        *(F.element_at(F.array(*map(F.lit, own)), F.col(m) + 1).alias(f"{m}_limit") for m, own in limits.items()), *counts,
        F.try_divide(F.col("confirmed").cast("double"), F.col("confirmed") + F.col("rejected")).alias("precision"),
        F.try_divide(F.col("confirmed").cast("double"), confirmed).alias("recall"),
    )


def learn_hit_confirmation(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2024, 1, 24), model_path: str | None = None,
) -> DataFrame:
    """Chance of confirmation for the rule hits from ``until`` (UTC) on, learned from the earlier ones.

    Only hits with a verdict take part. The model is saved under ``model_path`` (by default in the checkpoint folder);
    ``LearnedScorer(load_tree(spark, model_path))`` then serves as scorer of ``confirm_fire_alerts``.
    """
    hits = flagged_records(spark, data_dir, R.RiskRule())
    judged = with_verdict(hits, read_table(spark, data_dir, "inference_calls")).filter("verdict <> 'unjudged'")
    judged = materialize(judged.withColumn("confirmed", F.col("verdict") == "confirmed"), "judged-hits")
    early = F.col("broker_ts") < F.lit(until.isoformat(" ")).cast("timestamp")
    tree = learn_confirmation(judged.filter(early))
    save_tree(spark, tree, model_path or f"{checkpoint_root(spark)}/confirmation-model-{uuid.uuid4().hex}")
    return judged.filter(~early).select(*R.MESSAGE_KEY, "confirmed", probability(tree).alias("probability"))


def model_disagreement_by_device(
    spark: SparkSession, data_dir: str, agreeing: tuple[str, ...] = AGREEING_LEVELS, gate: R.AbnormalGate = R.AbnormalGate(),
) -> DataFrame:
    """Per device and UTC day of arrival, the rule hits and abnormal readings that the models didn't agree with.

    Hits are confirmed or rejected by the confirmation model. An abnormal reading is rated by the detector's latest usable reply, and disagreed with
    if its level isn't an ``agreeing`` one. Missing and failed calls are no disagreement.
    """
    records = flagged_records(spark, data_dir, R.RiskRule(), gate)
    calls = read_table(spark, data_dir, "inference_calls")
    rated = latest_calls(calls, "fire_detector").select(*R.MESSAGE_KEY, F.when(F.col("status") == 200, F.col("reply")).alias("rating"))
    joined = with_exact_json(with_verdict(records, calls).join(rated, R.MESSAGE_KEY, "left"), "rating", "rating_json")
    outcome, level = S.reply_outcome(F.col("rating"), F.col("rating_json"))
    agrees = F.upper(F.regexp_replace(level, r"^\s+|\s+$", "")).isin(*agreeing)
    rows = joined.select(
        "device_id", F.to_date("broker_ts").alias("day"), "hit", "abnormal", "verdict",
        (F.col("abnormal") & (outcome == "model")).alias("rated"), F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )
    return rows.groupBy("device_id", "day").agg(
        F.count_if("hit").alias("hits"),
        F.count_if(F.col("hit") & (F.col("verdict") == "confirmed")).alias("hits_confirmed"),
        F.count_if(F.col("hit") & (F.col("verdict") == "rejected")).alias("hits_rejected"),
        F.count_if("abnormal").alias("abnormal"), F.count_if("rated").alias("abnormal_rated"),
        F.count_if(F.col("rated") & ~F.col("agrees")).alias("abnormal_disagreed"),
    )


def recover_unanswered_hits(spark: SparkSession, data_dir: str, scorer: S.Scorer, root: str | None = None) -> DataFrame:
    """Ask the confirmation model again about rule hits without a verdict, and raise the alerts that were lost.

    ``cause`` tells why there was none: ``never_called``, ``failed`` (the latest call) or ``no_verdict`` (in its reply). ``outcome`` is what the new reply says:
    ``confirmed`` (with the alert's ``level``), ``rejected`` or ``unanswered``. Under ``root`` (by default new in the checkpoint folder) the table ``verdicts`` keeps all
    answers, so that a later run asks only about hits still unanswered, and ``alerts`` takes the recovered alerts.
    """
    root = root or f"{checkpoint_root(spark)}/recovered-{uuid.uuid4().hex}"
    schema = "topic_partition int, msg_offset bigint, device_id string, cause string, outcome string, level string"
    for name in ("verdicts", "alerts"):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{root}/{name}")
    calls = read_table(spark, data_dir, "inference_calls")
    open_ = with_verdict(rule_hits(spark, data_dir), calls).filter("verdict = 'unjudged'")
    answered = spark.read.parquet(f"{root}/verdicts").filter("outcome <> 'unanswered'").select(*R.MESSAGE_KEY)
    last = latest_calls(calls, "fire_model").select(*R.MESSAGE_KEY, "call_id", "status")
    asked = open_.join(answered, R.MESSAGE_KEY, "left_anti").join(last, R.MESSAGE_KEY, "left")
    cause = F.when(F.col("call_id").isNull(), "never_called").when(F.col("status") == 200, "no_verdict").otherwise("failed")
    # Written before it is used, so that no hit is asked about twice.
    replies = materialize(asked.select(*R.MESSAGE_KEY, "device_id", cause.alias("cause"), S.score(rule_message(), scorer).alias("reply")), "recovery-replies")
    confirmed, rejected, level = _reply_verdict()
    outcome = F.when(confirmed, "confirmed").when(rejected, "rejected").otherwise("unanswered")
    verdicts = with_exact_json(replies, "reply", "reply_json").select(
        *R.MESSAGE_KEY, "device_id", "cause", outcome.alias("outcome"), F.when(confirmed, level).alias("level")
    )
    # Alerts go first, so that none is lost if the run stops in between.
    verdicts.filter("outcome = 'confirmed'").join(
        spark.read.parquet(f"{root}/alerts"), R.MESSAGE_KEY, "left_anti"
    ).write.mode("append").parquet(f"{root}/alerts")
    verdicts.write.mode("append").parquet(f"{root}/verdicts")
    return verdicts
