"""Win models fitted with Spark MLlib on feature tables built from the stored seats and drafts.

Feature tables are plain DataFrames (checked like any other query); the
models are trained distributed by MLlib and applied with ``transform``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.session import written

SHARE_FEATURES = ["gpm", "xpm", "hero_damage", "tower_damage"]


def impact_features(match_players: DataFrame, game_matches: DataFrame) -> DataFrame:
    """Training seats with each statistic as the seat's share of its side's total (0 when the total is 0).

    Training seats belong to matches with ten stored seats, have a known
    result and all four statistics.
    """
    seats = match_players.join(game_matches.select("match_id", "radiant_win"), "match_id", "inner")
    full = seats.groupBy("match_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 10)
    seats = seats.join(full.select("match_id"), "match_id", "left_semi")
    side = Window.partitionBy("match_id", "is_radiant")
    for c in SHARE_FEATURES:
        total = F.sum(c).over(side)
        seats = seats.withColumn(f"x_{c}", F.when(total == 0, F.lit(0.0)).otherwise(F.col(c) / total))
    won = F.col("is_radiant") == F.col("radiant_win")
    ok = won.isNotNull()
    for c in SHARE_FEATURES:
        ok = ok & F.col(c).isNotNull()
    return seats.where(ok).select("match_id", "player_slot", won.cast("double").alias("label"),
                                  *[F.col(f"x_{c}").cast("double").alias(f"x_{c}") for c in SHARE_FEATURES])


def impact_scores(features: DataFrame, l2: float = 0.0005) -> DataFrame:
    """Fit the logistic win model and score each training seat's contribution.

    The objective is the mean log-loss plus ``l2`` times the squared norm of
    the weights (intercept not penalised); MLlib's ``regParam`` penalises
    half the squared norm, hence ``regParam = 2 * l2``, without
    standardisation so the penalty applies to the raw weights.
    """
    cols = [f"x_{c}" for c in SHARE_FEATURES]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(features)
    lr = LogisticRegression(regParam=2 * l2, elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=500, tol=1e-12)
    model = _converged(lr.fit(data))
    w = [float(x) for x in model.coefficients.toArray()]
    # Four feature means: a one-row aggregate, used like the fitted weights as constants.
    mean_row = features.agg(*[F.avg(c).alias(c) for c in cols]).first()
    impact = sum(F.lit(wi) * (F.col(c) - F.lit(float(mean_row[c] or 0.0))) for wi, c in zip(w, cols))
    return features.select(
        "match_id", "player_slot",
        *[F.lit(wi).alias(f"w_{c}") for wi, c in zip(w, SHARE_FEATURES)],
        impact.alias("impact"))


def draft_prefixes(draft_rows: DataFrame, game_matches: DataFrame) -> DataFrame:
    """Every prefix of each match's pick order as side-tagged hero tokens, with the match result.

    ``step`` 0 is the empty draft; step ``k`` holds the first ``k`` picks.  A
    match has at most ten picks, so the prefixes grow linearly with matches.
    """
    picks = draft_rows.where(F.col("is_pick") & F.col("hero_id").isNotNull() & F.col("is_radiant").isNotNull())
    per_match = picks.groupBy("match_id").agg(F.sort_array(F.collect_list(
        F.struct("order_idx", "is_radiant", "hero_id"))).alias("_p"))
    tokens = F.transform("_p", lambda x: F.concat(F.when(x["is_radiant"], F.lit("r")).otherwise(F.lit("d")),
                                                  F.lit("_"), x["hero_id"].cast("string")))
    m = per_match.join(game_matches.select("match_id", "radiant_win"), "match_id", "inner")
    steps = m.select("match_id", "radiant_win", "_p", tokens.alias("_tokens"),
                     F.explode(F.sequence(F.lit(0), F.size("_p"))).alias("step"))
    return steps.select(
        "match_id", "radiant_win", "step", F.slice("_tokens", 1, F.greatest(F.col("step"), F.lit(0))).alias("tokens"),
        F.when(F.col("step") > 0, F.element_at("_p", F.greatest(F.col("step"), F.lit(1)))).alias("pick"))


def _converged(model):
    """The fitted model, or an error if the optimiser stopped at its limit of steps."""
    if model.summary.totalIterations >= model.getMaxIter():
        raise RuntimeError(f"the win model did not converge in {model.getMaxIter()} steps")
    return model


def draft_regret(prefixes: DataFrame, selection: DataFrame) -> DataFrame:
    """For each lost match of a player: the pick of the player's side that lowered their win chance most.

    A logistic model of the Radiant win on side-tagged hero tokens is fitted
    on every prefix of the drafts with a known winner, each match weighing the
    same, and applied to every prefix; the change a pick makes is the model's
    win probability for the picking side after the pick minus before it.
    """
    prefixes = written(prefixes, "draft_prefixes")
    train = prefixes.where(F.col("radiant_win").isNotNull()).withColumn(
        "weight", 1 / F.count(F.lit(1)).over(Window.partitionBy("match_id")))
    heroes = train.select(F.explode("tokens")).distinct().count()
    cv = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=max(heroes, 1), minDF=1.0).fit(train)
    data = cv.transform(train).withColumn("label", F.col("radiant_win").cast("double"))
    model = _converged(LogisticRegression(regParam=0.01, elasticNetParam=0.0, maxIter=1000, weightCol="weight").fit(data))
    scored = model.transform(cv.transform(prefixes)).select(
        "match_id", "step", "pick", vector_to_array("probability")[1].alias("p_radiant"))
    w = Window.partitionBy("match_id").orderBy("step")
    deltas = scored.withColumn("_before", F.lag("p_radiant").over(w)).where(F.col("step") > 0)
    deltas = deltas.select(
        "match_id", F.col("pick.is_radiant").alias("is_radiant"), F.col("pick.hero_id").alias("hero_id"),
        F.col("pick.order_idx").alias("order_idx"),
        F.when(F.col("pick.is_radiant"), F.col("p_radiant") - F.col("_before"))
        .otherwise(F.col("_before") - F.col("p_radiant")).alias("delta"))
    losses = selection.where(F.col("won") == F.lit(False)).select("me_account_id", "match_id", "is_radiant")
    j = losses.join(deltas, ["match_id", "is_radiant"], "inner")
    return j.groupBy("me_account_id", "match_id").agg(
        F.min_by(F.struct("hero_id", "order_idx", "delta"), F.struct("delta", "order_idx")).alias("_w")
    ).select("me_account_id", "match_id", F.col("_w.hero_id").alias("regret_hero_id"),
             F.col("_w.order_idx").alias("order_idx"), F.col("_w.delta").alias("win_prob_change"))


_FOLDS = 4


def win_probability_curves(series: DataFrame, results: DataFrame) -> DataFrame:
    """Radiant's win chance for every match and minute, from the minute and the leads at it.

    ``series`` has ``match_id, minute, gold_lead, xp_lead``; ``results`` the
    known ``radiant_win`` per match.  Matches are dealt into folds, and each
    fold is judged by a logistic model trained on the others.  Where those hold
    no match won or none lost, the share of all minutes Radiant won, kept off 0
    and 1, stands for every minute.
    """
    share = lambda c: F.col(c) / (500.0 * (F.col("minute") + 5))
    data = series.select("match_id", "minute", (F.col("gold_lead") / 5000.0).alias("gold"), share("gold_lead").alias("gold_pace"),
                         (F.col("xp_lead") / 5000.0).alias("xp"), share("xp_lead").alias("xp_pace"))
    data = VectorAssembler(inputCols=["gold", "gold_pace", "xp", "xp_pace"], outputCol="features").transform(data)
    data = written(data.join(results.select("match_id", F.col("radiant_win").cast("double").alias("label")), "match_id", "left")
                   .select("match_id", "minute", "label", "features", F.pmod(F.xxhash64("match_id"), F.lit(_FOLDS)).alias("fold")),
                   "win_curves")
    judged = []
    for fold in range(_FOLDS):
        train = data.where((F.col("fold") != fold) & F.col("label").isNotNull())
        own = data.where(F.col("fold") == fold)
        n, won = train.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if 0 < won < n:
            model = _converged(LogisticRegression(regParam=0.001, maxIter=500).fit(train))
            own = model.transform(own).withColumn("chance", vector_to_array("probability")[1])
        else:
            own = own.withColumn("chance", F.lit((won + 1) / (n + 2)))
        judged.append(own.select("match_id", "minute", F.round(F.least(F.greatest("chance", F.lit(1e-6)), F.lit(1 - 1e-6)), 6)
                                 .alias("radiant_win_prob")))
    return reduce(DataFrame.unionByName, judged)
