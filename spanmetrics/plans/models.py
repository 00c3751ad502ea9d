"""Models on the feature panel: GMV forecast, churn classifier, ranking metrics, segments.

The churn classifiers are trained by Spark ML, all other fits from sums over the rows
(``fits`` and ``segments``). Category levels, months and cluster counts are small, bounded
sets; the driver only handles those, never data rows.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.functions.dates import date_lit
from spanmetrics.operators.ranking import global_positions
from spanmetrics.plans import fits, segments
from spanmetrics.plans.orders import MONEY, ratio
from spanmetrics.plans.recurring import one_row
from spanmetrics.session import materialise
from spanmetrics.sources.sinks import store_table
from spanmetrics.sources.versions import new_folder, publish_next

SPLIT_MONTH = date(2026, 5, 1)
FILLED_RATIOS = ("activity_ratio", "orders_vs_peak", "trend_3m")
NUMERIC_FEATURES = (
    "orders", "gmv_eur", "aov", "tickets", "cumulative_tickets", "tenure_months", "rolling_3m_orders",
    "activity_ratio", "cancellation_rate", "mrr_eur", "orders_vs_peak", "trend_3m", "months_below",
)
CATEGORICAL_FEATURES = ("market", "city_size", "cuisine_type", "acquisition_channel", "plan_id")


# ------------------------------------------------------------------ model rows


def _model_rows(features: DataFrame, accounts: DataFrame, split: date, drop_missing_rolling: bool = True) -> DataFrame:
    filled = features.select(
        "*",
        *[F.coalesce(F.col(c), F.lit(1.0)).alias(f"_{c}") for c in FILLED_RATIOS],
    )
    for c in FILLED_RATIOS:
        filled = filled.drop(c).withColumnRenamed(f"_{c}", c)
    if drop_missing_rolling:
        filled = filled.where(F.col("rolling_3m_orders").isNotNull())
    return (
        filled.join(accounts.select("restaurant_id", "acquisition_channel"), "restaurant_id", "left")
        .withColumn("calendar_month", F.month("month"))
        .withColumn("is_train", F.col("month") < date_lit(split))
    )


def regression_rows(features: DataFrame, accounts: DataFrame, split: date = SPLIT_MONTH) -> DataFrame:
    """Active account-months that stay active next month, with the next month's GMV as label."""
    kept = features.where(
        (F.col("is_active") == 1) & (F.col("next_month_active") == 1) & F.col("next_month_gmv").isNotNull()
    )
    return materialise(_model_rows(kept, accounts, split).withColumn("label", F.col("next_month_gmv")))


def regression_dataset(rows: DataFrame) -> DataFrame:
    return rows.select(
        "restaurant_id", "month", "calendar_month", "activity_ratio", "orders_vs_peak", "trend_3m",
        "rolling_3m_orders", "gmv_eur", "label", "is_train",
    )


def churn_rows(features: DataFrame, accounts: DataFrame, split: date = SPLIT_MONTH) -> DataFrame:
    kept = features.where((F.col("is_active") == 1) & F.col("next_month_churn").isNotNull())
    return materialise(_model_rows(kept, accounts, split).withColumn("label", F.col("next_month_churn").cast("int")))


def naive_baseline(rows: DataFrame) -> DataFrame:
    """Score 'next month equals this month' on the test rows."""
    return _regression_scores(rows.where(~F.col("is_train")), F.col("gmv_eur").cast("double"))


def _regression_scores(test: DataFrame, prediction) -> DataFrame:
    actual = F.col("label").cast("double")
    scored = test.select(actual.alias("actual"), prediction.alias("prediction"))
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"),
        F.avg((F.col("actual") - F.col("prediction")) ** 2).alias("mse"),
        F.sum((F.col("actual") - F.col("prediction")) ** 2).alias("sse"),
        F.var_pop("actual").alias("var_actual"),
    )
    return stats.select(
        "rows",
        (1 - F.try_divide(F.col("sse"), F.col("var_actual") * F.col("rows"))).alias("r2"),
        "mae",
        F.sqrt("mse").alias("rmse"),
    )


# ------------------------------------------------------------------ design matrix


def _levels(train: DataFrame, columns) -> dict[str, list[str]]:
    """Training levels per categorical column (a bounded set, collected once)."""
    stacked = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.coalesce(F.col(c).cast("string"), F.lit("null")).alias("level")) for c in columns])).alias("v")
    ).select("v.*").distinct()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for row in stacked.collect():
        levels[row["variable"]].append(row["level"])
    return {c: sorted(v) for c, v in levels.items()}


def _design(df: DataFrame, numeric, levels: dict[str, list[str]]) -> tuple[DataFrame, list[str], list[str]]:
    """Numeric columns plus one 0/1 column per level except the first; unseen levels are all zero."""
    num_names = [f"n_{c}" for c in numeric]
    dummy_names, dummy_cols = [], []
    for c, values in levels.items():
        key = F.coalesce(F.col(c).cast("string"), F.lit("null"))
        for i, level in enumerate(values[1:], start=1):
            name = f"d_{c}_{i}"
            dummy_names.append(name)
            dummy_cols.append((key == level).cast("double").alias(name))
    out = df.select(
        "*",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"n_{c}") for c in numeric],
        *dummy_cols,
    )
    return out, num_names, dummy_names


def _feature_pipeline(num_names, dummy_names, estimator) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=num_names, outputCol="numeric_raw"),
            StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=["numeric_scaled", *dummy_names], outputCol="features"),
            estimator,
        ]
    )


# ------------------------------------------------------------------ GMV forecast


LINEAR_NUMBERS, LINEAR_CATEGORIES = (*NUMERIC_FEATURES, "is_chain"), (*CATEGORICAL_FEATURES, "calendar_month")


def gmv_forecast(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Test-row predictions of a least-squares GMV model trained before the split month."""
    model = fits.fit_linear(rows.where("is_train"), LINEAR_NUMBERS, LINEAR_CATEGORIES)
    if output_dir:
        model.save(rows.sparkSession, f"{output_dir}/gmv_forecast_model")
    return rows.where("not is_train").select("restaurant_id", "month", F.col("label").cast(MONEY).alias("actual"), model.prediction.alias("prediction"))


def gmv_outlook(model: fits.LinearModel, features: DataFrame, accounts: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """GMV that ``model`` expects next month from every account active in the last month.

    Accounts too young for a three-month mean of orders are listed without a forecast.
    """
    current = features.where((F.col("month") == date_lit(period.last_month)) & (F.col("is_active") == 1))
    rows = _model_rows(current, accounts, SPLIT_MONTH, drop_missing_rolling=False)
    return rows.select(
        "restaurant_id", "market", "gmv_eur", F.when(F.col("rolling_3m_orders").isNotNull(), model.prediction).alias("forecast_gmv_eur")
    )


def forecast_report(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Test R squared, MAE and RMSE of the model beside the naive baseline."""
    model_scores = _regression_scores(predictions.withColumn("label", F.col("actual")), F.col("prediction"))
    naive = naive_baseline(rows)
    m = model_scores.select(*[F.col(c).alias(f"model_{c}") for c in model_scores.columns])
    n = naive.select(*[F.col(c).alias(f"naive_{c}") for c in naive.columns])
    row = one_row(m, n)
    return row.withColumn(
        "mae_improvement_pct", F.lit(100.0) * ratio(F.col("naive_mae") - F.col("model_mae"), F.col("naive_mae"))
    )


def time_cv(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Expanding-window validation: each of the last ``folds`` training months, fitted on all earlier ones."""
    results = fits.expanding_r_squared(rows.where("is_train"), LINEAR_NUMBERS, LINEAR_CATEGORIES, folds)
    frame = rows.sparkSession.createDataFrame(results, "fold int, test_month date, test_rows bigint, r2 double")
    # Bounded by the number of folds.
    everything = Window.partitionBy()
    return frame.select("*", F.avg("r2").over(everything).alias("r2_mean"), F.stddev_samp("r2").over(everything).alias("r2_sd"))


# ------------------------------------------------------------------ churn model


def fit_churn_model(rows: DataFrame, c: float = 0.5, estimator=None):
    """Balanced logistic regression with an L2 penalty of strength 1 / C.

    Class weights are n / (2 n_class), so they sum to n; the penalty on the
    mean weighted loss is then 1 / (C n), applied to standardised features.
    """
    train = rows.where(F.col("is_train"))
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weights = {k: n / (2.0 * v) for k, v in counts.items()} if len(counts) == 2 else {k: 1.0 for k in counts}
    weight = F.lit(1.0)
    for k, w in weights.items():
        weight = F.when(F.col("label") == k, F.lit(w)).otherwise(weight)
    levels = _levels(train, CATEGORICAL_FEATURES)
    numeric = (*NUMERIC_FEATURES, "is_chain")
    designed, num_names, dummy_names = _design(rows, numeric, levels)
    designed = designed.withColumn("weight", weight).withColumn("label_d", F.col("label").cast("double"))
    if estimator is None:
        estimator = LogisticRegression(
            featuresCol="features", labelCol="label_d", weightCol="weight",
            regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-8,
        )
    model = _feature_pipeline(num_names, dummy_names, estimator).fit(designed.where(F.col("is_train")))
    names = num_names + dummy_names
    return model, designed, names, levels


def _scores(model: PipelineModel, designed: DataFrame) -> DataFrame:
    scored = model.transform(designed)
    return scored.withColumn("score", vector_to_array("probability")[1])


def churn_model(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    model, designed, _, _ = fit_churn_model(rows)
    if output_dir:
        root = f"{output_dir}/churn_model"
        path = f"{root}/{new_folder()}"
        model.save(path)
        publish_next(rows.sparkSession, root, {"model": path})
    return _scores(model, designed.where(~F.col("is_train"))).select("restaurant_id", "month", "label", "score")


def churn_coefficients(rows: DataFrame) -> DataFrame:
    """Coefficient and odds ratio per feature of the fitted churn model (standardised numeric scale)."""
    model, _, names, levels = fit_churn_model(rows)
    lr = model.stages[-1]
    readable = []
    for name in names:
        if name.startswith("n_"):
            readable.append(name[2:])
        else:
            _, rest = name.split("_", 1)
            column, idx = rest.rsplit("_", 1)
            readable.append(f"{column}={levels[column][int(idx)]}")
    coefs = [float(v) for v in lr.coefficients.toArray()]
    data = [(f, c, math.exp(c)) for f, c in zip(readable, coefs)] + [("intercept", float(lr.intercept), math.exp(lr.intercept))]
    return rows.sparkSession.createDataFrame(data, "feature string, coef double, odds_ratio double")


def churn_cv_auc(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Stratified k-fold AUC on the training rows.

    The rows of each class are numbered in hash order and dealt to the folds in turn, so
    every fold holds the same share of either class, give or take one row.
    """
    key = F.xxhash64("restaurant_id", "month")
    placed = global_positions(
        rows.where(F.col("is_train")).withColumn("fold_key", key),
        [F.col("fold_key").asc(), F.col("restaurant_id").asc(), F.col("month").asc()],
        group_cols=["label"],
        position_col="place",
    )
    train = materialise(placed.withColumn("fold", F.pmod("place", F.lit(folds))))  # every fit reads it several times
    results = []
    for k in range(folds):
        sub = train.withColumn("is_train", F.col("fold") != k)
        model, designed, _, _ = fit_churn_model(sub)
        scored = _scores(model, designed.where(~F.col("is_train")))
        auc = ranking_metrics(materialise(scored.select("restaurant_id", "month", "label", "score"))).collect()[0]["auc"]
        results.append((k, auc))
    frame = rows.sparkSession.createDataFrame(results, "fold int, auc double")
    everything = Window.partitionBy()
    return frame.select("*", F.avg("auc").over(everything).alias("auc_mean"), F.stddev_samp("auc").over(everything).alias("auc_sd"))


def churn_backtest(rows: DataFrame, c: float = 0.5) -> DataFrame:
    """How well the churn model, fitted on all earlier months, would have ranked the accounts of each month.

    ``captured`` are the churns among the tenth of the month's accounts with the highest scores.
    """
    months, scored = fits.backtest_scores(rows, (*NUMERIC_FEATURES, "is_chain"), CATEGORICAL_FEATURES, penalty=1 / c)
    counts = rows.sparkSession.createDataFrame(months, "month date, train_rows long, train_churns long, accounts long, churns long")
    scored = materialise(scored)
    label = F.col("label")
    values = scored.groupBy("month", "score").agg(F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg"))
    ranked = global_positions(values, [F.col("score").desc()], group_cols=["month"], sum_cols=["pos", "neg"])
    won = F.col("pos") * (F.col("total_neg") - F.col("before_neg") - F.col("neg") / 2)
    auc = ranked.groupBy("month").agg(F.try_divide(F.sum(won), F.max(F.col("total_pos") * F.col("total_neg"))).alias("auc"))
    placed = global_positions(scored, [F.col("score").desc(), F.col("restaurant_id").asc()], group_cols=["month"], size_col="rows")
    top = placed.groupBy("month").agg(F.count_if((F.col("position") * 10 < F.col("rows")) & (label == 1)).alias("captured"))
    return counts.join(auc, "month", "left").join(top, "month", "left").select(
        *counts.columns, "auc", "captured", (100 * ratio("captured", "churns")).alias("capture_pct")
    )


def tree_churn(rows: DataFrame) -> DataFrame:
    """Gradient-boosted trees on the churn rows, compared with the logistic model by test AUC."""
    gbt = GBTClassifier(featuresCol="features", labelCol="label_d", weightCol="weight", maxIter=50, maxDepth=4, seed=7)
    tree_model, designed, _, _ = fit_churn_model(rows, estimator=gbt)
    log_model, log_designed, _, _ = fit_churn_model(rows)
    tree = ranking_metrics(_scores(tree_model, designed.where(~F.col("is_train"))).select("restaurant_id", "month", "label", "score"))
    logit = ranking_metrics(_scores(log_model, log_designed.where(~F.col("is_train"))).select("restaurant_id", "month", "label", "score"))
    return tree.select(F.lit("gradient_boosted_trees").alias("model"), "auc", "average_precision").unionByName(
        logit.select(F.lit("logistic_regression").alias("model"), "auc", "average_precision")
    )


# ------------------------------------------------------------------ ranking metrics


def ranking_metrics(scores: DataFrame, threshold: float = 0.5, top_share: float = 0.10,
                    key=("restaurant_id", "month")) -> DataFrame:
    """Exact AUC (ties count half), average precision, confusion counts, capture and lift.

    AUC and AP come from a table of distinct scores with their positive and
    negative counts and exact prefix sums over it; the top group comes from
    exact row positions. Both use the distributed positions operator.
    """
    label = F.col("label")
    values = scores.groupBy("score").agg(
        F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg")
    )
    ranked = global_positions(values, [F.col("score").desc()], sum_cols=["pos", "neg"], position_col="value_position")
    p, n = F.col("total_pos"), F.col("total_neg")
    auc_part = F.col("pos") * (n - F.col("before_neg") - F.col("neg") + 0.5 * F.col("neg"))
    # A sample without positives has no average precision: NULL, not an error.
    ap_part = F.try_divide(F.col("pos"), p) * (F.col("before_pos") + F.col("pos")) / (
        F.col("before_pos") + F.col("before_neg") + F.col("pos") + F.col("neg")
    )
    curve = ranked.agg(
        F.max(p).alias("positives"), F.max(n).alias("negatives"),
        F.sum(auc_part).alias("auc_sum"), F.sum(ap_part).alias("ap_sum"),
    )
    predicted = F.col("score") >= threshold
    confusion = scores.agg(
        F.count_if(predicted & (label == 1)).alias("tp"),
        F.count_if(predicted & (label == 0)).alias("fp"),
        F.count_if(~predicted & (label == 0)).alias("tn"),
        F.count_if(~predicted & (label == 1)).alias("fn"),
    )
    rows = global_positions(
        scores.select(*key, "score", "label"),
        [F.col("score").desc(), *[F.col(k).asc() for k in key]],
        position_col="row_position", size_col="rows",
    )
    in_top = F.col("row_position") < F.ceil(F.lit(top_share) * F.col("rows"))
    top = rows.agg(F.count_if(in_top & (label == 1)).alias("top_pos"))
    row = one_row(curve, confusion, top)
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    capture = F.try_divide(F.col("top_pos").cast("double"), F.col("positives"))
    return row.select(
        F.when(both, F.col("auc_sum") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        F.when(both, F.col("ap_sum")).alias("average_precision"),
        F.when(both, ratio("tp", F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(both, ratio("tp", F.col("tp") + F.col("fn"))).alias("recall"),
        F.when(both, ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))).alias("accuracy"),
        "tp", "fp", "tn", "fn",
        F.when(both, capture).alias("capture"),
        F.when(both, capture / top_share).alias("lift"),
    )


# ------------------------------------------------------------------ segments


SEGMENT_FEATURES = ("monthly_orders", "average_order_value", "monthly_tickets", "volatility", "pct_app", "pct_delivery")


def _attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row: broadcast equi-join on a constant key (size bound: one row)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one").drop("_one")


def segment_features(features: DataFrame, activity: DataFrame, min_months: int = 3) -> DataFrame:
    active = features.where(F.col("is_active") == 1)
    per_account = active.groupBy("restaurant_id").agg(
        F.avg(F.col("orders").cast("double")).alias("monthly_orders"),
        F.avg("aov").alias("average_order_value"),
        F.count(F.lit(1)).alias("active_months"),
        F.avg(F.col("tickets").cast("double")).alias("monthly_tickets"),
        F.coalesce(F.stddev_samp(F.col("orders").cast("double")), F.lit(0.0)).alias("sd_orders"),
    )
    channel = activity.groupBy("restaurant_id").agg(
        F.try_divide(F.sum("by_app"), F.sum("with_channel")).alias("pct_app"),
        F.try_divide(F.sum("delivered"), F.sum("with_fulfilment")).alias("pct_delivery"),
    )
    kept = (
        per_account.where((F.col("active_months") >= min_months) & (F.col("monthly_orders") > 0))
        .join(channel, "restaurant_id", "left")
        .select(
            "restaurant_id", "monthly_orders", "average_order_value", "active_months", "monthly_tickets",
            (F.col("sd_orders") / F.greatest(F.col("monthly_orders"), F.lit(1.0))).alias("volatility"),
            F.coalesce("pct_app", F.lit(0.0)).alias("pct_app"),
            F.coalesce("pct_delivery", F.lit(0.0)).alias("pct_delivery"),
        )
    )
    transformed = {
        "monthly_orders": F.log1p("monthly_orders"),
        "average_order_value": F.log1p("average_order_value"),
    }
    base = kept.select("*", *[transformed.get(c, F.col(c)).alias(f"t_{c}") for c in SEGMENT_FEATURES])
    stats = base.agg(
        *[F.avg(f"t_{c}").alias(f"mean_{c}") for c in SEGMENT_FEATURES],
        *[F.stddev_pop(f"t_{c}").alias(f"sd_{c}") for c in SEGMENT_FEATURES],
    )
    joined = _attach_scalars(base, stats)
    z = [
        F.when(F.col(f"sd_{c}") > 0, (F.col(f"t_{c}") - F.col(f"mean_{c}")) / F.col(f"sd_{c}")).otherwise(0.0).alias(f"z_{c}")
        for c in SEGMENT_FEATURES
    ]
    return joined.select(
        "restaurant_id", "monthly_orders", "average_order_value", "active_months", "monthly_tickets",
        "volatility", "pct_app", "pct_delivery", *z,
    )


SEGMENT_COLUMNS = tuple(f"z_{c}" for c in SEGMENT_FEATURES)


def kmeans_segments(profiles: DataFrame, k: int = 4, starts: int = 10, output_dir: str | None = None) -> DataFrame:
    """The segment of every account, the best of ``starts`` runs; centres and silhouettes go to ``output_dir``."""
    rows = materialise(profiles)
    found = segments.fit_centres(rows, SEGMENT_COLUMNS, range(2, 7) if output_dir else [k], starts)
    if output_dir:
        spark = rows.sparkSession
        centres = [(i, *map(float, centre)) for i, centre in enumerate(found.get(k, ()))]
        tables = {
            "segment_centres": spark.createDataFrame(centres, "segment int, " + ", ".join(f"{c} double" for c in SEGMENT_COLUMNS)),
            "segment_silhouettes": _silhouette_table(rows, found),
        }
        for name, table in tables.items():
            store_table(table.coalesce(1), f"{output_dir}/{name}")
    return segments.assign(rows, SEGMENT_COLUMNS, found[k]) if found else rows.select("restaurant_id", F.lit(0).alias("segment"))


def _silhouette_table(rows: DataFrame, centres: dict) -> DataFrame:
    return rows.sparkSession.createDataFrame(segments.silhouettes(rows, SEGMENT_COLUMNS, centres), "k int, silhouette double")


def silhouette_by_k(profiles: DataFrame, ks=range(2, 7), starts: int = 10) -> DataFrame:
    """Mean silhouette of the best clustering for every k."""
    rows = materialise(profiles)
    return _silhouette_table(rows, segments.fit_centres(rows, SEGMENT_COLUMNS, ks, starts))


# Segment names given greedily, in this order, to the segment leading on the measure.
SEGMENT_NAMES = (("High-volume", "monthly_orders"), ("Volatile", "volatility"), ("Support-heavy", "monthly_tickets"))
LAST_SEGMENT_NAME = "Steady"


def segment_profile(profiles: DataFrame, assignment: DataFrame, features: DataFrame) -> DataFrame:
    churned = features.groupBy("restaurant_id").agg(
        F.max(F.coalesce(F.col("next_month_churn"), F.lit(0))).alias("ever_churned")
    )
    rows = profiles.join(assignment, "restaurant_id").join(churned, "restaurant_id", "left")
    profile = rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("accounts"),
        *[F.avg(c).alias(c) for c in SEGMENT_FEATURES],
        (F.lit(100.0) * F.avg(F.coalesce("ever_churned", F.lit(0)).cast("double"))).alias("churn_pct"),
        F.sum(F.col("monthly_orders") * F.col("average_order_value")).alias("estimated_monthly_gmv"),
    )
    # One row per segment (k rows): the naming windows span only those rows.
    named = profile.withColumn("name", F.lit(None).cast("string"))
    for label, measure in SEGMENT_NAMES:
        w = Window.orderBy(F.col("name").isNotNull(), F.col(measure).desc(), F.col("segment").asc())
        named = named.withColumn("_pick", F.row_number().over(w)).withColumn(
            "name", F.when(F.col("name").isNull() & (F.col("_pick") == 1), F.lit(label)).otherwise(F.col("name"))
        ).drop("_pick")
    return named.withColumn("name", F.coalesce("name", F.lit(LAST_SEGMENT_NAME))).select(
        "segment", "accounts", *SEGMENT_FEATURES, "churn_pct", "estimated_monthly_gmv", "name"
    )


def at_risk_accounts(
    features: DataFrame, accounts: DataFrame, completed: DataFrame, churn_training_rows: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Accounts active in the cutoff month, scored by the fitted churn model."""
    model, _, _, levels = fit_churn_model(churn_training_rows)
    current = features.where((F.col("month") == date_lit(period.last_month)) & (F.col("is_active") == 1))
    rows = _model_rows(current, accounts, SPLIT_MONTH, drop_missing_rolling=False)
    numeric = (*NUMERIC_FEATURES, "is_chain")
    designed, _, _ = _design(rows, numeric, levels)
    scored = _scores(model, designed)
    last = completed.where(F.col("order_date") <= date_lit(period.cutoff)).groupBy("restaurant_id").agg(
        F.max("order_date").alias("last_order_date")
    )
    return (
        scored.select("restaurant_id", "mrr_eur", F.col("score").alias("risk"))
        .join(accounts.select("restaurant_id", "restaurant_name", "market"), "restaurant_id")
        .join(last, "restaurant_id", "left")
        .select(
            "restaurant_id", "restaurant_name", "market", "mrr_eur", "last_order_date",
            F.datediff(date_lit(period.cutoff), "last_order_date").cast("int").alias("days_inactive"),
            "risk",
        )
        .orderBy(F.desc("risk"), F.desc("mrr_eur"), "restaurant_id")
    )
