"""Statistical tests over the experiment table, as grouped aggregates.

Each test reduces the experiment rows to a few sums per arm (or per value,
for rank statistics) in Spark; only the final p-value or quantile runs in a
vectorised UDF, on result rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmetrics.config import DEFAULT_PERIOD, Period
from spanmetrics.functions import distributions as dist
from spanmetrics.functions.dates import date_lit
from spanmetrics.operators.ranking import global_positions
from spanmetrics.operators.sums import array_sum, matrix
from spanmetrics.plans.experiment import ARMS
from spanmetrics.plans.fits import Term, find_terms, takes_part

METRICS = ("orders_30d", "gmv_30d", "tickets_30d")
Z_975 = 1.959964
Z_80 = 0.841621


def _complete(exp: DataFrame) -> DataFrame:
    return exp.where(F.col("complete_30d") == 1)


def _long(exp: DataFrame, metrics=METRICS, segments: bool = False) -> DataFrame:
    """(segment, metric, arm, value) rows; segments are 'all' plus each market."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    )
    seg = F.explode(F.array(F.lit("all"), F.col("market"))) if segments else F.lit("all")
    return exp.select(
        seg.alias("segment"), F.col("assignment_group").alias("arm"), "restaurant_id", stacked.alias("m")
    ).select("segment", "arm", "restaurant_id", "m.metric", "m.value")


def _by_arm(agg, arm: str):
    return agg(F.when(F.col("arm") == arm, F.col("value")))


def srm_check(exp: DataFrame, alpha: float = 0.01) -> DataFrame:
    counts = exp.agg(
        F.count_if(F.col("assignment_group") == ARMS[0]).alias("n_control"),
        F.count_if(F.col("assignment_group") == ARMS[1]).alias("n_treatment"),
    )
    e = (F.col("n_control") + F.col("n_treatment")) / 2.0
    chi2 = F.when(e > 0, ((F.col("n_control") - e) ** 2 + (F.col("n_treatment") - e) ** 2) / e)
    with_chi = counts.select("n_control", "n_treatment", chi2.alias("chi2"))
    with_p = with_chi.withColumn("p", dist.chi2_p_1df(F.col("chi2")))
    return with_p.withColumn("srm_flag", F.coalesce(F.col("p") < alpha, F.lit(False)))


def covariate_balance(
    exp: DataFrame, numeric=("is_chain",),
    categorical=("market", "city_size", "cuisine_type", "acquisition_channel", "signup_cohort"),
    threshold: float = 0.10,
) -> DataFrame:
    """Standardised differences; categorical levels use counts, never a units x levels grid."""
    arm = F.col("assignment_group")
    num_rows = [
        exp.agg(
            F.avg(F.when(arm == ARMS[0], F.col(c).cast("double"))).alias("control"),
            F.avg(F.when(arm == ARMS[1], F.col(c).cast("double"))).alias("treatment"),
            F.var_samp(F.when(arm == ARMS[0], F.col(c).cast("double"))).alias("var_c"),
            F.var_samp(F.when(arm == ARMS[1], F.col(c).cast("double"))).alias("var_t"),
            F.count(F.when(arm == ARMS[0], F.col(c))).alias("n_c"),
            F.count(F.when(arm == ARMS[1], F.col(c))).alias("n_t"),
        ).select(F.lit(c).alias("variable"), F.lit(None).cast("string").alias("level"), "*")
        for c in numeric
    ]
    levels = F.explode(
        F.array(*[F.struct(F.lit(c).alias("variable"), F.coalesce(F.col(c).cast("string"), F.lit("null")).alias("level")) for c in categorical])
    )
    per_level = (
        exp.select(arm.alias("arm"), levels.alias("v"))
        .groupBy("v.variable", "v.level")
        .agg(F.count_if(F.col("arm") == ARMS[0]).alias("k_c"), F.count_if(F.col("arm") == ARMS[1]).alias("k_t"))
    )
    arm_sizes = exp.agg(
        F.count_if(arm == ARMS[0]).alias("n_c"), F.count_if(arm == ARMS[1]).alias("n_t")
    ).withColumn("variable", F.explode(F.array(*[F.lit(c) for c in categorical])))
    # arm_sizes has one row per categorical variable: a fixed, tiny table.
    cat = per_level.join(F.broadcast(arm_sizes), "variable").select(
        "variable",
        "level",
        F.try_divide(F.col("k_c").cast("double"), F.col("n_c")).alias("control"),
        F.try_divide(F.col("k_t").cast("double"), F.col("n_t")).alias("treatment"),
        F.try_divide((F.col("k_c") * (F.col("n_c") - F.col("k_c"))).cast("double"), F.col("n_c") * (F.col("n_c") - 1)).alias("var_c"),
        F.try_divide((F.col("k_t") * (F.col("n_t") - F.col("k_t"))).cast("double"), F.col("n_t") * (F.col("n_t") - 1)).alias("var_t"),
        "n_c",
        "n_t",
    )
    both = reduce(DataFrame.unionByName, num_rows + [cat])
    pooled = F.sqrt((F.col("var_t") + F.col("var_c")) / 2.0)
    std_diff = F.when(
        (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & (pooled > 0),
        (F.col("treatment") - F.col("control")) / pooled,
    )
    return both.select(
        "variable", "level", "control", "treatment", std_diff.alias("std_diff"),
        F.coalesce(F.abs(std_diff) > threshold, F.lit(False)).alias("flag"),
    )


def _welch(long: DataFrame, *groups: str) -> DataFrame:
    """Welch statistics of ``value`` between the arms in every group; null where an arm is too small."""
    agg = long.groupBy(*groups).agg(
        F.count(F.when(F.col("arm") == ARMS[0], 1)).alias("n_control"),
        F.count(F.when(F.col("arm") == ARMS[1], 1)).alias("n_treatment"),
        _by_arm(F.avg, ARMS[0]).alias("mean_control"),
        _by_arm(F.avg, ARMS[1]).alias("mean_treatment"),
        _by_arm(F.stddev_samp, ARMS[0]).alias("sd_control"),
        _by_arm(F.stddev_samp, ARMS[1]).alias("sd_treatment"),
    )
    vc = F.col("sd_control") ** 2 / F.col("n_control")
    vt = F.col("sd_treatment") ** 2 / F.col("n_treatment")
    se = F.sqrt(vc + vt)
    ok = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2) & (se > 0)
    diff = F.col("mean_treatment") - F.col("mean_control")
    df = (vc + vt) ** 2 / (vc**2 / (F.col("n_control") - 1) + vt**2 / (F.col("n_treatment") - 1))
    stats = agg.select(
        "*",
        F.when(ok, diff).alias("diff"),
        F.when(ok, F.lit(100.0) * F.try_divide(diff, F.col("mean_control"))).alias("uplift_pct"),
        F.when(ok, se).alias("se"),
        F.when(ok, diff / se).alias("t"),
        F.when(ok, df).alias("df"),
    )
    crit = dist.t_quantile_col(0.975, F.col("df"))
    return stats.select(
        *groups, "n_control", "n_treatment", "mean_control", "mean_treatment", "sd_control",
        "sd_treatment", "diff", "uplift_pct", "se", "t", "df",
        (F.col("diff") - crit * F.col("se")).alias("ci_low"),
        (F.col("diff") + crit * F.col("se")).alias("ci_high"),
        dist.t_p(F.col("t"), F.col("df")).alias("p"),
    )


def welch_test(exp: DataFrame, metrics=METRICS, segments: bool = True) -> DataFrame:
    return _welch(_long(_complete(exp), metrics, segments), "segment", "metric")


def uplift_over_time(exp: DataFrame, completed: DataFrame, period: Period = DEFAULT_PERIOD, days: int = 30) -> DataFrame:
    """Orders of both arms in every stretch of ``days`` since signup that ends by the cutoff.

    An account counts in all of its stretches, with 0 orders where it has none.
    """
    arms = exp.select("restaurant_id", F.col("assignment_group").alias("arm"), "signup_date")
    last = F.floor((F.datediff(date_lit(period.cutoff), "signup_date") + 1) / days).cast("int") - 1
    stretches = arms.where(last >= 0).select("restaurant_id", "arm", F.explode(F.sequence(F.lit(0), last)).alias("period"))
    ordered = (
        completed.join(arms, "restaurant_id", "left_semi").groupBy("restaurant_id", "order_date").agg(F.count("*").alias("n"))
        .join(arms, "restaurant_id").where("order_date >= signup_date")
        .groupBy("restaurant_id", F.floor(F.datediff("order_date", "signup_date") / days).cast("int").alias("period"))
        .agg(F.sum("n").alias("orders"))
    )
    value = F.coalesce("orders", F.lit(0)).cast("double").alias("value")
    tested = _welch(stretches.join(ordered, ["restaurant_id", "period"], "left").select("period", "arm", value), "period")
    diff = F.col("mean_treatment") - F.col("mean_control")
    return tested.select(
        "period", "n_control", "n_treatment", "mean_control", "mean_treatment", diff.alias("diff"),
        (100 * F.try_divide(diff, F.col("mean_control"))).alias("uplift_pct"), "ci_low", "ci_high", "p",
    )


def mann_whitney(exp: DataFrame, metric: str = "orders_30d") -> DataFrame:
    """Rank-sum test with mid-ranks for ties, from a table of distinct values."""
    values = (
        _complete(exp)
        .groupBy(F.col(metric).cast("double").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("t"),
            F.count_if(F.col("assignment_group") == ARMS[1]).alias("t_treat"),
            F.count_if(F.col("assignment_group") == ARMS[0]).alias("t_ctrl"),
        )
    )
    ranked = global_positions(values, [F.col("value").asc()], sum_cols=["t"], position_col="value_position")
    midrank = F.col("before_t") + (F.col("t") + 1) / 2.0
    agg = ranked.agg(
        F.coalesce(F.sum("t_ctrl"), F.lit(0)).alias("n_control"),
        F.coalesce(F.sum("t_treat"), F.lit(0)).alias("n_treatment"),
        F.sum(F.col("t_treat") * midrank).alias("rank_sum"),
        F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("ties"),
    )
    n_t, n_c = F.col("n_treatment"), F.col("n_control")
    n = n_t + n_c
    u = F.col("rank_sum") - n_t * (n_t + 1) / 2.0
    mean = n_t * n_c / 2.0
    var = n_t * n_c / 12.0 * ((n + 1) - F.try_divide(F.col("ties"), (n * (n - 1)).cast("double")))
    ok = (n_t > 0) & (n_c > 0) & (var > 0)
    z = F.when(ok, (u - mean - 0.5 * F.signum(u - mean)) / F.sqrt(var))
    out = agg.select(F.col("n_control").cast("bigint"), F.col("n_treatment").cast("bigint"),
                     F.coalesce(u, F.lit(0.0)).alias("u"), z.alias("z"))
    return out.withColumn("p", dist.normal_p(F.col("z")))


def arm_medians(exp: DataFrame, metrics=METRICS) -> DataFrame:
    """Exact medians from distributed positions (no group is gathered into one task)."""
    long = _long(_complete(exp), metrics).select("metric", F.col("arm").alias("assignment_group"), "restaurant_id", "value")
    ranked = global_positions(
        long, [F.col("value").asc(), F.col("restaurant_id").asc()],
        group_cols=["metric", "assignment_group"], position_col="pos", size_col="n",
    )
    middle = (F.col("pos") == F.floor((F.col("n") - 1) / 2)) | (F.col("pos") == F.floor(F.col("n") / 2))
    return ranked.where(middle).groupBy("metric", "assignment_group").agg(F.avg("value").alias("median"))


def arm_medians_approx(exp: DataFrame, metrics=("orders_30d", "gmv_30d"), accuracy: int = 10000) -> DataFrame:
    """Approximate medians per segment and arm from mergeable quantile sketches."""
    long = _long(_complete(exp), metrics, segments=True)
    return long.groupBy("segment", "metric", F.col("arm").alias("assignment_group")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_estimate"),
    )


def proportion_ztest(exp: DataFrame) -> DataFrame:
    arm = F.col("assignment_group")
    rows = []
    for flag, scope in (("activated_7d", "complete_30d"), ("active_90d", "eligible_90d")):
        base = exp.where(F.col(scope) == 1)
        rows.append(
            base.agg(
                F.coalesce(F.sum(F.when(arm == ARMS[0], F.col(flag))), F.lit(0)).cast("bigint").alias("successes_control"),
                F.count_if(arm == ARMS[0]).alias("n_control"),
                F.coalesce(F.sum(F.when(arm == ARMS[1], F.col(flag))), F.lit(0)).cast("bigint").alias("successes_treatment"),
                F.count_if(arm == ARMS[1]).alias("n_treatment"),
            ).select(F.lit(flag).alias("flag"), "*")
        )
    counts = reduce(DataFrame.unionByName, rows)
    difference, z = _two_proportions("successes_treatment", "n_treatment", "successes_control", "n_control")
    return counts.select("*", difference.alias("diff_pp"), z.alias("z")).withColumn("p", dist.normal_p(F.col("z")))


def _two_proportions(successes: str, size: str, other_successes: str, other_size: str) -> tuple[Column, Column]:
    """Percentage points between two rates, and their pooled z; null where a group is empty or all are alike."""
    k, n, m, o = map(F.col, (successes, size, other_successes, other_size))
    rate, other = F.try_divide(k.cast("double"), n), F.try_divide(m.cast("double"), o)
    pooled = F.try_divide((k + m).cast("double"), n + o)
    apart = (n > 0) & (o > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(apart, (rate - other) / F.sqrt(pooled * (1 - pooled) * (1.0 / n + 1.0 / o)))
    return F.lit(100.0) * (rate - other), z


def campaign_effect(eligible: DataFrame, assignments: DataFrame, spells: DataFrame, campaigns: DataFrame, days: int = 90) -> DataFrame:
    """Accounts on a plan ``days`` after a campaign's end: those it targeted against eligible ones left out.

    Assigned accounts that are not eligible play no part, nor do campaigns without a readable end.
    """
    ends = campaigns.where(F.col("end_date").isNotNull()).select("campaign_id", F.date_add("end_date", days).alias("check_day"))
    targeted = assignments.select("campaign_id", "restaurant_id").distinct().withColumn("targeted", F.lit(True))
    accounts = eligible.select("campaign_id", "restaurant_id").distinct().join(ends, "campaign_id").join(targeted, ["campaign_id", "restaurant_id"], "left")
    active = (
        accounts.select("campaign_id", "restaurant_id", "check_day").join(spells.select("restaurant_id", "start_date", "end_date"), "restaurant_id")
        .where("start_date <= check_day and (end_date is null or end_date >= check_day)")
        .select("campaign_id", "restaurant_id").distinct().withColumn("active", F.lit(True))
    )
    counts = accounts.join(active, ["campaign_id", "restaurant_id"], "left").groupBy("campaign_id").agg(
        F.count("targeted").alias("targeted_accounts"),
        F.count_if(F.expr("targeted and active")).alias("targeted_active"),
        F.count_if(F.expr("targeted is null")).alias("held_out_accounts"),
        F.count_if(F.expr("targeted is null and active")).alias("held_out_active"),
    )
    difference, z = _two_proportions("targeted_active", "targeted_accounts", "held_out_active", "held_out_accounts")
    return counts.select("*", difference.alias("diff_pp"), z.alias("z")).withColumn("p", dist.normal_p(F.col("z"))).drop("z")


def ols_unadjusted(exp: DataFrame, metric: str = "orders_30d") -> DataFrame:
    """Least squares on the arm indicator in closed form, with the HC3 standard error."""
    y = F.log1p(F.col(metric).cast("double"))
    arm = F.col("assignment_group")
    agg = _complete(exp).agg(
        F.avg(F.when(arm == ARMS[1], y)).alias("mt"),
        F.avg(F.when(arm == ARMS[0], y)).alias("mc"),
        F.var_pop(F.when(arm == ARMS[1], y)).alias("vt"),
        F.var_pop(F.when(arm == ARMS[0], y)).alias("vc"),
        F.count(F.when(arm == ARMS[1], 1)).alias("nt"),
        F.count(F.when(arm == ARMS[0], 1)).alias("nc"),
        F.var_pop(y).alias("v_all"),
    )
    coef = F.col("mt") - F.col("mc")
    se = F.sqrt(F.try_divide(F.col("vt"), F.col("nt") - 1) + F.try_divide(F.col("vc"), F.col("nc") - 1))
    n = F.col("nt") + F.col("nc")
    between = (F.col("nt") * (F.col("mt") - (F.col("nt") * F.col("mt") + F.col("nc") * F.col("mc")) / n) ** 2
               + F.col("nc") * (F.col("mc") - (F.col("nt") * F.col("mt") + F.col("nc") * F.col("mc")) / n) ** 2)
    r2 = F.try_divide(between, n * F.col("v_all"))
    out = agg.select(
        F.lit("treat").alias("term"),
        coef.alias("coef"),
        se.alias("se"),
        (F.lit(100.0) * (F.exp(coef) - 1)).alias("effect_pct"),
        (F.lit(100.0) * (F.exp(coef - Z_975 * se) - 1)).alias("ci_low"),
        (F.lit(100.0) * (F.exp(coef + Z_975 * se) - 1)).alias("ci_high"),
        F.try_divide(coef, se).alias("z"),
        r2.alias("r2"),
    )
    return out.select("term", "coef", "se", "effect_pct", "ci_low", "ci_high",
                      dist.normal_p(F.col("z")).alias("p"), "r2")


def ols_adjusted(
    exp: DataFrame, metric: str = "orders_30d",
    categorical=("market", "city_size", "cuisine_type", "acquisition_channel", "signup_cohort"),
    numeric=("treat", "is_chain"),
) -> DataFrame:
    """OLS with dummies and an HC3 interval for the treatment effect, in two passes.

    The first pass sums the products of all columns, the second the squared residuals and the
    HC3 term of the treatment. Where the columns use up all rows there is no interval.
    """
    base = _complete(exp)
    terms = [Term(c) for c in numeric] + [t for t in find_terms(base, (), categorical)]
    x = F.array(F.lit(1.0), *(t.value for t in terms), F.log1p(F.col(metric).cast("double"))).alias("x")
    rows = base.select(x)

    def products(batch) -> np.ndarray:
        values = matrix(batch, "x")
        return values.T @ values

    gram = array_sum(rows, products, (len(terms) + 2, len(terms) + 2))
    n = gram[0, 0]
    free = np.flatnonzero(takes_part(gram, terms)) if n else []
    keep = [free[i] for i in _independent_columns(gram[np.ix_(free, free)])] if n else []
    sst = gram[-1, -1] - gram[0, -1] ** 2 / n if n else 0.0
    result = dict.fromkeys(("coef", "se", "effect_pct", "ci_low", "ci_high", "p", "r2"))
    if n:
        inverse = np.linalg.inv(gram[np.ix_(keep, keep)])
        beta = inverse @ gram[keep, -1]
        at = keep.index(1) if 1 in keep else None

        def errors(batch) -> np.ndarray:
            values = matrix(batch, "x")
            own, z = values[:, keep], values[:, keep] @ inverse
            residual, room = values[:, -1] - own @ beta, 1 - (own * z).sum(axis=1)
            # A row that alone decides a coefficient has no residual and adds nothing.
            meat = np.where(room > 1e-9, z[:, at or 0] * residual / np.maximum(room, 1e-9), 0) ** 2
            return np.array([(residual**2).sum(), meat.sum()])

        sse, meat = array_sum(rows, errors, (2,))
        result["r2"] = 1 - sse / sst if sst > 0 else None
        if at is not None:
            coef, se = beta[at], np.sqrt(meat)
            result |= {"coef": coef, "effect_pct": 100 * np.expm1(coef)}
            if n > len(keep):
                ends = (100 * np.expm1(coef + side * Z_975 * se) for side in (-1, 1))
                result |= {"se": se, "p": dist.normal_two_sided_p(coef / se) if se > 0 else None} | dict(zip(("ci_low", "ci_high"), ends))
    values = (None if v is None else float(v) for v in result.values())
    return exp.sparkSession.createDataFrame([("treat", *values)], "term string, " + ", ".join(f"{name} double" for name in result))


def _independent_columns(gram: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Columns kept in order; a column whose residual on earlier kept columns vanishes is dropped."""
    keep: list[int] = []
    for j in range(gram.shape[0]):
        if gram[j, j] <= 0:
            continue
        if keep:
            s = gram[np.ix_(keep, keep)]
            c = gram[np.ix_(keep, [j])]
            resid = gram[j, j] - (c.T @ np.linalg.solve(s, c)).item()
        else:
            resid = gram[j, j]
        if resid > tol * max(gram[j, j], 1.0):
            keep.append(j)
    return keep


def guardrail_tickets(welch: DataFrame) -> DataFrame:
    row = welch.where((F.col("segment") == "all") & (F.col("metric") == "tickets_30d"))
    return row.select("mean_control", "mean_treatment", "diff", "ci_low", "ci_high", "p",
                      F.coalesce(F.col("ci_low") > 0, F.lit(False)).alias("breached"))


def power_mde(welch: DataFrame, target_uplift: float = 0.10) -> DataFrame:
    rows = welch.where(F.col("segment") == "all")
    nc, nt = F.col("n_control"), F.col("n_treatment")
    pooled = F.sqrt(
        F.try_divide((nc - 1) * F.col("sd_control") ** 2 + (nt - 1) * F.col("sd_treatment") ** 2, (nc + nt - 2).cast("double"))
    )
    scale = F.sqrt(F.try_divide(F.lit(1.0), nc) + F.try_divide(F.lit(1.0), nt))
    mde = (Z_975 + Z_80) * pooled * scale
    n_target = F.ceil(2 * F.try_divide((Z_975 + Z_80) * pooled, target_uplift * F.col("mean_control")) ** 2)
    base = rows.select(
        "metric",
        pooled.alias("pooled_sd"),
        mde.alias("mde"),
        (F.lit(100.0) * F.try_divide(mde, F.col("mean_control"))).alias("mde_pct"),
        F.when(F.col("mean_control") != 0, n_target).cast("bigint").alias("n_for_target"),
        (F.try_divide(F.abs(F.col("mean_treatment") - F.col("mean_control")), pooled * scale) - Z_975).alias("power_z"),
    )
    return base.select("metric", "pooled_sd", "mde", "mde_pct", "n_for_target",
                       dist.normal_cdf_col(F.col("power_z")).alias("power"))


def ecdf_by_arm(exp: DataFrame, metric: str = "orders_30d") -> DataFrame:
    values = _complete(exp).groupBy(
        "assignment_group", F.col(metric).cast("double").alias("value")
    ).agg(F.count(F.lit(1)).alias("accounts"))
    ranked = global_positions(values, [F.col("value").asc()], group_cols=["assignment_group"], sum_cols=["accounts"])
    return ranked.select(
        "assignment_group", "value", "accounts",
        ((F.col("before_accounts") + F.col("accounts")) / F.col("total_accounts")).alias("cum_share"),
    )


def arm_means_ci(exp: DataFrame, metrics=METRICS) -> DataFrame:
    long = _long(_complete(exp), metrics)
    agg = long.groupBy("metric", F.col("arm").alias("assignment_group")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )
    half = dist.t_quantile_col(0.975, (F.col("n") - 1).cast("double")) * F.col("sd") / F.sqrt("n")
    ok = F.col("n") >= 2
    return agg.select("metric", "assignment_group", "n", "mean",
                      F.when(ok, F.col("mean") - half).alias("ci_low"), F.when(ok, F.col("mean") + half).alias("ci_high"))


def experiment_report(welch: DataFrame, proportions: DataFrame, alpha: float = 0.05) -> DataFrame:
    means = welch.where((F.col("segment") == "all") & F.col("metric").isin(*METRICS)).select(
        "metric", F.col("mean_control").alias("control"), F.col("mean_treatment").alias("treatment"),
        F.col("diff").alias("difference"), "p",
    )
    rates = proportions.select(
        F.col("flag").alias("metric"),
        (F.lit(100.0) * F.try_divide(F.col("successes_control").cast("double"), F.col("n_control"))).alias("control"),
        (F.lit(100.0) * F.try_divide(F.col("successes_treatment").cast("double"), F.col("n_treatment"))).alias("treatment"),
        F.col("diff_pp").alias("difference"),
        "p",
    )
    return means.unionByName(rates).withColumn("significant", F.coalesce(F.col("p") < alpha, F.lit(False)))
