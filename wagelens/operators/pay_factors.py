"""Associations between salary and factors such as remote work, seniority, location and company."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.operators.distribution import join_summary
from wagelens.operators.quantiles import Distribution
from wagelens.schema import SALARY
from wagelens.workspace import checkpoint

FACTORS = (
    "title_category",
    "is_senior",
    "is_remote",
    "job_type",
    "location",
    "company",
    "num_urgent_words",
)
BASELINES = {
    "overall": (),
    "role": ("title_category", "is_senior"),
    "location": ("location",),
    "company": ("company",),
}


def remote_gap(curated: DataFrame) -> DataFrame:
    """Compare remote and non-remote pay by role and seniority, with the gap's standard error."""
    remote_pay = F.when(F.col("is_remote"), F.col(SALARY))
    non_remote_pay = F.when(~F.col("is_remote"), F.col(SALARY))

    def variance_of_mean(salary: Column) -> Column:
        return F.try_divide(F.var_samp(salary), F.count(salary))

    return curated.groupBy("title_category", "is_senior").agg(
        F.count(remote_pay).alias("remote_postings"),
        F.count(non_remote_pay).alias("other_postings"),
        F.avg(remote_pay).alias("remote_salary"),
        F.avg(non_remote_pay).alias("other_salary"),
        F.try_divide(F.avg(remote_pay), F.avg(non_remote_pay)).alias("pay_ratio"),
        F.sqrt(variance_of_mean(remote_pay) + variance_of_mean(non_remote_pay)).alias(
            "std_error"
        ),
    )


def senior_premium(curated: DataFrame) -> DataFrame:
    """Compute the mean and median within-company ratio of senior to non-senior pay by role."""
    senior_pay, non_senior_pay = (
        F.avg(F.when(F.col("is_senior") == flag, F.col(SALARY))) for flag in (1, 0)
    )
    ratio = F.when((senior_pay > 0) & (non_senior_pay > 0), senior_pay / non_senior_pay)
    ratios = checkpoint(
        curated.groupBy("title_category", "company")
        .agg(F.count("*").alias("postings"), ratio.alias("ratio"))
        .filter(F.col("ratio").isNotNull())
    )
    medians = Distribution(ratios, ["title_category"], "ratio").percentiles(
        {"median_ratio": 0.5}
    )
    return (
        ratios.groupBy("title_category")
        .agg(
            F.count("*").alias("companies"),
            F.sum("postings").alias("postings"),
            F.avg("ratio").alias("mean_ratio"),
        )
        .join(medians.drop("group_size"), "title_category")
    )


def _explode_groupings(
    df: DataFrame, groupings: Mapping[str, Sequence[str]], name_col: str
) -> DataFrame:
    """Emit each salary once per grouping, with the grouping name and its group key (``level``)."""
    levels = (
        F.struct(
            F.lit(grouping).alias(name_col), F.concat_ws("/", *columns).alias("level")
        )
        for grouping, columns in groupings.items()
    )
    return df.select(F.inline(F.array(*levels)), SALARY)


def _fill_missing_groups(
    df: DataFrame, key_col: str, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Ensure each of ``keys`` has a row, with a zero count if there were no postings."""
    keys_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(keys))).alias(key_col)
    )
    return keys_df.join(df, key_col, "left").fillna(0, [count_col])


def factor_strength(curated: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Compute the share of salary variance each factor explains alone (eta squared) in one scan."""
    level_stats = checkpoint(
        _explode_groupings(curated, {factor: [factor] for factor in factors}, "factor")
        .groupBy("factor", "level")
        .agg(
            F.count("*").alias("postings"),
            F.avg(SALARY).alias("mean"),
            F.var_pop(SALARY).alias("variance"),
            F.min(SALARY).alias("least"),
            F.max(SALARY).alias("greatest"),
        )
    )
    postings, mean = F.col("postings"), F.col("mean")
    overall_mean = F.lit(
        level_stats.agg(F.sum(postings * mean) / F.sum(postings)).first()[0]
    )
    ss_between = F.sum(postings * (mean - overall_mean) ** 2)
    ss_within = F.sum(postings * F.col("variance"))
    share = F.when(
        F.min("least") < F.max("greatest"),
        F.try_divide(ss_between, ss_between + ss_within),
    )
    strengths = level_stats.groupBy("factor").agg(
        F.count("*").alias("level_count"), share.alias("explained_share")
    )
    return _fill_missing_groups(strengths, "factor", factors, "level_count")


def baseline_errors(
    curated: DataFrame, baselines: Mapping[str, Sequence[str]] = BASELINES
) -> DataFrame:
    """Compute the leave-one-out RMSE and MAE of predicting each salary from its group mean.

    The leave-one-out mean is derived from the group's sum and count. Postings with the same group
    and salary have the same error, so nothing is computed per posting after the first aggregation.
    """
    salary = F.col(SALARY)
    ties = F.col("ties")
    group_size = F.col("size")
    salary_counts = checkpoint(
        _explode_groupings(curated, baselines, "baseline")
        .groupBy("baseline", "level", SALARY)
        .agg(F.count("*").alias("ties"))
    )
    sums = [F.sum(ties).alias("size"), F.sum(ties * salary).alias("payroll")]
    totals = (
        salary_counts.filter(F.col("baseline") == next(iter(baselines)))
        .agg(*sums)
        .first()
    )
    groups = salary_counts.groupBy("baseline", "level").agg(
        *sums, F.count("*").alias("salaries")
    )

    loo_group_mean = F.try_divide(F.col("payroll") - salary, group_size - 1)
    loo_overall_mean = F.try_divide(
        F.lit(totals["payroll"]) - salary, F.lit(totals["size"]) - 1
    )
    error = salary - F.coalesce(loo_group_mean, loo_overall_mean)
    errors = (
        join_summary(
            salary_counts, groups, ["baseline", "level"], "salaries", spread_by=SALARY
        )
        .groupBy("baseline")
        .agg(
            F.sum(ties).alias("postings"),
            F.sqrt(F.sum(ties * error**2) / F.sum(ties)).alias("rmse"),
            (F.sum(ties * F.abs(error)) / F.sum(ties)).alias("mae"),
        )
    )
    return _fill_missing_groups(errors, "baseline", list(baselines), "postings")
