"""From landing files to reports and model evaluations, as one restartable job or step by step."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.plans.curating import read_curated, rebuild_curated
from wagelens.plans.loading import ReloadMode, load_folder
from wagelens.plans.modeling import SalaryExperiment
from wagelens.plans.reporting import (
    CURATED_REPORTS,
    publish_all_reports,
    publish_report,
)
from wagelens.session import run_concurrently
from wagelens.sources.raw_table import RawTable

MODELS = ("linear", "forest")

# Maps each report name to its (summary section, label column, amount column).
_SECTIONS = {
    "remote_share": ("remote", "label", "postings"),
    "employer_counts": ("employer", "employer", "postings"),
    "relevant_share": ("relevant", "label", "postings"),
    "category_salaries": ("category", "title_category", "average_salary"),
    "top_companies": ("company", "company", "average_salary"),
}


def _build_summary_section(
    rows: DataFrame,
    name: str,
    label: Column | str,
    amount: Column | None = None,
    rmse: Column | None = None,
) -> DataFrame:
    return rows.select(
        F.lit(name).alias("section"),
        F.lit(label).alias("label"),
        F.lit(amount).cast("double").alias("amount"),
        F.lit(rmse).cast("double").alias("rmse"),
    )


def _summarize_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    sections = [
        _build_summary_section(
            reports[report], section, F.col(label_col), amount=F.col(amount_col)
        )
        for report, (section, label_col, amount_col) in _SECTIONS.items()
        if report in reports
    ]
    return reduce(DataFrame.union, sections)


def _train_models(
    curated: DataFrame, output_dir: str, models: Sequence[str] = MODELS
) -> DataFrame:
    # The network's initial weights depend on its vocabulary, which must exclude held-out texts.
    strict_by_model = {name: name == "neural" for name in models}
    experiments = {
        strict: SalaryExperiment(curated, output_dir, strict)
        for strict in set(strict_by_model.values())
    }

    def train(name: str) -> DataFrame:
        experiment = experiments[strict_by_model[name]]
        experiment.run(name)
        metrics = experiment.recorded_error(name)
        return _build_summary_section(
            metrics, "model", name, F.col("postings"), F.col("rmse")
        )

    sections = run_concurrently(
        curated.sparkSession, [partial(train, name) for name in strict_by_model]
    )
    return reduce(DataFrame.union, sections)


def report_salaries(
    spark: SparkSession, curated_path: str, output_dir: str
) -> DataFrame:
    """Rebuild the two salary reports from a stored curated table and return a summary.

    The table may be partitioned and is not modified. If it is missing, existing reports are kept.
    """
    curated = read_curated(spark, curated_path)
    return _summarize_reports(
        {name: publish_report(name, curated, output_dir) for name in CURATED_REPORTS}
    )


def train_models(
    spark: SparkSession,
    curated_path: str,
    output_dir: str,
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Train each model on a stored curated table, overwrite its evaluation and return a summary.

    ``amount`` is the number of training and held-out postings. The table may be partitioned and is
    not modified. If it is missing, existing evaluations are kept.
    """
    return _train_models(read_curated(spark, curated_path), output_dir, models)


def run_all(
    spark: SparkSession,
    landing_dir: str,
    raw_path: str,
    output_dir: str,
    reload: ReloadMode = "none",
) -> DataFrame:
    """Load new landing files, rebuild the curated table, publish the reports, evaluate the models.

    Returns a summary read back from what was written. A stage that fails raises, so nothing that
    depends on it starts. Loading skips the files that it has handled and every later stage replaces
    its output, so after a stop at any point the same call finishes the job.
    """
    raw_table = RawTable(spark, raw_path)
    load_folder(landing_dir, raw_table, reload=reload)
    raw = raw_table.read()
    curated = rebuild_curated(raw, f"{output_dir}/curated")
    report_job = partial(publish_all_reports, raw, curated, output_dir)
    reports, evaluations = run_concurrently(
        spark, [report_job, partial(_train_models, curated, output_dir)]
    )
    row_counts = [
        _build_summary_section(raw, "rows", "raw", amount=F.count("*")),
        _build_summary_section(curated, "rows", "curated", amount=F.count("*")),
    ]
    model_metrics = _build_summary_section(
        evaluations, "model", F.col("label"), rmse=F.col("rmse")
    )
    return reduce(
        DataFrame.union, [*row_counts, _summarize_reports(reports), model_metrics]
    )
