"""Report publishing. Each report is a small table in the output folder, ready for charting."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from wagelens.operators import quality, reports
from wagelens.session import run_concurrently
from wagelens.sources.tables import replace_table

logger = logging.getLogger(__name__)

RAW_REPORTS = {
    "remote_share": reports.remote_share,
    "employer_counts": reports.employer_counts,
    "relevant_share": reports.relevant_share,
}
CURATED_REPORTS = {
    "category_salaries": reports.category_salaries,
    "top_companies": reports.top_companies,
}


def publish_report(name: str, postings: DataFrame, output_dir: str) -> DataFrame:
    """Compute the named report, overwrite its table and return the result."""
    build_report = (RAW_REPORTS | CURATED_REPORTS)[name]
    return replace_table(build_report(postings), f"{output_dir}/reports/{name}")


def publish_all_reports(
    raw: DataFrame, curated: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Publish the five standard reports and return them keyed by name."""
    inputs = dict.fromkeys(RAW_REPORTS, raw) | dict.fromkeys(CURATED_REPORTS, curated)
    jobs = [
        partial(publish_report, name, df, output_dir) for name, df in inputs.items()
    ]
    return dict(zip(inputs, run_concurrently(raw.sparkSession, jobs), strict=True))


def publish_violations(raw: DataFrame, path: str) -> DataFrame:
    """Overwrite the rule violations table, log the count per rule, and return the table."""
    violations = replace_table(quality.find_violations(raw), path)
    counts = dict(violations.groupBy("rule_name").count().collect())
    for rule in quality.validation_rules():
        logger.info("%s: %d violations", rule, counts.get(rule, 0))
    return violations
