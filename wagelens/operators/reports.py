"""The five standard reports and related salary breakdowns.

The three reports on raw postings are conditional counts: each takes one scan and shuffles a single
row per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.pay import round_to_cents
from wagelens.functions.postings import is_relevant, is_remote, company_contains_any
from wagelens.operators.ordering import top_n
from wagelens.schema import SALARY

# Default employers in report order, mapped to the company name substrings that identify them.
LARGE_EMPLOYERS = {
    "Facebook/Meta": ("facebook", "meta"),
    "Apple": ("apple",),
    "Amazon": ("amazon",),
    "Netflix": ("netflix",),
    "Google": ("google",),
}

Employers = Mapping[str, Sequence[str]]


def remote_counters() -> dict[str, Column]:
    """Map each label of the remote report to its count expression."""
    remote_count = F.count_if(is_remote())
    return {"Remote Jobs": remote_count, "Non-Remote Jobs": F.count("*") - remote_count}


def employer_counters(employers: Employers = LARGE_EMPLOYERS) -> dict[str, Column]:
    """Map each employer to its count expression. A posting may match several employers."""
    return {
        name: F.count_if(company_contains_any(keywords))
        for name, keywords in employers.items()
    }


def relevance_counters() -> dict[str, Column]:
    """Map each label of the relevance report to its count expression."""
    relevant_count = F.count_if(is_relevant())
    return {
        "Relevant Jobs": relevant_count,
        "Other Jobs": F.count("*") - relevant_count,
    }


def aggregate_report_lines(
    raw: DataFrame, lines: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Evaluate report lines, each a mapping of column names to constants or aggregates.

    All lines come from one global aggregation, so they are returned even if ``raw`` is empty.
    """
    structs = [
        F.struct(*(F.lit(expr).alias(name) for name, expr in ln.items()))
        for ln in lines
    ]
    return raw.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def _compute_shares(raw: DataFrame, counters: Mapping[str, Column]) -> DataFrame:
    def percent_of_total(count: Column) -> Column:
        return F.round(F.try_divide(100 * count, F.count("*")), 1)

    return aggregate_report_lines(
        raw,
        [
            {"label": key, "postings": n, "pct": percent_of_total(n)}
            for key, n in counters.items()
        ],
    )


def remote_share(raw: DataFrame) -> DataFrame:
    """Return the count and percentage of remote and non-remote postings."""
    return _compute_shares(raw, remote_counters())


def relevant_share(raw: DataFrame) -> DataFrame:
    """Return the count and percentage of relevant (well-paid, full-time) and other postings."""
    return _compute_shares(raw, relevance_counters())


def employer_counts(
    raw: DataFrame, employers: Employers = LARGE_EMPLOYERS
) -> DataFrame:
    """Count the postings for each of the given employers."""
    counters = enumerate(employer_counters(employers).items(), start=1)
    return aggregate_report_lines(
        raw,
        [
            {"employer": name, "list_order": index, "postings": n}
            for index, (name, n) in counters
        ],
    )


def employer_postings(
    raw: DataFrame, employers: Employers = LARGE_EMPLOYERS
) -> DataFrame:
    """Return the postings counted in the employer report, one row per matching employer."""
    matched = F.array(
        *(
            F.when(company_contains_any(keywords), name)
            for name, keywords in employers.items()
        )
    )
    columns = [
        "posting_id",
        "company",
        "title",
        "location",
        is_remote().alias("is_remote"),
    ]
    return raw.select(F.explode(matched).alias("employer"), *columns).dropna(
        subset=["employer"]
    )


def relevant_postings(raw: DataFrame) -> DataFrame:
    """Return the postings counted as relevant in the relevance report."""
    columns = [
        "posting_id",
        "job_url",
        "title",
        "company",
        "location",
        "pay_interval",
        "min_amount",
    ]
    return raw.filter(is_relevant()).select(*columns, is_remote().alias("is_remote"))


def count_and_mean() -> list[Column]:
    """Return the posting count and mean salary aggregates shared by most curated breakdowns."""
    return [F.count("*").alias("postings"), F.avg(SALARY).alias("average_salary")]


def order_by_salary_desc(name_col: str) -> list[Column]:
    """Return deterministic sort keys: descending mean salary in whole cents, then ``name_col``."""
    return [round_to_cents("average_salary").desc(), F.col(name_col)]


def _mean_salaries(curated: DataFrame, group_col: str) -> DataFrame:
    return curated.groupBy(group_col).agg(F.avg(SALARY).alias("average_salary"))


def category_salaries(curated: DataFrame) -> DataFrame:
    """Rank title categories by mean salary.

    The title rules produce only a few categories, so the unpartitioned window is safe.
    """
    pay_rank = F.row_number().over(
        Window.orderBy(*order_by_salary_desc("title_category"))
    )
    return _mean_salaries(curated, "title_category").withColumn("pay_rank", pay_rank)


def top_companies(curated: DataFrame, limit: int = 20) -> DataFrame:
    """Return the companies with the highest mean salary, with no minimum posting count."""
    return top_n(
        _mean_salaries(curated, "company"),
        order_by_salary_desc("company"),
        limit,
        "pay_rank",
    )


def salary_by_company(curated: DataFrame) -> DataFrame:
    """Aggregate posting count and mean, minimum and maximum salary by company."""
    return curated.groupBy("company").agg(
        *count_and_mean(),
        F.min(SALARY).alias("min_salary"),
        F.max(SALARY).alias("max_salary")
    )


def salary_by_remote(curated: DataFrame) -> DataFrame:
    """Aggregate posting count and mean salary by remote status."""
    return curated.groupBy("is_remote").agg(*count_and_mean())
