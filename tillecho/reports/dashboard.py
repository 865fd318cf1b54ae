"""Dashboard reports, all derived from the two fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillecho.folders import checkpoint
from tillecho.reports import brands, correlation, daily, sales


def dashboard_tables(lines: DataFrame, facts: DataFrame) -> dict[str, DataFrame]:
    """Build small aggregate tables, keyed by name, for a BI tool to query instead of the fact tables."""
    days = checkpoint(daily.daily_dashboard(lines, facts))
    return {
        "days": correlation.to_date(days),
        "correlation": correlation.overall(days),
        "correlation_checks": correlation.robust_correlations(days),
        "months": daily.monthly_totals(lines, facts),
        "sales": sales.rollup_totals(lines),
        "discounts": sales.margin_by_discount(lines),
        "brands": brands.brand_scorecard(facts),
        "brand_spikes": brands.complaint_spikes(facts),
        "hours": brands.tweets_by_weekday_hour(facts),
    }
