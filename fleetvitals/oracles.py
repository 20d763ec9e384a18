"""DuckDB SQL stating what each read-only query returns, gathered from the operator modules.

Each statement sits beside the operator it describes and runs over the warehouse tables
registered as views under their names (``cwv_monthly``, ``origins``, ``device_summary``,
``registry_drop``, ``query_jobs``). The tests compare every query with its statement.
"""

from __future__ import annotations

from fleetvitals.operators import extract, fleet, history, quality, registry, sites, usage


def all_sql() -> dict[str, str]:
    return {
        "attribute_drift": sites.ATTRIBUTE_DRIFT_SQL,
        "audit_registry": registry.AUDIT_REGISTRY_SQL,
        "backfill_plan": extract.BACKFILL_PLAN_SQL,
        "brand_pass_rate_trend": fleet.BRAND_PASS_RATE_TREND_SQL,
        "check_coverage": quality.CHECK_COVERAGE_SQL,
        "check_distributions": quality.CHECK_DISTRIBUTIONS_SQL,
        "check_months": quality.CHECK_MONTHS_SQL,
        "check_nulls": quality.CHECK_NULLS_SQL,
        "check_registry": quality.CHECK_REGISTRY_SQL,
        "classify_vitals": fleet.CLASSIFY_VITALS_SQL,
        "coverage_summary": fleet.COVERAGE_SUMMARY_SQL,
        "daily_scan_cost": usage.DAILY_SCAN_COST_SQL,
        "duplicate_fact_keys": quality.DUPLICATE_FACT_KEYS_SQL,
        "extraction_summary": extract.EXTRACTION_SUMMARY_SQL,
        "failing_streaks": history.FAILING_STREAKS_SQL,
        "fleet_distribution": fleet.FLEET_DISTRIBUTION_SQL,
        "fleet_vs_public": fleet.FLEET_VS_PUBLIC_SQL,
        "latest_month": extract.LATEST_MONTH_SQL,
        "missing_months": extract.MISSING_MONTHS_SQL,
        "month_row_count": extract.MONTH_ROW_COUNT_SQL,
        "p75_trend": fleet.P75_TREND_SQL,
        "pass_rate_trend": fleet.PASS_RATE_TREND_SQL,
        "pass_rates": fleet.PASS_RATES_SQL,
        "pass_rates_by_brand": fleet.PASS_RATES_BY_BRAND_SQL,
        "pass_rates_by_device": fleet.PASS_RATES_BY_DEVICE_SQL,
        "pass_rates_by_group": fleet.PASS_RATES_BY_GROUP_SQL,
        "pass_rates_by_region": fleet.PASS_RATES_BY_REGION_SQL,
        "pending_months": extract.PENDING_MONTHS_SQL,
        "registry_rejects": registry.REGISTRY_REJECTS_SQL,
        "site_device_breakdown": sites.SITE_DEVICE_BREAKDOWN_SQL,
        "site_distribution_trend": sites.SITE_DISTRIBUTION_TREND_SQL,
        "site_info": sites.SITE_INFO_SQL,
        "site_navigation": sites.SITE_NAVIGATION_SQL,
        "site_pass_fail": fleet.SITE_PASS_FAIL_SQL,
        "site_pass_fail_by_brand": fleet.SITE_PASS_FAIL_BY_BRAND_SQL,
        "site_pass_fail_trend": fleet.SITE_PASS_FAIL_TREND_SQL,
        "site_status": sites.SITE_STATUS_SQL,
        "site_trend": sites.SITE_TREND_SQL,
        "sites_with_navigation": sites.SITES_WITH_NAVIGATION_SQL,
        "sites_without_data": sites.SITES_WITHOUT_DATA_SQL,
        "source_match_rate": extract.SOURCE_MATCH_RATE_SQL,
        "validation_report": quality.VALIDATION_REPORT_SQL,
        "version_upgrade_effect": history.VERSION_UPGRADE_EFFECT_SQL,
        "worst_sites": fleet.WORST_SITES_SQL,
    }
