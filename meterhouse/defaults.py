"""Default dates and business constants for jobs. Callers can override them, and no job reads the system clock."""

from datetime import date

from meterhouse.periods import Days, Months

BILLING_START = date(2023, 1, 1)
DAILY_REPORTS_START = date(2024, 1, 1)
LAST_CLOSED_DAY = date(2024, 3, 31)

BILLING_DAYS = Days(BILLING_START, LAST_CLOSED_DAY)
BILLING_MONTHS = Months(BILLING_START, LAST_CLOSED_DAY)
REPORT_DAYS = Days(DAILY_REPORTS_START, LAST_CLOSED_DAY)
# The monthly usage report covers the period before the daily reports begin.
REPORT_MONTHS = Months(BILLING_START, date(2023, 12, 31))

BILLING_CURRENCY = "USD"

# Permission codenames that give an organization access to segments.
SEGMENT_PERMISSIONS = ("feature_manage_org_segments",)

# Automation capabilities with a dedicated column in the organization report, in column order.
AUTOMATION_CAPABILITIES = (
    "time_parting",
    "roi_optimization",
    "advanced_budget_control",
    "asin_harvesting",
    "budget_pacing",
    "keyword_harvesting",
    "sov_targeting",
)
