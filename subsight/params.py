"""Business constants shared by the reports.

These are the literal value sets the reports were defined with: order and
charge status sets, subscription status groups, plan ids, the currency
conversion rates into the report currency and the country-code names.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

# Order statuses that count as a good (placed and not failed) order.
GOOD_ORDER_STATUSES = ("SUCCESS", "APPROVED", "AUTHORISING", "PENDING", "DISPATCHING")
# The narrower good-order set used by the outstanding-credit reports.
GOOD_ORDER_STATUSES_THREE = ("SUCCESS", "APPROVED", "DISPATCHING")
ORDER_STATUS_SETS = {"five": GOOD_ORDER_STATUSES, "three": GOOD_ORDER_STATUSES_THREE}

# Order statuses excluded from the by-status churn profile.
EXCLUDED_PROFILE_ORDER_STATUSES = ("REJECTED", "BYPASSED", "FAILURE", "INFERRED")

CHARGE_SUCCESS = "SUCCESS"

# Subscription statuses a customer still holds a live subscription in.
LIVE_SUBSCRIPTION_STATUSES = ("ACTIVE", "PAUSED", "IMMINENT", "OVERDUE", "FLAGGED",
                              "PENDING", "UPCOMING")
# Subscription statuses that are due for renewal.
RENEWABLE_SUBSCRIPTION_STATUSES = ("ACTIVE", "IMMINENT", "OVERDUE", "PENDING", "UPCOMING")

# Subscription regions of US customers are their time zones.
US_TIME_ZONE_REGIONS = ("CST", "MST", "PST", "EST")

# Plan ids of the catalogue: monthly, quarterly and biannual, each in the
# original and the vitamin edition.
PLAN_COLUMNS = (
    (13, "monthly_original"),
    (14, "monthly_vitamin"),
    (15, "quarterly_original"),
    (16, "quarterly_vitamin"),
    (17, "biannual_original"),
    (18, "biannual_vitamin"),
)

# Months between the renewals of each plan; plans that aren't listed renew monthly.
PLAN_MONTHS = {15: 3, 16: 3, 17: 6, 18: 6, 20: 12}

# Multipliers from each region's currency to the report currency.
FX_RATES = {"US": Decimal("1"), "SE": Decimal("0.12"), "UK": Decimal("1.36"),
            "EU": Decimal("1.1")}

# Shipping-country codes that are reported under their English name.
COUNTRY_NAMES = {
    "FR": "France", "FI": "Finland", "ES": "Spain", "DE": "Germany",
    "NL": "Netherlands", "BE": "Belgium", "IT": "Italy", "IE": "Ireland",
}
# Country values left out of the per-country subscriber report.
EXCLUDED_COUNTRIES = ("", "unknown", "United States")

# E-mail domain of staff accounts.
INTERNAL_EMAIL_DOMAIN = "@ourshop"
# Marker of placeholder addresses given to customers without e-mail.
NO_MAIL_MARKER = "no-mail"

# When order tags became reliable; before it, price decides trial and renewal.
TAG_CUTOVER = datetime(2022, 7, 14, 22, 42, 12, 651000, tzinfo=timezone.utc)
# Order total in minor units separating trial from full-price orders.
PRICE_SPLIT = 2000
