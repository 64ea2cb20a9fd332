"""Row predicates as Spark column expressions.

All of them are built from native functions (``contains``, ``lower``,
``rlike``, ``isin``), so they stay inside whole-stage code generation and
simple ones reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subsight.params import (
    CHARGE_SUCCESS, GOOD_ORDER_STATUSES, INTERNAL_EMAIL_DOMAIN, NO_MAIL_MARKER,
    ORDER_STATUS_SETS,
)

TIERS = ("basic", "standard", "strict")

# A name that is exactly one ASCII digit, nothing before or after (``\z``
# rather than ``$``, which would also accept a trailing newline).
SINGLE_DIGIT = r"\A[0-9]\z"


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def valid_customer(tier: str = "basic", internal_domain: str = INTERNAL_EMAIL_DOMAIN,
                   email: str = "email", firstname: str = "firstname",
                   lastname: str = "lastname") -> Column:
    """True for real customer accounts, never NULL.

    basic: e-mail has '@' and not the internal staff domain, and neither
    lower-cased name contains 'test'. standard: basic and not a 'no-mail'
    placeholder address. strict: standard, no '-' or '.' in either name,
    neither name is exactly one digit, and a first name is present.
    A NULL in any tested value makes the result false.
    """
    if tier not in TIERS:
        raise ValueError(f"tier must be one of {TIERS}")
    e, fn, ln = F.col(email), F.col(firstname), F.col(lastname)
    lfn, lln = F.lower(fn), F.lower(ln)
    cond = (e.contains("@") & ~e.contains(internal_domain)
            & ~lfn.contains("test") & ~lln.contains("test"))
    if tier in ("standard", "strict"):
        cond = cond & ~e.contains(NO_MAIL_MARKER)
    if tier == "strict":
        cond = (cond & ~lfn.contains("-") & ~lfn.contains(".")
                & ~lln.contains("-") & ~lln.contains(".")
                & ~fn.rlike(SINGLE_DIGIT) & ~ln.rlike(SINGLE_DIGIT)
                & fn.isNotNull())
    return _false_if_null(cond)


def good_order(status: str = "status", status_set: str | tuple[str, ...] = "five") -> Column:
    """Order status is in the good set (exact, case-sensitive; NULL fails)."""
    values = ORDER_STATUS_SETS[status_set] if isinstance(status_set, str) else status_set
    return _false_if_null(F.col(status).isin(*values))


def successful_charge(status: str = "status") -> Column:
    return _false_if_null(F.col(status) == F.lit(CHARGE_SUCCESS))


def tag_contains(word: str, tags: str = "tags", case_sensitive: bool = True) -> Column:
    """Substring test on the free-text tags; NULL tags give NULL (neither true
    nor false), so callers keep SQL's three-valued logic."""
    t = F.col(tags)
    return t.contains(word) if case_sensitive else F.lower(t).contains(word)


GOOD = GOOD_ORDER_STATUSES
