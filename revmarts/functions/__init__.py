"""Column expressions shared by every job."""

from revmarts.functions.columns import (
    SPACE_CHARS,
    cast_money,
    days_between,
    deal_outcome,
    email_key,
    latest_activity,
    month_start,
    owner_key,
    payment_email_key,
    quarter_start,
    currency_code,
    surrogate_key,
    zero_fill,
)

__all__ = [
    "SPACE_CHARS",
    "cast_money",
    "currency_code",
    "days_between",
    "deal_outcome",
    "email_key",
    "latest_activity",
    "month_start",
    "owner_key",
    "payment_email_key",
    "quarter_start",
    "surrogate_key",
    "zero_fill",
]
