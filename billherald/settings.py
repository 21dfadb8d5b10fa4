"""Campaign, message and run settings."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, datetime
from typing import Any, TypeVar

from pyspark.sql import SparkSession

PENDING_CREDITS = "PENDING_CREDITS"
PROMOTION_EXPIRY = "PROMOTION_EXPIRY"

DEFAULT_DOMAIN = "BILLING"
DEFAULT_BILLING_SYSTEM = 2
DEFAULT_WINDOW_DAYS = 30

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class MessageSettings:
    """Static text and IDs used in a campaign's payloads."""

    source: str = "billing"
    email_template: str = ""
    sms_template: str = ""
    scenario: str = ""
    subject: str = ""
    sender_name: str = "Billing"
    sender_address: str = "billing@example.com"
    reply_to: str = ""
    default_platform: str = "portal"
    mechid: str = ""
    system_id: str = "billing"


@dataclass(frozen=True)
class CampaignSettings:
    """Settings for one campaign. No candidates are selected unless ``active_flag`` is set.

    ``suppress`` excludes accounts that the campaign contacted in the last ``suppression_window_days``.
    """

    campaign_id: str
    campaign_name: str = ""
    domain_name: str = DEFAULT_DOMAIN
    active_flag: bool = False
    suppression_window_days: int = DEFAULT_WINDOW_DAYS
    suppress: bool = True
    message: MessageSettings = MessageSettings()

    def __post_init__(self) -> None:
        if self.suppression_window_days < 1:
            raise ValueError(
                "The suppression window is at least a day; set suppress to false to have none"
            )


@dataclass(frozen=True)
class Run:
    """Parameters for one run of the campaigns. The system clock is never read, so runs are reproducible.

    ``activity_date`` is the date on which credits were added and ``load_date`` the date on which
    promotion transactions were loaded. ``collapse_lookups`` deduplicates contact and platform lookups
    to one row per join key, so that a second profile does not duplicate an account's credits.
    """

    run_id: str
    now: datetime
    activity_date: date
    load_date: date
    billing_system: int = DEFAULT_BILLING_SYSTEM
    collapse_lookups: bool = False

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("The time of a run needs a time zone")


def apply_overrides(settings: Settings, overrides: Mapping[str, Any]) -> Settings:
    """Return a copy of the settings with overrides applied recursively. Null values and unknown keys are ignored."""
    changes = {}
    for field in fields(settings):
        current = getattr(settings, field.name)
        value = overrides.get(field.name)
        if value is None:
            continue
        if is_dataclass(current):
            value = apply_overrides(current, value)
        elif type(value) is not type(current):
            raise ValueError(
                f"Setting {field.name} takes {type(current).__name__}, not {value!r}"
            )
        changes[field.name] = value
    return replace(settings, **changes)


def read_settings(spark: SparkSession, path: str) -> list[dict[str, Any]]:
    """Read a settings file: a JSON array with one object per campaign."""
    return json.loads(spark.read.text(path, wholetext=True).first().value)
