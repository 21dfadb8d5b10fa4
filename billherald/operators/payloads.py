"""JSON event payloads for the notification service, built with Spark's native JSON serializer."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from billherald.functions.messages import EMAIL, derive_id
from billherald.functions.text import empty_to_null
from billherald.operators.content import (
    bill_impact,
    bill_months,
    with_displayed_credits,
    promo_list,
)
from billherald.settings import MessageSettings

# Map the fields of displayed credits and promotions to the service's JSON keys.
CREDIT_KEYS = {
    "sequence": "sequence",
    "credit_type": "creditType",
    "credit_name": "creditName",
    "credit_amount": "creditAmount",
    "line_last4": "lineLast4",
    "posting_date": "postingDate",
}
PROMOTION_KEYS = {
    "sequence": "sequence",
    "promo_type": "promoType",
    "promo_name": "promoName",
    "promo_amount": "promoAmount",
    "line_last4": "lineLast4",
}


def _to_nested_column(shape: Any) -> Column:
    """Convert nested dicts and lists of columns and literals into a single column of structs and arrays."""
    if isinstance(shape, Mapping):
        return struct(
            *(_to_nested_column(value).alias(key) for key, value in shape.items())
        )
    if isinstance(shape, list):
        return array(*map(_to_nested_column, shape))
    return lit(shape)


def _rename_entry_fields(array_col: str, keys: Mapping[str, str]) -> Column:
    return transform(
        array_col,
        lambda entry: _to_nested_column(
            {key: entry[name] for name, key in keys.items()}
        ),
    )


def _attribute_list(schema: StructType) -> Column:
    """Convert the ``attributes`` struct column to an array of name/value pairs.

    A Spark array cannot mix strings, numbers and arrays, so each entry has one ``value`` field per
    data type. All but one of these are null and are omitted from the JSON.
    """
    data_types = list(dict.fromkeys(field.dataType for field in schema))

    def build_entry_sql(field: StructField) -> str:
        values = (
            f"attributes.`{field.name}`" if data_type == field.dataType else "NULL"
            for data_type in data_types
        )
        value_fields = ", ".join(f"{value} AS value" for value in values)
        return f"struct('{field.name}' AS name, {value_fields})"

    return expr(f"array({', '.join(map(build_entry_sql, schema))})")


def platform_name(settings: MessageSettings) -> Column:
    """Return the web portal that a message links to, falling back to the default platform."""
    return coalesce(
        empty_to_null("candidate.platform_handler"), lit(settings.default_platform)
    )


def template_id(settings: MessageSettings) -> Column:
    """Return the template ID for each message's channel."""
    return when(col("moc") == EMAIL, settings.email_template).otherwise(
        settings.sms_template
    )


def format_yes_no(flag_col: str) -> Column:
    """Format a boolean column as the ``Y`` or ``N`` that the service expects."""
    return when(col(flag_col), "Y").otherwise("N")


def with_payload(
    messages: DataFrame,
    settings: MessageSettings,
    attributes: Mapping[str, Column],
    platform: Column | None = None,
    header: Mapping[str, Any] | None = None,
    sms_contact: Mapping[str, Any] | None = None,
    sms_attributes_on_recipient: bool = False,
) -> DataFrame:
    """Add a JSON ``payload`` to each row from :func:`~billherald.operators.content.fan_out_channels`.

    The attribute list starts with the customer's name, platform, registration flag and masked account number,
    followed by ``attributes``. ``header`` and ``sms_contact`` add or override fields in their respective blocks.
    Null fields, such as the other channel's block, are omitted from the JSON.
    """
    moc = col("moc")
    is_email = moc == EMAIL
    all_attributes = {
        "customerFirstName": col("first_name"),
        "customerPlatform": platform_name(settings) if platform is None else platform,
        "onlineRegistered": format_yes_no("online_registered"),
        "banLast4": col("ban_last4"),
        **attributes,
    }
    enriched_messages = messages.withColumn(
        "attributes", _to_nested_column(all_attributes)
    )
    attribute_list = _attribute_list(enriched_messages.schema["attributes"].dataType)
    attributes_on_recipient = ~is_email & lit(sms_attributes_on_recipient)
    email = {
        "subject": settings.subject,
        "address": {
            "to": [{"name": col("first_name"), "address": col("address")}],
            "cc": [],
            "bcc": [],
            "from": {"name": settings.sender_name, "address": settings.sender_address},
            "replyTo": {"address": settings.reply_to},
        },
    }
    sms = {
        "details": {
            "contactData": {
                "phoneNumber": {"number": col("address")},
                **(sms_contact or {}),
            }
        }
    }
    recipient = {
        "header": {
            "source": settings.source,
            "templateId": template_id(settings),
            "scenarioName": settings.scenario,
            "transactionId": col("transaction_id"),
            **(header or {}),
        },
        "notificationOption": [{"moc": moc}],
        "emaildata": when(is_email, _to_nested_column(email)),
        "smsData": when(~is_email, _to_nested_column(sms)),
        "attribData": when(attributes_on_recipient, attribute_list),
    }
    event = {
        "recipientData": [recipient],
        "attribData": when(~attributes_on_recipient, attribute_list),
    }
    payload = to_json(_to_nested_column({"event": event}), {"ignoreNullFields": "true"})
    return enriched_messages.withColumn("payload", payload).drop("attributes")


def credit_payloads(messages: DataFrame, settings: MessageSettings) -> DataFrame:
    """Add the email or SMS ``payload`` that notifies an account of its pending credits."""
    header = {
        "scenarioName": when(col("moc") == EMAIL, settings.scenario),
        "mechid": settings.mechid,
    }
    return with_payload(
        with_displayed_credits(messages),
        settings,
        {"credits": _rename_entry_fields("credits", CREDIT_KEYS)},
        header=header,
    )


def expiry_payloads(messages: DataFrame, settings: MessageSettings) -> DataFrame:
    """Add the email or SMS ``payload`` that notifies an account of its expiring promotions and next bill."""
    attributes = {
        "currBillDate": col("curr_bill_month"),
        "nextBillDate": col("next_bill_month"),
        "currentBillTotal": col("current_total"),
        "estimatedNextBillTotal": col("estimated_next_total"),
        "totalExpiringPromos": col("promo_count"),
        "totalExpiringAmount": col("expiring_total"),
        "promoList": _rename_entry_fields("promotions", PROMOTION_KEYS),
    }
    request_id = concat("transaction_id", lit("-req-"), derive_id("transaction_id"))
    enriched_messages = (
        messages.transform(promo_list).transform(bill_months).transform(bill_impact)
    )
    return with_payload(
        enriched_messages.withColumn("bill_month", col("next_bill_month")),
        settings,
        attributes,
        platform=lit(""),
        sms_contact={"sysId": settings.system_id, "requestId": request_id},
        sms_attributes_on_recipient=True,
    )
