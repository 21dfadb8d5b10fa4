"""Check that the physical plans of the main pipeline steps scale to a large cluster."""

import re

import pytest

from billherald.operators.privacy import with_ban_hash
from billherald.operators.suppression import flag_suppressed
from billherald.plans.campaigns import (
    CREDIT_CAMPAIGN,
    EXPIRY_CAMPAIGN,
    STANDARD_CAMPAIGNS,
)
from billherald.queries.example import HASH_KEY, RUN, accepted_items
from billherald.sources.exports import filter_exports, parse_csv_lines
from billherald.sources.warehouse import Warehouse
from tests.support import get_physical_plan, session_settings

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "Cartesian|NestedLoop|EvalPython|SinglePartition|BroadcastExchange"
)


@pytest.fixture
def warehouse(spark, data_root):
    """Yield the sample warehouse with automatic broadcast joins disabled to simulate large tables."""
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "999",
        },
    ):
        yield Warehouse(spark, f"{data_root}/sf0.001")


@pytest.mark.parametrize(
    "campaign", STANDARD_CAMPAIGNS, ids=lambda campaign: campaign.campaign_id
)
def test_audience_and_payload_plans_avoid_unscalable_operators(warehouse, campaign):
    messages = campaign.messages(
        accepted_items(warehouse.spark, warehouse.location, campaign.campaign_id)
    )
    for df in (campaign.candidates(warehouse, RUN).nested(), messages):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(df))


def test_date_and_billing_system_filters_are_pushed_down(warehouse):
    credit_plan = get_physical_plan(
        CREDIT_CAMPAIGN.candidates(warehouse, RUN).nested(), "formatted"
    )
    assert (
        "GreaterThanOrEqual(added_date,2026-09-02)" in credit_plan
        and "EqualTo(bill_sys_geo_id,2)" in credit_plan
    )
    assert "statements" not in credit_plan
    assert (
        "struct<line_id:bigint,promo_id:string,status_cd:string,deleted_ind:string>"
        in credit_plan
    )
    expiry_plan = get_physical_plan(
        EXPIRY_CAMPAIGN.candidates(warehouse, RUN).nested(), "formatted"
    )
    assert "LessThan(load_ts,2026-09-05T00:00)" in expiry_plan


def test_candidates_are_parsed_once_regardless_of_filters(warehouse):
    messages = EXPIRY_CAMPAIGN.messages(
        accepted_items(warehouse.spark, warehouse.location, EXPIRY_CAMPAIGN.campaign_id)
    )
    assert get_physical_plan(messages).count("parseJson") == 1
    lines = filter_exports(warehouse.table("candidate_exports"), EXPIRY_CAMPAIGN.layout)
    assert (
        get_physical_plan(
            parse_csv_lines(lines, EXPIRY_CAMPAIGN.layout).filter("problem IS NULL")
        ).count("from_csv")
        == 1
    )


def test_suppression_avoids_range_and_cartesian_joins(warehouse):
    flagged_df = flag_suppressed(
        with_ban_hash(warehouse.table("work_items"), HASH_KEY),
        warehouse.table("contact_history"),
    )
    plan = get_physical_plan(flagged_df, "formatted")
    assert set(re.findall("Join condition: (.*)", plan)) == {
        "None"
    } and not UNSCALABLE_OPERATOR_PATTERN.search(plan)
