"""Renewal forecast boundaries, on made-up deals."""

import datetime as dt
from decimal import Decimal

from builders import deal, table

from dealgrid.operators.deals import renewal_forecast

AS_OF = dt.date(2026, 7, 1)


def test_forecast_window_includes_today_and_excludes_twelve_months_out(spark):
    rows = [
        deal(1, BACRenewalDate=AS_OF, BACMembershipTier="Standard", TCV=Decimal("10.00")),
        deal(2, BACRenewalDate=dt.date(2027, 6, 30), BACMembershipTier="VIP", TCV=Decimal("5.00")),
        deal(3, BACRenewalDate=dt.date(2027, 7, 1), BACMembershipTier="VIP"),
        deal(4, BACRenewalDate=dt.date(2026, 6, 30)),
        deal(5, BACRenewalDate=AS_OF, BACMembershipTier="Standard ", TCV=None),
        deal(6, BACRenewalDate=AS_OF, DealName="TEST renewal"),
    ]
    got = [tuple(r) for r in renewal_forecast(table(spark, "crm_deals", rows), AS_OF).collect()]
    assert got == [
        ("2026-07", "Full Member", 2, Decimal("10.00")),
        ("2027-06", "Renewal + Advisory Hours", 1, Decimal("5.00")),
    ]
