"""Input row factories with defaults, so tests only specify the relevant fields."""

import json
from datetime import date

from tests.support import at

DAY = date(2022, 6, 1)
NAME = "220601_sale$app$push$A,B"
NOON = at("2022-06-01T03:00:00")


def _text(body):
    return json.dumps(body) if isinstance(body, dict) else body


def page(page_number, body, request_id=None, listing_id=1):
    """Build a list page row. If ``body`` is a list, wrap it as the page's campaign records."""
    return {
        "request_id": page_number if request_id is None else request_id,
        "listing_id": listing_id,
        "page": page_number,
        "fetched_at": NOON,
        "body": _text({"campaigns": body} if isinstance(body, list) else body),
    }


def detail(request_id, campaign_id, body):
    return dict(
        request_id=request_id,
        campaign_id=campaign_id,
        fetched_at=NOON,
        body=_text(body),
    )


def series(request_id, campaign_id, body, ending_at="2022-06-01"):
    return detail(request_id, campaign_id, body) | {"ending_at": ending_at}


def point(messages, **metrics):
    """Build a metrics response body with a single data point."""
    return {"data": [{"time": "1999-01-01", "messages": messages, **metrics}]}


def email(sent, variation_name="A"):
    return point({"email": [{"variation_name": variation_name, "sent": sent}]})


def make_fact(
    campaign_id="c", link="A", day=DAY, source="app", medium="push", **fields
):
    return {
        "date": day,
        "id": campaign_id,
        "original_name": NAME,
        "utm_campaign_source": source,
        "utm_campaign_medium": medium,
        "utm_campaign_name": link,
        **fields,
    }


def make_session(
    session_id, link="A", visitor=1, start=NOON, day="20220601", source="app", **totals
):
    """Build a web session row. Pass ``revenue`` to record a purchase of that amount."""
    if "revenue" in totals:
        totals = {
            "transactions": 1,
            "total_transaction_revenue": totals.pop("revenue"),
            **totals,
        }
    return {
        "session_id": session_id,
        "visitor_id": visitor,
        "visit_start": start,
        "date": day,
        "traffic_source": {"source": source, "medium": "push", "campaign": link},
        "totals": totals,
        "exported_at": start,
    }


def sale(revenue, link="A", day=DAY, source="app", conversion=1):
    return {
        "date": day,
        "chnl_no": source,
        "chnl_detail_no_num": link,
        "conversion": conversion,
        "conversion_revenue": revenue,
    }
