"""Small synthetic input tables with a high proportion of edge cases.

Keys have low cardinality, so they repeat and collide; timestamps fall on day boundaries; a third
of the rows share one skewed key; and many values are null, mistyped or deliberately corrupted.
"""

import json
import random
from datetime import date, timedelta

from sendtally import schemas
from tests.support import at

IDS = [f"c{n}" for n in range(40)]
DAYS = [
    date(2022, 3, 12),
    date(2022, 5, 30),
    date(2022, 6, 1),
    date(2022, 6, 2),
    date(2022, 6, 7),
]
SOURCES = ["app", "app", "app", "mail", "App ", "", None]
MEDIUMS = ["push", "push", "push", "email", "", None]
LINKS = ["sale_a", "sale_a", "sale_b", "sale_a,sale_b", "봄🎁", "", None]
MISSPELLED_LINKS = ["Sale_A", "sal_a", " sale_c", "봄🎂", "far_off_key"]
VARIATIONS = [
    "sale_a",
    "sale_b",
    "Variant 1",
    "Control Group",
    "control group",
    "",
    None,
]
CHANNELS = [
    "ios_push",
    "android_push",
    "email",
    "webhook",
    "trigger_in_app_message",
    "sms",
]
NAME_PREFIXES = [
    "220601_",
    "220601_",
    "220312_",
    "220602_",
    "220631_",
    "２２０６０１_",
    "2206011_",
    "always_",
]
NAME_LABELS = ["sale", 'the "big" 5$off', "\nsale", "été\r", ""]
NAME_SUFFIXES = [
    "$app$push$sale_a,sale_b",
    "$app$push$sale_a",
    "$mail$email$봄🎁, x",
    "$app$$",
    "$app$push",
]
TAGS = [None, [], ["Promo"], [" promo ", None, "a,b"], ["É", ""]]
METRIC_VALUES = [3, 7, 12, 40, "5", "2.9", 2.7, -1.5, 1e3, 0.5, 0, "0", None, "n/a", ""]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<p>",
    "[]",
    "null",
    '{"message": 1}',
    '{"data": []} x',
    "{'a': 1}",
]
BAD_REQUEST_DAYS = ["2022-6-1", "2022-02-30"]
BAD_SESSION_DAYS = ["2022-06-01", "20220631", "2022061", "", None]
TIMESTAMP_STRINGS = [
    "2022-05-30T15:00:00Z",
    "2022-05-30T15:00:00.250Z",
    "2022-05-31T00:00:00+09:00",
    "2022-05-31T15:00:00Z",
    "2022-05-31T16:00:00+09:00",
    "2022-06-01T10:00:00",
    "2022-06-01T14:59:59-02:00",
    "2022-06-01T15:00:00+00:00",
    "2022-06-03T01:02:03Z",
    "2022-13-40T10:00:00Z",
    "None",
    None,
]
TIMESTAMPS = [
    None,
    *(
        at(f"{day}T{time_of_day}")
        for day in DAYS
        for time_of_day in ("14:59:59", "15:00:00")
    ),
]


class _RowFactory(random.Random):
    def id(self):
        return self.choice(
            [IDS[0], self.choice(IDS), self.choice([*IDS, "", None, None])]
        )

    def name(self):
        campaign_name = (
            self.choice(NAME_PREFIXES)
            + self.choice(NAME_LABELS)
            + self.choice(NAME_SUFFIXES)
        )
        return self.choice([campaign_name] * 8 + ["", None])

    def sparse(self, fields):
        return {key: value for key, value in fields.items() if self.random() < 0.93}

    def body(self, document, malformed_rate=0.15):
        json_text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        if self.random() < malformed_rate:
            return self.choice(
                [*MALFORMED_BODIES, json_text[:-1], json_text[: len(json_text) // 2]]
            )
        return json_text

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def campaign(self, edit_times):
        return {
            "id": self.id(),
            "name": self.name(),
            "tags": self.choice(TAGS),
            "last_edited": self.choice(edit_times),
            "is_api_campaign": self.choice([True, False, None]),
        }

    def page(self):
        records = [
            self.sparse(self.campaign(TIMESTAMP_STRINGS))
            for _ in range(self.randrange(9))
        ]
        return self.body({"campaigns": records, "message": "success"})

    def detail(self):
        fields = {
            "name": self.name(),
            "last_sent": self.choice(TIMESTAMP_STRINGS),
            "updated_at": self.choice(TIMESTAMP_STRINGS),
            "channels": self.sample(CHANNELS, self.choice([0, 1, 1, 2, 2, 3])),
            "messages": self.choice(
                [{}, {"a": {}}, {"a": 1, "b": [2]}, [], [{}, 1, None], "[]"]
            ),
            "archived": self.choice([True, False, None]),
            "draft": False,
            "conversion_behaviors": [{"type": "purchase"}],
            "message": "success",
            self.choice(["priority", "Draft", "é"]): self.choice([1, "high", None]),
        }
        return self.body(self.sparse(fields))

    def metrics(self, *metric_names):
        return self.sparse(
            {name: self.choice(METRIC_VALUES) for name in (*metric_names, "revenue")}
        )

    def variation(self):
        identifiers = {
            "variation_name": self.choice(VARIATIONS),
            "variation_api_id": self.choice("vw"),
        }
        counters = (
            schemas.PUSH_COUNTERS + schemas.CHANNEL_COUNTERS + schemas.OUTCOME_COUNTERS
        )
        return self.sparse(identifiers) | self.metrics(*counters)

    def point(self):
        num_channels = self.choice([0, 1, 1, 1, 1, 1, 2, 2, 2, 3, 3])
        channels = self.sample(
            CHANNELS if num_channels == 1 else CHANNELS[:3], num_channels
        )
        variation_counts = self.choices([0, 1, 1, 2, 2, 3], k=num_channels)
        messages = {
            channel: [self.variation() for _ in range(n)]
            for channel, n in zip(channels, variation_counts)
        }
        return {"messages": messages} | self.metrics(*schemas.OUTCOME_COUNTERS)

    def series(self, request_id):
        day = self.choice(DAYS).isoformat()
        points = [self.point() for _ in range(self.choice([0, 1, 1, 1, 1, 2]))]
        return {
            "request_id": request_id,
            "campaign_id": self.id() or "",
            "ending_at": self.choice(
                [day] * 6 + [f"{day}T15:00:00"] * 2 + BAD_REQUEST_DAYS
            ),
            "fetched_at": self.choice(TIMESTAMPS[1:]),
            "body": self.body({"data": points}),
        }

    def figures(self, schema):
        row = {}
        for field in schema:
            if field.dataType == schemas.PUSH:
                row[field.name] = self.choice(
                    [None, self.figures(schemas.PUSH) | {"bounces": 1}]
                )
            elif field.dataType == schemas.LONG:
                row[field.name] = self.choice([None, 0, -2, 1, 5, 80])
            elif field.dataType == schemas.DOUBLE:
                row[field.name] = self.choice([None, -3.75, 0.5, 120.25])
        return row

    def stored_row(self, schema):
        return self.figures(schema) | {
            "date": self.choice([*DAYS, None]),
            "id": self.id(),
            "channel": self.choice([*CHANNELS, None]),
            "original_name": self.choice(["first", "first", "second", None]),
            "utm_campaign_source": self.choice(SOURCES),
            "utm_campaign_medium": self.choice(MEDIUMS),
            "utm_campaign_name": self.choice(LINKS),
            "variation_name": self.choice(VARIATIONS),
        }

    def session(self, session_id):
        visit_start = self.choice(TIMESTAMPS[1:]) + timedelta(
            days=self.choice([0, 0, 1, 30, -30, -4000])
        )
        day = self.choice(DAYS) + timedelta(days=self.choice([0, 0, 0, 1, 6, 7]))
        utm_campaign = self.choice(LINKS * 3 + MISSPELLED_LINKS)
        traffic_source = {
            "source": self.choice(SOURCES),
            "medium": self.choice(MEDIUMS),
            "campaign": utm_campaign,
        }
        return {
            "session_id": session_id,
            "visitor_id": self.choice([7, self.randrange(30), self.randrange(40)]),
            "visit_start": visit_start,
            "date": self.choice([f"{day:%Y%m%d}"] * 20 + BAD_SESSION_DAYS),
            "traffic_source": self.choice([traffic_source] * 15 + [None]),
            "totals": self.choice(
                [self.figures(schemas.SESSIONS["totals"].dataType)] * 9 + [None]
            ),
            "exported_at": visit_start + timedelta(hours=self.choice([1, 24, 25])),
        }

    def sale(self):
        return self.figures(schemas.SALES) | {
            "date": self.choice([*DAYS, None]),
            "chnl_no": self.choice(SOURCES),
            "chnl_detail_no_num": self.choice(LINKS),
        }


def _make_response_row(request_id, body, **request_params):
    return {
        "request_id": request_id,
        "fetched_at": TIMESTAMPS[1],
        "body": body,
        **request_params,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    factory = _RowFactory(seed)
    campaigns = [factory.campaign(TIMESTAMPS) for _ in range(90)]
    fact_rows = [factory.stored_row(schemas.FACTS) for _ in range(250)]
    report_rows = [factory.stored_row(schemas.REPORT) for _ in range(80)] + fact_rows[
        :40
    ]
    campaign_details = [
        {
            "id": factory.id(),
            "last_sent": factory.choice(TIMESTAMPS),
            "updated_at": factory.choice(TIMESTAMPS),
        }
        for _ in range(40)
    ]
    edit_metadata = {"received_at": TIMESTAMPS[1]}
    edits = [
        factory.campaign(TIMESTAMPS) | edit_metadata | {"edit_id": n} for n in range(90)
    ]
    return {
        "list_pages": [
            _make_response_row(
                n, factory.page(), listing_id=n % 9, page=factory.randrange(4)
            )
            for n in range(90)
        ],
        "detail_responses": [
            _make_response_row(
                n, factory.detail(), campaign_id=f"c{factory.randrange(60)}"
            )
            for n in range(150)
        ],
        "series_responses": factory.with_copies(
            [factory.series(n) for n in range(500)]
        ),
        "campaigns": factory.with_copies(
            [row for row in campaigns if row["id"] not in IDS[-6:]]
        ),
        "campaign_edits": factory.with_copies(edits),
        "campaign_details": factory.with_copies(campaign_details),
        "campaign_analytics": factory.with_copies(fact_rows),
        "stored_report": factory.with_copies(report_rows),
        "web_sessions": factory.with_copies([factory.session(n) for n in range(900)]),
        "bi_conversions": factory.with_copies([factory.sale() for _ in range(120)]),
    }
