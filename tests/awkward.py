"""Small synthetic source tables with frequent nulls, duplicates, dangling foreign keys, ties and boundary times."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from meterhouse.defaults import AUTOMATION_CAPABILITIES, SEGMENT_PERMISSIONS
from meterhouse.sources.schemas import LOCAL_SALES
from tests.support import (
    fact,
    make_integration,
    link,
    organization,
    rate,
    segment,
    make_version,
)

EDGE_CASE_NAMES = [
    None,
    "",
    "  padded  ",
    "Comma, Inc.",
    'The "Quoted" One',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#Café 商店 🌿",
    "#Cafe 商店 🌿",
    "long " * 700,
    "long " * 350 + "x" + "long " * 350,
]
ORGANIZATION_IDS = range(1, 25)
# Two date ranges a year apart, each spanning a month boundary, plus dates just outside the billing history.
FACT_DAYS = [
    *(
        date(year, 1, 10) + timedelta(days=offset)
        for year in (2023, 2024)
        for offset in range(55)
    ),
    *(
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2023, 7, 1),
        date(2024, 3, 31),
        date(2024, 4, 1),
    ),
]


class RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases or [None]) if self.random() < 0.12 else default

    def id_of(self, ids):
        """Pick a random id, skewed to the first a third of the time; occasionally return a null or unknown id."""
        return self.mostly(
            ids[0] if self.random() < 1 / 3 else self.choice(ids), None, 9999
        )

    def moment(self, month_offset=0, num_months=18):
        """Return a random timestamp from November 2022 onward, often on or near a month or day boundary."""
        year, month = divmod(
            2022 * 12 + 10 + month_offset + self.randrange(num_months), 12
        )
        midnight = datetime(year, month + 1, self.choice([1, 1, 2, 4, 5, 15]))
        return midnight + timedelta(
            seconds=self.choice([0, 0, 0, -1, -0.5, 1e-6, 1800, 3600.5, 50_000])
        )

    def update(self):
        return self.mostly(self.moment(13, 5), None, datetime(2021, 5, 1))

    def with_repeats(self, rows):
        with_duplicates = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(with_duplicates)
        return with_duplicates


def generate_edge_case_tables(seed=7):
    rng = RandomDataGenerator(seed)
    tables = (
        _generate_tenant_tables(rng)
        | _generate_product_tables(rng)
        | _generate_advertising_tables(rng)
        | _generate_spend_tables(rng)
        | _generate_resource_tables(rng)
    )
    return tables | {
        name: tables[name] + rows for name, rows in _build_late_agency_tables().items()
    }


def _build_late_agency_tables():
    """Build a case the random data misses: an agency that starts late, has a credit-only day and two cap breaches."""
    costs = {"2023-05-10": 40, "2023-05-11": -15, "2023-08-01": 70}
    return {
        "organizations": [organization(26, asin_cap=0), organization(27, agency_id=26)],
        "account_integrations": [make_integration(250, 26), make_integration(251, 27)],
        "integration_profiles": [link(250, 330), link(251, 330)],
        "campaigns": [{"id": 430, "profile_id": 330}],
        "campaign_facts": [fact(430, day, None, cost) for day, cost in costs.items()],
        "currency_conversions": [rate(day) for day in costs],
        "segments": [segment(150, 26)],
        "segment_versions": [
            make_version(700, 150, 200, "2024-01-10", "2024-01-20"),
            make_version(701, 150, 201, "2024-03-01"),
        ],
    }


def _generate_tenant_tables(rng):
    agency_by_org = {
        2: 1,
        3: 1,
        4: 3,
        5: 4,
        6: 5,
        7: 7,
        8: 9,
        9: 10,
        10: 8,
        11: 8,
        12: 9999,
        13: 12,
    }
    caps = (
        "asin_cap",
        "sov_keyword_cap",
        "ad_account_cap",
        "dashboard_cap",
        "user_cap",
    )
    organizations = [
        organization(
            id,
            name=EDGE_CASE_NAMES[id % len(EDGE_CASE_NAMES)],
            salesforce_id=rng.choice(
                [None, "", "crm-a", "crm-A", f"crm-{id}", f"crm-{id}"]
            ),
            agency_id=agency_by_org.get(id),
            enabled=rng.mostly(True, False, None),
            locked=rng.mostly(0, 1, 1, None, 2),
            created_date=rng.choice(
                [datetime(2021, 1, 1), datetime(2021, 1, 1), rng.update()]
            ),
            **{cap: rng.choice([None, 0, 1, 3, 20]) for cap in caps},
        )
        for id in ORGANIZATION_IDS
    ]
    grants = [
        {
            "holder_id": rng.id_of(ORGANIZATION_IDS),
            "holder_type": rng.choice(["organization", "group"]),
            "permission_id": rng.mostly(1, 2, None),
            "codename": rng.mostly(
                SEGMENT_PERMISSIONS[0], SEGMENT_PERMISSIONS[0].upper(), None
            ),
        }
        for _ in range(25)
    ]
    return {
        "organizations": [*organizations, organization(25)],
        "permission_grants": rng.with_repeats(grants),
    }


def _generate_product_tables(rng):
    segment_ids = range(100, 140)
    segments = [
        segment(100, 2, legacy_segment_id=1),
        segment(101, 3),
        segment(140, 4, legacy_segment_id=2),
    ] + [
        segment(
            id,
            rng.id_of(ORGANIZATION_IDS),
            enabled=rng.mostly(1, 0, None),
            is_demo=rng.mostly(0, 1, None),
            legacy_segment_id=rng.choice([None, None, id]),
        )
        for id in segment_ids[2:]
    ]
    versions = [
        {
            "version_id": rng.mostly(version_id, 1, 2, 3),
            "segment_id": rng.id_of(segment_ids),
            "product_id": rng.mostly(rng.randrange(90), 0),
            "created_at": rng.mostly(rng.moment(0, 14), None, rng.moment(14, 4)),
            "inactive_at": rng.choice([None, None, rng.moment(2, 16)]),
            "paused_at": rng.mostly(None, rng.moment()),
        }
        for version_id in range(400)
    ]
    # Null keys affect all tenants, so limit them to a few periods.
    null_key_versions = [
        make_version(500, 101, None, "2023-01-20", inactive="2023-02-10"),
        make_version(
            501, 101, None, "2023-12-01", inactive="2024-04-10", paused="2024-02-27"
        ),
        make_version(None, 140, 1, "2023-06-10", inactive="2023-06-20"),
        make_version(None, 101, 91, "2023-01-01"),
    ]
    similar_catalogs = [
        make_version(600 + product, 141 + n, product, "2023-09-01")
        for n in (0, 1)
        for product in range(80 + n, 94)
    ]
    return {
        "segments": [*segments, segment(141, 30), segment(142, 31)],
        "segment_versions": rng.with_repeats(
            versions + null_key_versions + similar_catalogs
        ),
    }


def _generate_advertising_tables(rng):
    integration_ids = range(200, 240)
    profile_ids = range(300, 320)
    links = [
        {
            "account_integration_id": rng.id_of(integration_ids),
            "profile_id": rng.id_of(profile_ids),
            "status": rng.mostly("active", "Active", "revoked", None),
            "selected_status": rng.mostly("active", "inactive", None),
            "updated_at": rng.update(),
        }
        for _ in range(110)
    ]
    advertiser_id_lists = [None, [], [None], [1, 1, 2], [2, None, 3], [4, 5]]
    return {
        "account_integrations": [
            {
                "id": id,
                "organization_id": rng.id_of(ORGANIZATION_IDS),
                "active_int": rng.mostly(1, 0, None),
                "updated_at": rng.update(),
            }
            for id in integration_ids
        ],
        "integration_profiles": rng.with_repeats(links),
        "ad_profiles": [
            {
                "id": id,
                "country_code": rng.choice(["US", "us", "DE", None]),
                "dsp_advertiser_ids": rng.choice([*advertiser_id_lists, [id, id]]),
            }
            for id in profile_ids[:-2]
        ],
        "campaigns": [
            {"id": id, "profile_id": rng.id_of(profile_ids)} for id in range(400, 420)
        ],
    }


def _generate_spend_tables(rng):
    def random_amount():
        return rng.mostly(
            Decimal(rng.randrange(90_000)) / 100,
            None,
            Decimal(0),
            Decimal("-700.01"),
            Decimal(25_000),
        )

    def random_fact(report_date):
        load_date = report_date + timedelta(days=rng.choice([1, 1, 1, 0, -1, 2, 45]))
        return {
            "campaign_id": rng.id_of(range(400, 420)),
            "report_date": rng.mostly(report_date),
            "ad_group_id": rng.mostly(1, 2, None),
            "currency_code_id": rng.mostly(
                rng.choice(["USD", "EUR"]), "usd", "USD ", "USD\n", "JPY", "", None
            ),
            LOCAL_SALES: random_amount(),
            "cost": random_amount(),
            "loaded_at": datetime.combine(
                load_date, rng.choice([time(0), time(6), time(5, 59, 59, 999_999)])
            ),
        }

    rates = [
        {
            "rate_date": rng.mostly(rate_date, None, FACT_DAYS[3], FACT_DAYS[60]),
            "from_currency_id": currency,
            "to_currency_id": rng.mostly("USD", "USD", "GBP", None),
            "rate": rng.mostly(Decimal(rng.randrange(90_000_000, 130_000_000)) / 10**8),
        }
        for rate_date in FACT_DAYS
        for currency in ("USD", "EUR", None)
    ]
    return {
        "campaign_facts": rng.with_repeats(
            [random_fact(report_date) for report_date in FACT_DAYS for _ in range(14)]
        ),
        "currency_conversions": rng.with_repeats(rates),
    }


def _generate_resource_tables(rng):
    subscriptions = [
        {
            "organization_id": rng.id_of(ORGANIZATION_IDS),
            "keyword_id": rng.id_of(range(40)),
            "subscription_state": rng.choice(
                ["enabled"] * 6 + ["Enabled", "paused", "", None]
            ),
            "updated_date": rng.update(),
            "platform_managed": rng.choice([False, False, True, None]),
        }
        for _ in range(400)
    ]
    resources = [
        {
            "organization_id": rng.id_of(ORGANIZATION_IDS),
            "kind": rng.choice(
                ["automation_task"] * 3
                + ["member", "dashboard", "rulebook", "seller_account", "other"]
            ),
            "updated_at": rng.update(),
            "enabled_int": rng.mostly(1, 0, None),
            "capability_id": rng.choice(
                [*AUTOMATION_CAPABILITIES, "Budget_Pacing", None]
            ),
            "seller_account": rng.mostly(
                {
                    "integration_type": rng.choice(
                        ["seller_central", "vendor_central", "sandbox", None]
                    ),
                    "country": rng.choice(["US", "DE", None]),
                    "region": rng.choice(["NA", None]),
                }
            ),
        }
        for _ in range(700)
    ]
    return {
        "keyword_subscriptions": rng.with_repeats(subscriptions),
        "org_resources": rng.with_repeats(resources),
    }
