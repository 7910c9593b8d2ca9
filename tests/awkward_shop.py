"""Edge-case e-commerce dataset with boundary values, ties, nulls, duplicates and hot keys.

All rows are synthetic, including the deliberately malformed CSV lines.
"""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import START_MS, at, make_raw_event

DAY = 86_400

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "text": pa.string(),
    "real": pa.float64(),
    "time": pa.timestamp("us", "UTC"),
}
_TABLE_SCHEMAS = {
    "events_raw": "event_ts_ms long, visitorid long, event text, itemid long, transactionid long,"
    " load_timestamp time",
    "item_properties_raw": "event_ts_ms long, itemid long, property text, value text, load_timestamp time",
    "category_tree_raw": "categoryid long, parentid long, load_timestamp time",
    "landing_lines": "file_name text, line_no long, feed text, line_text text",
    "score_log": "session_id text, visitorid long, session_start time, target int, conversion_prob real,"
    " model_name text, events_so_far long, views_so_far long, addtocarts_so_far long",
    "contact_log": "contact_id long, visitorid long, contacted_at time, treatment int, outcome int",
    "offer_log": "session_id text, visitorid long, session_start time, engagement_score real,"
    " treatment int, outcome int, pred_control real, pred_treated real",
    "experiment_log": "exposure_id long, experiment text, visitorid long, exposed_at time,"
    " variant_name text, device text, outcome int",
    "bandit_log": "pull_id long, campaign text, arm text, pulled_at time, reward int",
    "intervention_log": "decision_id long, offer text, decided_at time, treatment int, cost_cents long",
    "credited_orders": "order_id long, decision_id long, booked_at time, amount_cents long",
}


def write(data_dir, rows_by_table):
    """Write every table to ``data_dir`` as Parquet; tables with no rows are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table, columns in _TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (name, _ARROW_TYPES[dtype])
                for name, dtype in map(str.split, columns.split(","))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table}.parquet"
        )
    return str(data_dir)


def tables(seed=7):
    """Generate rows for every table, keyed by table name. Most tables are shuffled."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    rows_by_table = {
        "events_raw": events,
        "item_properties_raw": _generate_properties(rng),
        "category_tree_raw": [(*edge, at(0)) for edge in _generate_category_edges()],
        "landing_lines": _generate_landing_lines(events),
        "score_log": _generate_scores(rng),
        "contact_log": _generate_contacts(rng, events),
        "offer_log": _generate_offers(rng),
        "experiment_log": _generate_exposures(rng, events),
        "bandit_log": _generate_bandit_pulls(rng),
    }
    shuffled = {
        table: rng.sample(rows, len(rows)) for table, rows in rows_by_table.items()
    }
    return shuffled | {
        "intervention_log": _generate_decisions(rng),
        "credited_orders": _generate_bookings(rng),
    }


def _generate_events(rng):
    event_gaps = [
        0,
        0,
        0.001,
        0.499,
        0.5,
        1,
        20,
        60,
        150,
        299,
        300,
        301,
        1799,
        1800,
        1800.5,
        1801,
    ]
    load_delays = [1, 1, 1, 60, 300, 3599, 3600, 3601, 5 * DAY, -DAY]
    event_types = ["view"] * 8 + ["addtocart"] * 5 + ["transaction"] * 3
    event_types += ["VIEW", "AddToCart", " view", "", "ping"]
    rows = []
    for visitor_id in [*range(-1, 60), 2**40, None]:
        for _ in range(rng.choice([1, 1, 2, 4, 22])):
            seconds = rng.randrange(-3 * 48, 37 * 48) * 1800 + rng.choice(
                [0, 1, 1499, 1500, 1700, 1799]
            )
            for i in range(rng.choice([1, 1, 2, 3, 5, 8])):
                event = (
                    "view" if i == 0 and rng.random() < 0.7 else rng.choice(event_types)
                )
                item = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 99, None])
                rows.append(
                    make_raw_event(
                        visitor_id,
                        event,
                        seconds,
                        round(seconds) + rng.choice(load_delays),
                        item,
                    )
                )
                seconds += rng.choice(event_gaps)
    bot_events = [
        make_raw_event(7000, "view", 9 * DAY + 170 * i, item=1) for i in range(300)
    ]
    duplicate_events = [make_raw_event(7001, "view", 20 * DAY, item=1)] * 400
    invalid_ts_events = [(ts_ms, 3, "view", 1, None, at(0)) for ts_ms in (0, -1)]
    return (
        rows + rng.sample(rows, 40) + bot_events + duplicate_events + invalid_ts_events
    )


def _generate_properties(rng):
    values = {
        "categoryid": [
            "1",
            "2",
            "3",
            " 3 ",
            "4.0",
            "+5",
            "0",
            "105",
            "111",
            "777",
            "n12",
            "3.",
            "",
            None,
        ],
        "available": [
            "0",
            "1",
            "1",
            "1.9",
            "-0.5",
            "yes",
            "1e0",
            "\t1",
            "1\n",
            "١",
            None,
        ],
        "price": [
            "5",
            "5.0",
            "12.50",
            "12,50",
            "-1",
            "0",
            "€9",
            "1234567890123456",
            "99.99",
            " 7 ",
            None,
        ],
        "title": ['15" wide, a\\b', "青", "～", "🧺", "é" * 1000, "🧺" * 1001],
        "Color": ["red"],
        "price ": ["1"],
        None: ["1"],
    }
    rows = []
    for _ in range(400):
        name = rng.choice(list(values))
        day = rng.randrange(0, 36, 3)
        item = rng.choice([1] * 12 + [*range(2, 24), None])
        loaded_at = at((day + rng.choice([0, 1, 40])) * DAY)
        rows.append(
            (
                START_MS + day * DAY * 1000,
                item,
                name,
                rng.choice(values[name]),
                loaded_at,
            )
        )
    return rows + rows[:20]


def _generate_category_edges():
    deep_chain = [
        (100, None),
        *[(category, category - 1) for category in range(101, 114)],
    ]
    invalid_edges = [(5, 99), (8, 5), (6, 7), (7, 6), (9, 9), (10, 9)]
    return [(1, None), (2, 1), (3, 2), (4, 0), (0, 1), *invalid_edges, *deep_chain]


def _generate_landing_lines(events):
    valid_lines = [
        ",".join("" if field is None else str(field) for field in row[:5])
        for row in events
    ]
    files = {
        ("events", "events_1.csv"): [
            "timestamp,visitorid,event,itemid,transactionid",
            *valid_lines[::2],
        ],
        ("events", "events_2.csv"): [valid_lines[1], *valid_lines[1::2]],
        ("events", "events 3 (copy).csv"): [
            "",
            '"5","+6","vi""ew","",-0',
            "",
            " ",
            "timestamp,visitorid,event,itemid,transactionid",
            '5,6,vi"ew,,',
            '5,6,"view,,',
            '5,6,"view"x,,',
            '5,6, "view",,',
            "5, 6,view,,",
            "5,6.0,view,,",
            "5,٦,view,,",
            "5,9223372036854775807,a\\,,",
            "5,9223372036854775808,view,,",
            "5,-9223372036854775808,#,007,",
            "5,6,view,",
            "5,6,view,,,",
            '5,6,"",,',
            ",,,,",
        ],
        ("events", "events_4.csv"): ["only a header"],
        ("item_properties", "item_properties_1.csv"): [
            "timestamp,itemid,property,value",
            '1,1,title,"15"" wide, a\\"',
            '1,2," ",""""',
            "1,2,title,  青 🧺 \x00 ",
            '1,3,description,"' + 'a"",' * 10_000 + '"',
            "1,3,size,",
            "1,3,size,",
            "1,,size,L",
            "1,4,price,12,50",
        ],
        ("category_tree", "tree.csv.2"): ["categoryid,parentid", "2,9", "3,2", "4,3"],
        ("category_tree", "tree.csv"): [
            "categoryid,parentid",
            "1,",
            "2,x",
            "2,1",
            "2,1",
            "1,5",
            "3",
        ],
        ("category_tree", "tree:é}.csv"): ["categoryid,parentid", "20,1"],
        ("category_tree", "tree" + "0" * 300): ["categoryid,parentid", "20,2"],
        ("returns", "returns_1.csv"): ["order", "1"],
    }
    rows = [
        (file_name, line_no, feed, text)
        for (feed, file_name), lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [*rows, ("headless.csv", 5, "category_tree", "50,0")]


def _generate_scores(rng):
    tied_scores = [
        0.0,
        0.01,
        0.05,
        0.1,
        0.2,
        0.2,
        0.2,
        0.5,
        0.99,
        1.0,
        197 / 9900,
        None,
        1.5,
        -0.1,
        float("nan"),
    ]
    models = {
        "tied": (300, lambda: rng.choice(tied_scores), 0.3),
        "smooth": (201, rng.random, 0.4),
        "no_buyers": (12, rng.random, 0),
        "all_buyers": (3, lambda: 0.1, 1),
        "alone": (1, lambda: 0.5, 1),
    }
    rows = []
    for model, (count, score_fn, conversion_rate) in models.items():
        for _ in range(count):
            features = [rng.choice([0, 1, 1, 2, 7, 7, 9, None]) for _ in range(3)]
            start = at(rng.randrange(24) * DAY + rng.choice([0, DAY - 1]))
            target = rng.random() < conversion_rate
            rows.append(
                (
                    f"{len(rows)}_1",
                    len(rows) // 3,
                    start,
                    int(target),
                    score_fn(),
                    model,
                    *features,
                )
            )
    return rows


def _generate_contacts(rng, events):
    rows = []
    for ts_ms, visitor_id, *_ in rng.sample(events, 500):
        seconds = (ts_ms + 500 - START_MS) // 1000 + rng.choice([-1, 0, 1800])
        rows.append(
            (
                len(rows),
                visitor_id,
                at(seconds),
                rng.randrange(2),
                rng.choice([0, 0, 1, 1, None]),
            )
        )
    return rows + rows[:30]


def _generate_offers(rng):
    prediction_pairs = [(0.1, 0.2)] * 6 + [
        (0.0, 0.02),
        (0.02, 0.0),
        (0.0, 0.1),
        (0.3, 0.3),
        (None, 0.1),
        (0.1, 1.2),
    ]
    rows = []
    for i in range(260):
        predictions = (
            rng.choice(prediction_pairs)
            if i % 2
            else (rng.random() / 4, rng.random() / 3)
        )
        engagement = rng.choice([1.0, 1.0, 1.0, 1.0, 2.0, 2.5, 9.0, 11.0, None])
        treatment_and_outcome = rng.randrange(2), rng.choice([0, 0, 0, 1, None])
        rows.append(
            (f"{i}_1", i, at(i), engagement, *treatment_and_outcome, *predictions)
        )
    return rows


def _generate_exposures(rng, events):
    variants = [
        "Control",
        "Control",
        "Treatment",
        "Treatment",
        "Holdout",
        "control",
        None,
    ]
    experiments = {
        "busy": (variants, [0, 0, 1, None]),
        "no_control": (["Treatment"], [0, 1]),
        "no_orders": (variants, [0, None]),
        "all_orders": (variants, [1]),
        "never_ran": (["Preview"], [0]),
    }
    rows = []
    for exposure_id in rng.sample(range(500), 500):
        experiment = rng.choice(["busy"] * 3 + list(experiments))
        ts_ms, visitor_id, *_ = rng.choice(events)
        variant, outcome = map(rng.choice, experiments[experiment])
        device = rng.choice(["phone", "desktop", "unknown", None])
        rows.append(
            (
                exposure_id,
                experiment,
                visitor_id,
                at((ts_ms + 500 - START_MS) // 1000),
                variant,
                device,
                outcome,
            )
        )
    return rows + rows[:30]


def _generate_bandit_pulls(rng):
    campaigns = {
        "hot": (300, [0, 0, 1, None]),
        "barren": (50, [0]),
        "brief": (3, [1]),
        "pending": (4, [None]),
    }
    rows = []
    for campaign, (count, rewards) in campaigns.items():
        for _ in range(count):
            pulled_at = at(rng.choice([5, 5, rng.randrange(100)]))
            rows.append(
                (
                    len(rows),
                    campaign,
                    rng.choice(["a", "B", "é"]),
                    pulled_at,
                    rng.choice(rewards),
                )
            )
    return rows + rows[:25]


def _generate_decisions(rng):
    offers = {
        "paid": ([0, 1, 1], [40, 70, None]),
        "free": ([0, 1], [0, None]),
        "no_holdout": ([1], [50]),
    }
    rows = []
    for decision_id in range(400):
        offer = rng.choice(["paid", *offers])
        day = rng.choice([*range(21), *range(28, 49)])
        rows.append(
            (
                decision_id,
                offer,
                at(day * DAY + rng.choice([0, DAY - 1])),
                *map(rng.choice, offers[offer]),
            )
        )
    return rows + rows[:30]


def _generate_bookings(rng):
    decision_ids = [None, *range(420)]
    amounts = [300, 900, 2_000, -300, None]
    rows = [
        (order_id, rng.choice(decision_ids), at(60 * DAY), rng.choice(amounts))
        for order_id in range(200)
    ]
    return rows + rows[:30]
