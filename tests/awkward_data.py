"""Small edge-case input tables with ties, nulls, duplicates, cycles and malformed text.

All data is synthetic, including the corrupted records and email addresses. Values are sampled from
short lists so that collisions that are rare in real data occur frequently.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import utc

FLAGS = [None, 0, 1, 1, 1, -1, 2]
STATUSES = [
    None,
    "Planned",
    "Draft",
    "Draft ",
    "draft",
    "Review",
    "Closed",
    "Cancelled",
    "Ünknown",
    "😀",
    "\uffee",
    "",
]
DATE_TEXTS = [
    *[
        None,
        "",
        "//",
        "----/--/--",
        "2024//",
        "31/12/2024",
        "2024/3/5",
        "2023/02/30",
        " 2024/01/01",
        "tbd",
    ],
    *[
        "2024/06/30",
        "2024/06/29",
        "2024/07/01",
        "2024-05-31",
        "2024/05/30 23:30-05:00",
        "2024/04/01",
        "2024/03/31",
    ],
    *[
        "2023/12/31",
        "2024/01/01",
        "2020/12/31",
        "2021/01/31",
        "2022/02/28\n",
        "2099/12/31",
        "0000/01/01",
        "9999/12/31",
    ],
]
FREE_TEXTS = [
    *[
        None,
        "",
        " ",
        "None",
        "a审计 b",
        "。か한\U00020000",
        "\u33ff\u3400\u4dbf\u4dc0\uf900\ufb00",
    ],
    *[
        'say "hi"\\',
        "two\r\nlines",
        "2024/01/02",
        "2024/01/02\n",
        "2024/审01/02",
        "due\n2024/13/45 or so",
        "\x00",
    ],
]
EMAILS = [
    *[
        None,
        "",
        "nope",
        "@x.example",
        "...@x.example",
        "a@b@x.example",
        "ab@x.example",
        "A.B@x.example",
    ],
    *[
        "a.b@x.example",
        " a.b@x.example",
        "jörg@x.example",
        "JÖRG@x.example",
        "jo\u0308rg@x.example",
        "weiß@x.example",
    ],
    *[
        "o'k_1@x.example",
        "two\nlines@x.example",
        "c@x.example",
        "d@x.example",
        "d@y.example",
        "e@x.example",
    ],
]
DAYS = [
    None,
    date(2020, 12, 30),
    date(2020, 12, 31),
    date(2021, 1, 1),
    date(2024, 6, 30),
    date(2024, 7, 2),
]
DAYS += [
    date(2024, 3, 1) + timedelta(days=offset) for offset in (0, 1, 2, 3, 6, 7, 8, 30)
]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
]
TIMES += [datetime(2024, 3, 1, 22) + timedelta(minutes=40 * step) for step in range(6)]
TIMES += [
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
]
ODD_PATHS = [
    None,
    "",
    ".",
    "abcd",
    "   1",
    "1   . 001",
    "+001",
    " 016",
    " 001. 01",
    " 001. 001 ",
    " 001.. 001",
    "%",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. Catalog rows exclude the replica schema."""
    rng = random.Random(seed)

    def make_rows(count: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]

    def make_rows_with_ids(
        count: int, first_id: int = 1, **choices: list
    ) -> list[dict]:
        return [
            {"id": first_id + index, **row}
            for index, row in enumerate(make_rows(count, **choices))
        ]

    def make_arrays(values: list) -> list:
        return [
            None,
            [],
            *(rng.choices(values, k=rng.randint(1, 5)) for _ in range(40)),
        ]

    def make_foreign_keys(count: int) -> list:
        return [None, 0, -5, 9_000_000_000, *range(1, count + 1), *[1] * (count // 2)]

    names = [None, "", "Ann", "Ann Lee", "Lee", "ann"]
    amounts = [None, Decimal("0.00"), Decimal("-1.05"), Decimal("999999999999.99")]
    codes = [None, "P1", "p1", "P2", "P3", "P4", "P5", "P1, P2", "null"]

    universe = make_rows_with_ids(
        70,
        entity_name=names,
        au_type=[None, "Business Unit", "business unit", "Entity", "Site"],
        active=FLAGS,
        city=[None, "Aby", "Beby"],
        country=[None, "Xland"],
        risk_score=[None, 0.0, 1.5],
        last_review=DATE_TEXTS,
        suggested_next_au=DATE_TEXTS,
    )
    _populate_tree(rng, universe)
    for node in universe:
        parent_id = node["parent_id"]
        parent_path = (
            universe[parent_id - 1].get("cc_sort_order")
            if parent_id and parent_id <= len(universe)
            else None
        )
        path = (
            f"{parent_path}. {rng.randint(1, 2):03d}"
            if parent_path
            else f" {rng.choice([1, 4, 7, 11]):03d}"
        )
        node["cc_sort_order"] = path if rng.random() < 0.85 else rng.choice(ODD_PATHS)
    guideline = make_rows_with_ids(
        70,
        ordinal=[None, -1, 1000, *[0, 1, 2, 243, 252, 452, 999] * 12],
        title=[*names, "uncategorised"],
        code=codes,
        instructions=FREE_TEXTS,
        valid_date=DATE_TEXTS,
    )
    _populate_tree(rng, guideline)
    paths = [node["cc_sort_order"] for node in universe] + ODD_PATHS

    timestamps = [
        "2024-06-29 21:59:59",
        "2024-06-29 22:00",
        "2024-06-30 21:59:59",
        "2024-06-30 22:00",
    ]
    timestamps += [
        "2024-06-27 12:00",
        "2024-03-30 22:59:59",
        "2024-03-30 23:00",
        "2024-03-31 22:00",
    ]
    bool_strings = [None, "true", "FALSE", "yes", " true", "1"]
    int_strings = [None, "", "7", "-7", "+7", " 7", "1234567890"]
    accounts = make_rows(
        12,
        created_on=[utc(timestamps[0])],
        email=EMAILS,
        comment=[None, "audit_auto", *["AUDIT_AUTO"] * 5],
        display_name=names,
        disabled=bool_strings,
        has_password=bool_strings,
        mins_to_unlock=int_strings,
    )
    account_names = [
        "AB",
        "ab",
        "JÖRG",
        "C",
        "D",
        "WEISS",
        "OK_1",
        "X1",
        "X2",
        "X3",
        "X4",
        "",
    ]
    catalog = make_rows(
        150,
        side=["source", "source", "target", "other"],
        table_schema=[
            "sales",
            "SALES",
            "pg_catalog",
            "PG_CATALOG",
            "information_schema",
        ],
        table_name=[None, "t", "T", "u", "é"],
        table_type=[None, "VIEW", "BASE TABLE"],
        column_name=[None, "a", "A", "a ", "b"],
        data_type=[
            None,
            "bytea",
            "BYTEA",
            "NUMBER",
            "bigint",
            "Date",
            "boolean",
            "timestamp with time zone",
        ],
        ordinal_position=[None, 1, 2],
    )
    catalog = {
        (row["side"], row["table_schema"], row["table_name"], row["column_name"]): row
        for row in catalog
    }
    return {
        "auditing": make_rows_with_ids(
            25,
            a_number=[None, "", "A1", "a1", "A2", "A3", "A4"],
            title=[None, "Audit"],
            status=[None, "open", "closed", "cancelled", "Closed"],
            audit_type=[None, "regular", "it"],
            leading_auditor_id=make_foreign_keys(6),
            start_date=DATE_TEXTS,
            planned_days=[None, 3, 2**31 - 1],
            confidential=[None, Decimal("0.9"), Decimal("-0.9"), Decimal("1.0")],
            procedure_codes=make_arrays([*codes, "unknown"]),
        ),
        "auditor": make_rows_with_ids(
            24,
            firstname=names,
            lastname=names,
            email=EMAILS,
            active=FLAGS,
            corporate=[None, *[0] * 6, -1],
            granted_paths=make_arrays(paths),
        ),
        "audit_universe": universe,
        "contains_pu": make_rows(
            120,
            auditing_id=make_foreign_keys(22),
            planning_unit_id=make_foreign_keys(70),
        ),
        "guideline": guideline,
        "issue": make_rows_with_ids(
            220,
            auditing_id=make_foreign_keys(20),
            guideline_id=make_foreign_keys(70) + [2] * 40,
            severity=[None, "low", "High", "high", "other"],
            finding_title=FREE_TEXTS,
            closed=FLAGS,
            exposure=amounts,
            likelihood=[None, 0.1, 1e-300],
            found_date=DATE_TEXTS,
            attachment=[None, b"\xff\x00"],
            internal_note=FREE_TEXTS,
            metatime=TIMES,
        ),
        "suggestion": make_rows_with_ids(
            220,
            issue_id=make_foreign_keys(150),
            responsible_id=make_foreign_keys(24),
            action_description=FREE_TEXTS,
            priority=[None, 1, 3],
            accepted=[
                None,
                "",
                "0",
                "-0",
                "000",
                " 1 ",
                "+2",
                "1.0",
                "true",
                "1\n",
                "\u0661",
                "9" * 30,
            ],
            budget=amounts,
            due_date=DATE_TEXTS,
            closed_when=DATE_TEXTS,
            metatime=TIMES,
        ),
        "wal_state_log": make_rows_with_ids(
            900,
            109_000,
            auditing_id=make_foreign_keys(25) + [1] * 10,
            auditor_id=make_foreign_keys(3),
            from_status=STATUSES[:3],
            to_status=STATUSES + STATUSES[:3] * 3,
            metatime=TIMES,
            change_date=DAYS,
            change_comment=FREE_TEXTS,
        ),
        "task_history": make_rows(
            30,
            name=[
                "SECURITY_TBL_MAP_AUD_TREE_DELETE",
                "security_tbl_map_aud_tree_insert",
                *"ABCDEFGH",
            ],
            run_state=[None, "SUCCEEDED", "FAILED", "FAILED"],
            scheduled_time=[None, *map(utc, timestamps[:2])],
            query_start_time=[None, *map(utc, timestamps)],
            completed_time=[None, utc(timestamps[3])],
            error_message=[None, "timeout", "denied"],
        ),
        "account_listing": [
            {"name": name, **row} for name, row in zip(account_names, accounts)
        ],
        "catalog_columns": [
            *catalog.values(),
            {"side": "source", "table_schema": "empty"},
        ],
        "staged_records": _staged_files(rng),
    }


def _populate_tree(rng: random.Random, nodes: list[dict]) -> None:
    """Assign parent IDs to create roots, a 20-level chain, an orphan, a self-reference, a cycle and random children."""
    parent_ids = [None, 0, 0, *range(3, 23), 9_000_000_000, 25, 27, 28, 26]
    for index, node in enumerate(nodes):
        node["parent_id"] = (
            parent_ids[index]
            if index < len(parent_ids)
            else rng.choice([0, 1, 2, rng.randint(1, index), index])
        )


def _staged_files(rng: random.Random) -> list[dict]:
    texts = [
        "",
        r"\N",
        r'"\N"',
        '""',
        "a",
        '"a"',
        " a",
        '"a,b"',
        '"x""y"',
        'x"y',
        '"two\r\nlines"',
        "ÿ\nz",
        "\ufeffa",
    ]
    texts = texts * 4 + ['"open', '"a"b', '"""', "a,b", "back\\"]
    periods = ["2024-01-01", '"2024-01-01"', "2023-02-01"] * 5 + [
        "",
        '""',
        r"\N",
        r'"\N"',
        "2024-02-30",
        "2024/01/01",
    ]
    amounts = ["1", "-1.5", '"2.25"', "999999999999.99"] * 4 + [
        "",
        '""',
        r"\N",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1" * 13,
    ]

    def make_feed_record() -> str:
        fields = [
            rng.choice(values)
            for values in (texts, periods, texts[3:6], amounts, texts)
        ]
        return ",".join(fields[: rng.choice([0, 4, *[5] * 20])])

    def make_extract_file() -> str:
        values = {
            "id": [None, *range(1, 6)],
            "full_name": [None, *["Ann"] * 6],
            "active": [True],
            "valid_date": ["2024/01/02", "2024-01-02 10:00"],
            "change_comment": ["ok", "ok审", "ok", rng.choice(FREE_TEXTS)],
            "desk": [1, {"floor": [2]}],
        }
        contacts = [
            {
                key: rng.choice(options)
                for key, options in values.items()
                if rng.random() < 0.95
            }
            for _ in range(rng.randint(0, 4))
        ]
        text = json.dumps(contacts, indent=2, ensure_ascii=rng.random() < 0.5)
        malformed = [
            text[:-1],
            text + " x",
            "",
            "null",
            '{"id": 1}',
            "[null]",
            '[{"id": "1"}]',
            '[{"full_name": 5}]',
        ]
        return text if rng.random() < 0.75 else rng.choice(malformed)

    feed_paths = ("feed.csv", "feed.csv.10", "feed.csv.2", "feed.csv/a b%")
    files = {name: [make_feed_record() for _ in range(120)] for name in feed_paths}
    files |= {
        name: [make_feed_record()]
        for name in ("FEED.CSV.1", "old_feed.csv", "backup/feed.csv", "feedxcsv", "")
    }
    for snapshot in ("T1", "T10", "T2", "T3", "T4", "T5", "T6", "T7", "T8"):
        if snapshot != "T5":
            files |= {
                f"extract/{snapshot}/auditee.json{suffix}": [make_extract_file()]
                for suffix in ("", ".1", ".2")
            }
        if snapshot not in ("T3", "T8"):
            files[f"extract/{snapshot}/complete"] = [""]
    unmatched_paths = (
        "T7/auditee_group.json",
        "T7/former_auditee.json",
        "T9/x/auditee.json",
        "T9/x/complete",
        "T9/complete2",
    )
    for name in unmatched_paths:
        files[f"extract/{name}"] = ['[{"id": 99}]']
    arrival_times = {path: utc(f"2024-06-30 0{rng.randint(1, 3)}:00") for path in files}
    return [
        {
            "file_path": path,
            "record_no": record_no,
            "landed_at": arrival_times[path],
            "content": content,
        }
        for path, contents in files.items()
        for record_no, content in enumerate(contents, 1)
    ]
