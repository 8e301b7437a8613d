"""Small random tables covering the edge cases their schemas allow. All data is synthetic.

They include hot keys with a third of the rows, orphaned foreign keys, nulls, duplicates, min and max 64-bit ids,
timestamps at day boundaries and in the daylight saving gap, and adversarial strings.
"""

import random
from datetime import datetime, timedelta

from tests.building import change, staged, todo, todo_list, user

EDGE_TEXTS = [
    "plan",
    "Plan",
    " plan ",
    "call",
    "shop",
    "",
    " ",
    "NULL",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    "tab\there",
    "two\nlines",
    "dos\r\nlines\r",
    "#hash",
    "caf\u00e9",
    "cafe\u0301",
    "\u00c9CLAIR",
    "\uffee",
    "\U0001f9fa wash",
]
EDGE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2021, 2, 28, 23, 59, 59, 999_999),
    datetime(2021, 3, 1),
    datetime(2023, 3, 12, 1, 45),
    datetime(2023, 3, 12, 2, 15),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 30, 23, 59, 59, 999_999),
    datetime(2024, 1, 31),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
]
EDGE_CSV_FIELDS = [
    "",
    '""',
    '"',
    'a"b',
    '"a"b',
    '"a""b"',
    '"a,b"',
    " 1",
    '"7"',
    "007",
    "-1",
    "1.0",
    "٣",
    "1\n",
]
EDGE_CSV_FIELDS += [
    "9" * 10,
    "9" * 11,
    "9" * 18,
    "9" * 19,
    "true",
    '"True"',
    "a\\",
    "1,2",
    "x" * 65,
    "\U0001f331" * 64,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    user_ids = [-(2**63), -3, *range(1, 60), 2**63 - 1]
    list_ids = [*range(1, 120), 2**40]

    def skewed_choice(values):
        return values[2] if rng.random() < 1 / 3 else rng.choice(values)

    def random_timestamp():
        if rng.random() < 0.06:
            return rng.choice(EDGE_TIMES)
        days_ago = rng.randint(-4, rng.choice([8, 40, 150]))
        return datetime(2024, 3, 1) + timedelta(
            -days_ago, 1800 * rng.randint(-2, 6), rng.choice([0, 0, 1])
        )

    def random_user(id, names=None):
        name = rng.choice(names) if names else id
        timestamps = random_timestamp(), random_timestamp()
        return user(
            id, *timestamps, user_name=f"user{name}", is_admin=rng.random() < 0.1
        )

    def random_list(id, creator_ids):
        return todo_list(
            id,
            skewed_choice(creator_ids),
            random_timestamp(),
            title=skewed_choice(EDGE_TEXTS),
        )

    def random_todo(id, creator_ids, parent_list_ids):
        created_at = random_timestamp()
        finished_at = rng.choice(
            [
                None,
                created_at,
                random_timestamp(),
                created_at + timedelta(seconds=rng.random() * 150),
            ]
        )
        return todo(
            id,
            skewed_choice(creator_ids),
            skewed_choice(parent_list_ids),
            created_at,
            finished_at=finished_at,
        ) | {
            "description": skewed_choice(EDGE_TEXTS),
            "is_finished": rng.random() < 0.5,
        }

    def inject_nulls(record, null_rate, exclude=()):
        return {
            key: None if key not in exclude and rng.random() < null_rate else value
            for key, value in record.items()
        }

    def make_change_feed(records):
        changes = []
        for change_id, record in enumerate(records, -5):
            changed_at = datetime(2024, 2, 26) + timedelta(hours=change_id)
            arrived_at = changed_at + timedelta(hours=rng.choice([0, 0, 0, 5, 70]))
            op = rng.choice(["insert", "insert", "update", "delete", "DELETE"])
            changes.append(
                change(change_id, op, record, arrived_at, changed_at=changed_at)
            )
        return sorted(
            changes + rng.choices(changes, k=60), key=lambda row: row["arrived_at"]
        )

    def make_staged_rows(records, text_column, max_length):
        rows = []
        for row_no, record in enumerate(records):
            if rng.random() < 0.06:
                record[text_column] = str(row_no).ljust(
                    max_length + rng.randint(0, 1), "\U0001f331"
                )
            rows.append(
                staged(row_no, skewed_choice(range(90)), inject_nulls(record, 0.015))
            )
        return rows

    def make_csv_lines(header, make_fields):
        lines = [header, ""]
        for _ in range(300):
            fields = make_fields()
            if rng.random() < 0.6:
                fields[rng.randrange(len(fields))] = rng.choice(EDGE_CSV_FIELDS)
            lines.append(",".join(map(str, fields)))
        return [
            {"line_id": line_id, "file_name": "a.csv", "line": line}
            for line_id, line in enumerate([*lines, header])
        ]

    creator_ids = [*user_ids, 70, 71]
    parent_list_ids = [*list_ids, 130, 131]
    new_user_ids = [skewed_choice([1, 2**31, *range(60, 300)]) for _ in range(120)]
    new_list_ids = [skewed_choice([1, -(2**31), *range(120, 400)]) for _ in range(150)]
    new_todo_ids = [skewed_choice(range(990, 3000)) for _ in range(300)]
    parent_ids = creator_ids + new_user_ids[:20], parent_list_ids + new_list_ids[:30]
    return {
        "app_users": [random_user(id) for id in [*user_ids, 1000]],
        "app_lists": [random_list(id, creator_ids) for id in [*list_ids, 1000]],
        "app_todos": [
            random_todo(id, creator_ids, parent_list_ids)
            for id in rng.sample(range(-5, 1000), 900)
        ],
        "user_changes": make_change_feed(
            random_user(skewed_choice([*creator_ids, 72]), ["a", "a", "A"])
            for _ in range(300)
        ),
        "todo_changes": make_change_feed(
            inject_nulls(
                random_todo(
                    skewed_choice(range(850, 1100)), creator_ids, parent_list_ids
                ),
                0.08,
                exclude=["id"],
            )
            for _ in range(600)
        ),
        "staged_users": make_staged_rows(
            (random_user(id, range(50, 600)) for id in new_user_ids), "email", 64
        ),
        "staged_lists": make_staged_rows(
            (random_list(id, creator_ids + new_user_ids[:30]) for id in new_list_ids),
            "title",
            64,
        ),
        "staged_todos": make_staged_rows(
            (random_todo(id, *parent_ids) for id in new_todo_ids), "description", 255
        ),
        "user_csv_lines": make_csv_lines(
            "id,name,email,password,registration_dt,last_login_dt,is_admin",
            lambda: [
                skewed_choice(range(200)),
                "Ka Lo",
                "k@example.org",
                '"p\\"",w"',
                1678588200,
                957915595,
                False,
            ],
        ),
        "list_csv_lines": make_csv_lines(
            "id,title,created_at,creator_id",
            lambda: [
                skewed_choice(range(400)),
                "home",
                1678588200,
                skewed_choice(range(70)),
            ],
        ),
    }
