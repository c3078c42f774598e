"""Input tables for the tests. All subscribers and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from churnloom.schemas import (
    LATE_LOGS,
    MEMBER_CSV,
    MEMBERS,
    PAYMENT_CSV,
    PAYMENTS,
    SCORING_COHORT,
    TRAINING_COHORT,
    USER_LOGS,
)
from tests.helpers import write_rows

PAYMENT_HEADER = ",".join(PAYMENTS.columns)
MEMBER_HEADER = ",".join(MEMBERS.columns)

EDGE_CASE_DATES = [
    None,
    0,
    -1,
    170322,
    15821010,
    19700101,
    20160229,
    20170229,
    20170300,
    20170405,
    99991231,
    99999999,
]
EDGE_CASE_GENDERS = [
    None,
    "",
    "Male",
    "FEMALE",
    " male",
    "male\n",
    "ｍａｌｅ",
    "男性",
    "😀",
    "unknown",
    'a,"b"\nc\\',
    "NA",
]


def write_worked_example(folder: Path) -> None:
    """Write a small example dataset with five subscribers.

    Subscriber a is typical, b has two payments on the same date, c has invalid values, d has no member, payment or
    log records, and z is in neither cohort.
    """
    write_rows(folder, TRAINING_COHORT, [("a", 0), ("b", 1), ("c", 0), ("d", 1)])
    write_rows(folder, SCORING_COHORT, [("a", 0), ("b", 0), ("c", None), ("d", 0)])
    write_rows(
        folder,
        MEMBERS,
        [
            ("a", 30, "male", 7, 20170101),
            ("b", 0, None, 11, 20170401),
            ("c", 1000, "Female", 3, 20170229),
            ("z", 40, "female", 9, 20160101),
        ],
    )
    write_rows(
        folder,
        PAYMENTS,
        [
            ("a", 41, 30, 149, 149, 1, 20170215, 20170315, 0),
            ("a", 41, 30, 149, 129, 1, 20170315, 20170415, 0),
            ("b", 38, 30, 149, 149, 1, 20170301, 20170331, 0),
            ("b", 41, 7, 35, 0, 0, 20170301, 20170308, 1),
            ("c", 36, 90, 400, 400, 0, 20161231, 20170331, 0),
            ("z", 41, 30, 99, 99, 1, 20170310, 20170410, 0),
        ],
    )
    write_rows(
        folder,
        USER_LOGS,
        [
            ("a", 20170301, 1, 0, 2, 10, 1000.5),
            ("a", 20170330, 3, 1, 0, 5, 499.5),
            ("c", 20170331, 0, 0, 1, 1, 200.25),
            ("z", 20170305, 9, 9, 9, 9, 9.0),
        ],
    )


def to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, start=1)
    ]


def write_files(
    folder: Path, files: dict[str, list[str]], line_end: str = "\n"
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(line + line_end for line in lines).encode())


def write_edge_case_tables(folder: Path) -> None:
    """Write all eight tables with nulls, ties, duplicates, invalid dates and a third of the fact rows on one hot key.

    Young subscribers have a higher churn rate, so the models have a signal to learn.
    """
    rng = random.Random(7)
    keys = [
        "hot",
        "Hot",
        " hot",
        "hot\t",
        "NA",
        'q"uote,',
        "undated",
        "",
        *(f"k{i}" for i in range(1, 80)),
    ]

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_date():
        return (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.2
            else 20170300 + rng.randint(1, 31)
        )

    def make_payment(key, transaction_date):
        plan = (
            rng.choice([36, 41]),
            rng.choice([0, 7, 30, 90]),
            149,
            rng.choice([-99, 0, 129, 149]),
            1,
        )
        return (
            key,
            *map(maybe_null, plan),
            transaction_date,
            random_date(),
            maybe_null(rng.randint(0, 1)),
        )

    def make_log():
        key = "hot" if rng.random() < 1 / 3 else rng.choice(keys[:75])
        seconds = math.nan if rng.random() < 0.1 else rng.randint(-100, 90_000) / 8
        return (
            key,
            random_date(),
            *(maybe_null(rng.randint(0, 40)) for _ in range(4)),
            maybe_null(seconds),
        )

    payments = [
        make_payment(rng.choice(keys[1:6] + keys[7:80]), random_date())
        for _ in range(200)
    ]
    payments += [make_payment("hot", 20170301 + i % 3) for i in range(60)] + [
        make_payment("hot", 20170303)
    ] * 60
    payments += [make_payment("undated", None) for _ in range(20)] + payments[:20]
    logs = [make_log() for _ in range(900)] + [
        ("k74", None, None, None, None, None, None)
    ]
    late_logs = [
        (i, datetime(2017, 4, 1) + timedelta(hours=2 * i), *make_log())
        for i in range(150)
    ]
    late_logs += [
        (900, datetime(2017, 4, 7, 23, 59, 59), "stranger", 20170401, 1, 1, 1, 1, 1.0)
    ]
    members = [
        (
            key,
            maybe_null(rng.choice([-5, 0, 17, 18, 33, 45, 70, 71, 2000])),
            rng.choice(EDGE_CASE_GENDERS + ["male", "female"] * 6),
            maybe_null(rng.choice([-1, 3, 4, 7, 9, 10, 13])),
            rng.choice([random_date(), 20050101 + 10000 * rng.randint(0, 11)]),
        )
        for key in keys[:70] + ["profile only"]
    ]
    young_keys = {key for key, age, *_ in members if age is not None and age <= 18}
    labels = {
        key: maybe_null(int(rng.random() < (0.9 if key in young_keys else 0.15)))
        for key in keys[:84]
    }
    tables = [
        (TRAINING_COHORT, list({**labels, "hot": int("hot" in young_keys)}.items())),
        (SCORING_COHORT, [(key, maybe_null(0)) for key in keys[:40] + keys[60:]]),
        (MEMBERS, members),
        (PAYMENTS, payments),
        (USER_LOGS, logs + logs[:50]),
        (LATE_LOGS, late_logs + late_logs[::5]),
        (
            PAYMENT_CSV,
            to_line_rows(PAYMENT_FILES)
            + [("p7_headless.csv", 2, "k1,41,30,149,149,1,20170401,20170501,0")],
        ),
        (MEMBER_CSV, to_line_rows(MEMBER_FILES)),
    ]
    for table, rows in tables:
        rng.shuffle(rows)
        for part in range(3):
            write_rows(folder, table, rows[part::3], str(part))


PAYMENT_FILES = {
    "p1_plain.csv": [
        PAYMENT_HEADER,
        "k1,41,30,149,149,1,20170401,20170501,0",
        "k1,41,30,149,149,1,20170401,20170501,0",
        "",
        'k2,"41",30.0,NA,-0,NaN,NULL,"",',
        '"q""uote,",41,30,149,-149,1,20170402,20170502,1',
        "newcomer,41,30,149,999999999999999999,1,99999999,0,0",
        PAYMENT_HEADER,
        "k3,41,30",
        "k3,41,30,149,149,1,20170401,20170501,0,",
        '"k3,41,30,149,149,1,20170401,20170501,0',
        '"k3"x,41,30,149,149,1,20170401,20170501,0',
        'k"3,41,30,149,149,1,20170401,20170501,0',
        "NA,41,30,149,149,1,20170401,20170501,0",
        "k3,41,30.5,149,149,1,20170401,20170501,0",
        "k3,41, 30,149,149,1,20170401,20170501,0",
        "k3,41,+30,149,149,1,20170401,20170501,0",
        "k3,41,３０,149,149,1,20170401,20170501,0",
        "k3,41,30,149,1000000000000000000,1,20170401,20170501,0",
        " ",
    ],
    "p2_reordered.csv": [
        '"note",is_cancel,msno,"a ""b""",msno,transaction_date',
        *(f'"{"x," * i}\\",0,hot,1.5,ignored,2017040{i % 9}' for i in range(40)),
    ],
    "p3_header_only.csv": [PAYMENT_HEADER],
    "p4_empty_header.csv": ["", "k1,41,30,149,149,1,20170401,20170501,0", ""],
    "p5_broken_header.csv": ['"msno,is_cancel', "k1,0"],
    "p6 keyless+100%.csv": ["is_cancel,transaction_date", "0,20170401"],
}

MEMBER_FILES = {
    "m1_indexed.csv": [
        f",{MEMBER_HEADER}",
        "0,k1,20,female,7,20150101",
        'junk,k1,21.0," Ma""le, ",7,20150101',
        "2,newcomer,NA,NULL,,20170229",
        "3,k2,old,male,7,20150101",
        "4,k75,99,ｍａｌｅ,3,20160101",
    ],
    "m2_plain.csv": ["msno,city,bd,gender", "k75,1,,female", "hot,1,44,", ",1,44,male"],
}
