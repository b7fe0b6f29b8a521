"""Generators for input tables with injected data quality issues. All IDs, values and malformed lines are synthetic."""

import random
from datetime import date, timedelta

from tests.support import make_line_rows

SHARED_ACCOUNT = "shared"
EDGE_CASE_IDS = [
    "m1 ",
    " m1",
    "M1",
    "",
    'say "hi"',
    "a,b",
    "back\\slash",
    "two\nlines",
    "会員",
    "#",
    "null",
    "x" * 300,
]
INVALID_DATES = [
    None,
    "",
    "20170229",
    "00000101",
    "2017011",
    "2017-01-15",
    "20170115 ",
    "+2017011",
    "２０１７０１０１",
]
INVALID_NUMBERS = [
    "abc",
    " 5",
    "5 ",
    "1.",
    ".5",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "1f",
    "٣",
    "--1",
    "+",
    "1_0",
    "5\n",
]
EDGE_CASE_NUMBERS = [
    "+7",
    "-6",
    "007",
    "-0",
    "2147483647",
    "2147483648",
    "-2147483648",
    "1.5",
    "1E-3",
    "2e5",
    "",
]


def make_messy_tables(
    seed: int = 7, size: int = 110, rows_each: int = 10
) -> dict[str, list[tuple]]:
    """Generate all eight input tables. Dates are sampled from a coarse grid to make ties and boundary cases common."""
    rng = random.Random(seed)
    ids = [f"m{i}" for i in range(size)] + EDGE_CASE_IDS

    def maybe_replace(value, *replacements, probability=0.06):
        return rng.choice(replacements) if rng.random() < probability else value

    def pick_skewed_id() -> str:
        return maybe_replace(rng.choice(ids), SHARED_ACCOUNT, probability=1 / 3)

    def make_raw_date(day: date) -> str | None:
        return maybe_replace(f"{day:%Y%m%d}", *INVALID_DATES)

    def make_profile(msno: str) -> tuple:
        return (
            msno,
            maybe_replace(
                rng.choice([1, 1, 5, 22]), None, -1, 0, 23, -(2**31), probability=0.2
            ),
            rng.choice([None, -5, 0, 2, 3, 29, 41, 120, 121, 1987]),
            rng.choice(["male", "female", None, "", "Male", " male", "ｍａｌｅ"]),
            rng.choice([3, 4, 7, 9, 10, 13, 16, None, 0, 19]),
        )

    def make_transaction(msno: str) -> tuple:
        day = date(2017, 2, 28) - timedelta(
            days=rng.randrange(12) * 15 + rng.choice([0, 0, 0, 1])
        )
        expiry = day + timedelta(
            days=rng.choice([-15, 0, 1, 14, 15, 30, 30, 30, 31, 45, 90])
        )
        return (
            msno,
            maybe_replace(
                rng.choice([1, 36, 41, 42]), None, 0, 43, 2**31 - 1, probability=0.15
            ),
            maybe_replace(rng.choice([7, 30]), None, 0, -1),
            maybe_replace(rng.choice([99, 149]), None, 0, -99),
            maybe_replace("99", None, "", "free"),
            maybe_replace(rng.choice([0, 1, 1, 1]), None, -1, 2),
            make_raw_date(day),
            maybe_replace(
                make_raw_date(expiry),
                "19700101",
                "20991231",
                "00010101",
                "15821010",
                "99991231",
                probability=0.03,
            ),
            maybe_replace(rng.choice([0, 0, 0, 0, 1]), None, -1, 2),
        )

    def make_log(msno: str) -> tuple:
        day = date(2017, 2, 28) - timedelta(
            days=rng.randrange(9) * 20 + rng.choice([0, 1])
        )
        measures = [float(rng.choice([0, 0, 1, 2, 9])) for _ in range(6)] + [
            round(rng.uniform(0, 9000), 3)
        ]
        edge_cases = (
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            -1.0,
            -0.0,
            86400.0,
            86400.5,
            4294967.296,
        )
        return (
            msno,
            make_raw_date(day),
            *(
                maybe_replace(value, *edge_cases, probability=0.04)
                for value in measures
            ),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + [
            row
            for row in rng.sample(rows, len(rows) // 6)
            for _ in range(rng.choice([1, 1, 3]))
        ]
        return rng.sample(rows, len(rows))

    def make_csv_line(row: tuple) -> str:
        fields = ["" if value is None else str(value) for value in row]
        if rng.random() < 0.25:
            fields[rng.randrange(len(fields))] = rng.choice(
                INVALID_NUMBERS + EDGE_CASE_NUMBERS
            )
        line = ",".join(fields)
        malformed_lines = (
            "",
            ",".join(fields[:-1]),
            ";".join(fields),
            f'"{line}"',
            f"{line},more,",
            "," * 9,
        )
        return maybe_replace(line, *malformed_lines, probability=0.12)

    def make_delivery(prefix: str, rows: list[tuple]) -> list[tuple]:
        lines = []
        for file_name, header in (
            (f"{prefix}_B.csv", "id,a,b"),
            (f"{prefix}_a.csv", "ID,A,B"),
            (f"{prefix}_é.csv", ""),
        ):
            body = [
                maybe_replace(make_csv_line(row), "id,a,b", "ID,A,B")
                for row in rng.choices(rows, k=len(rows) // 2)
            ]
            lines += make_line_rows(file_name, header, *body)
        lines += [
            (f"{prefix}_headless.csv", line_no, make_csv_line(row))
            for line_no, row in enumerate(rows[:5], start=8)
        ]
        return rng.sample(lines, len(lines))

    def sample_ids() -> list[str]:
        return [SHARED_ACCOUNT, *rng.sample(ids, len(ids) * 9 // 10)]

    members = [make_profile(msno) for msno in sample_ids()]
    transactions = add_duplicates(
        [make_transaction(pick_skewed_id()) for _ in range(size * rows_each)]
    )
    logs = add_duplicates(
        [make_log(pick_skewed_id()) for _ in range(size * rows_each * 8 // 11)]
    )
    incoming_ids = ids[::2] + [f"new{i}" for i in range(20)]
    return {
        "members": members,
        "churn_labels": [
            (msno, maybe_replace(rng.choice([0, 0, 1]), 2, -1)) for msno in sample_ids()
        ],
        "member_transactions": transactions,
        "user_logs": logs,
        "member_lines": make_delivery(
            "members", [*map(make_profile, incoming_ids), *members[:30]]
        ),
        "label_lines": make_delivery(
            "labels",
            [(msno, rng.choice([0, 1, "01", "+1", "-0", 2])) for msno in incoming_ids],
        ),
        "transaction_lines": make_delivery(
            "transactions", [*map(make_transaction, incoming_ids), *transactions[:60]]
        ),
        "user_log_lines": make_delivery(
            "logs", [*map(make_log, incoming_ids), *logs[:60]]
        ),
    }


def make_tables_with_signal() -> dict[str, list[tuple]]:
    """Generate messy tables in which the latest transaction's cancellation flag strongly predicts churn."""
    rng = random.Random(11)
    tables = make_messy_tables(size=1_500, rows_each=4)
    tables["churn_labels"] = [
        (msno, int(rng.random() < 0.1)) for msno, _ in tables["churn_labels"]
    ]
    for msno, is_churn in tables["churn_labels"]:
        is_cancel = rng.choice([0, 1, None, 2]) if rng.random() < 0.05 else is_churn
        tables["member_transactions"].append(
            (msno, 41, 30, 99, "99", 1, "20170301", "20170331", is_cancel)
        )
    return tables
