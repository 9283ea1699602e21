"""Sample source rows for tests. All people, companies, addresses and corrupted values are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count, cycle, islice

CREATED = datetime(2023, 12, 31)


def make_raw_rows(rows, first_id=1, created=CREATED):
    """Build raw rows by adding a sequential ID and a creation timestamp to each row of business values."""
    return [(row_id, *row, created) for row_id, row in enumerate(rows, first_id)]


# These 21 rows together trigger every audit rule.
WORKED_EXAMPLE = {
    "raw_customers": make_raw_rows(
        [
            (
                "C1",
                "Ana",
                "Diaz",
                "34",
                "female",
                "Austin",
                "tx",
                "2023-03-05",
                "52000",
                "4",
            ),
            (" C2 ", " Bo ", None, None, "M", "", None, "", None, ""),
            ("C3", "Cy", "Lee", "150", None, "  ", "", " 2023-04-01", "abc", "2"),
            ("C4", "Di", "Roy", "-5", "other", None, "CA", "soon", "1", "1"),
            ("C5", "Ed", "Kim", "0", "MALE", "Reno", "NV", "2023-05-01", "1", "1"),
            ("  ", *[None] * 9),
            (None, *[None] * 9),
        ]
    ),
    "raw_products": make_raw_rows(
        [
            ("P1", "Lamp", "home", "acme", "19.99"),
            ("P2", "Desk", None, "", "20"),
            ("P3", "", "", None, None),
            ("P4", "Mug", "Home", "Acme", "$5"),
            ("", "Pen", "Home", "Acme", "1.00"),
        ]
    ),
    "raw_transactions": make_raw_rows(
        [
            ("T1", "C1", "P1", "2", "19.99", "2023-06-01 10:30:00"),
            ("T2", " c2", "P2", "0", "5.5", None),
            ("T3", "C9", "P3", "two", "", "2023-06-03"),
            ("T4", None, "P9", None, "-3.00", "2023-06-04"),
            ("T5", "C3", "P4", "007", "1.005", "2023-06-05"),
        ]
    ),
    "raw_suppliers": make_raw_rows(
        [
            ("S1", "North", " Sales@North.example ", "Oslo"),
            ("S2", None, None, None),
            ("S3", "East", "east@host", ""),
            ("S4", "West", "", "Lima"),
        ]
    ),
}

BLANKS = [None, "", "  "]
IDS = [
    *BLANKS,
    "X1",
    "x1",
    " X1 ",
    "X1",
    "X2",
    "X2",
    "X3",
    "É4",
    "é4",
    "E4",
    "\tX1",
    "\xa0",
    "unknown",
    "X5",
]
TEXTS = [
    *BLANKS,
    "Ann",
    "ann ",
    "Anne",
    "Añn",
    "A🎁n",
    "unknown",
    "NULL",
    'a,"b"\\',
    "a\nb",
    "\t",
]
WHOLE_NUMBERS = [
    *BLANKS,
    *(
        "0",
        "000",
        "007",
        "1",
        "7",
        "100",
        "101",
        " 30",
        "30\n",
        "-5",
        "+2",
        "3.0",
        "３",
        "2147483647",
        "2147483648",
    ),
    "9" * 45,
]
PRICES = [
    *BLANKS,
    *(
        "19.99",
        "20",
        "5.",
        ".5",
        "1.005",
        "0.004",
        "0.005",
        "0",
        "-3",
        "10.00",
        " 4.50",
        "4.50\n",
        "$5",
        "1,250.00",
    ),
    *("1e3", "NaN", "５", "99999999.99", "99999999.995", "1." + "4" * 45),
]
DATES = [
    *BLANKS,
    *(
        "2023-03-12 02:30:00",
        "2023-03-12T02:30:00",
        " 2023-03-12 02:30:00",
        "2023-02-30 10:00:00",
        "2023-12-05",
    ),
    *(
        "2023/1/5",
        "2023-1-5",
        "20230105",
        "20230105T10",
        "2023/1-5",
        "05/01/2023",
        "2023-01",
        "2022-12-31 x",
    ),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "soon",
        "SOON",
        "2023-01-05\n",
        "2023-01-05t10",
        "T",
    ),
]
GENDERS = [*BLANKS, "M", " f ", "male", "FEMALE", "Other", "o", "x"]
EMAILS = [
    *BLANKS,
    "a@b.example",
    " A@B.example ",
    "c@d.example",
    "a@host",
    "@",
    "unknown@company.com",
    "e@f.gh\n",
]
TIMESTAMPS = [
    None,
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 2, 30),
    datetime(2022, 11, 6, 1, 30),
    CREATED,
]


def _generate_rows_from_pools(*pools, shift=0, n_rows=160):
    """Generate rows by cycling through all value pools in parallel, with IDs spread across the int64 range."""
    ids = count(-(2**63) + shift * 2**56, 2**56)
    columns = (islice(cycle(pool), shift, None) for pool in (*pools, TIMESTAMPS))
    return list(islice(zip(ids, *columns), n_rows))


def _clear_some_values(rows):
    """Return the rows with one text column set to null in every third row, rotating through the columns."""
    return [
        tuple(
            (
                None
                if row_index % 3 == 0
                and col_index == 1 + row_index // 3 % (len(row) - 2)
                else value
            )
            for col_index, value in enumerate(row)
        )
        for row_index, row in enumerate(rows)
    ]


_VALUE_POOLS = {
    "customers": (
        IDS,
        TEXTS,
        ["Lee"],
        WHOLE_NUMBERS,
        GENDERS,
        TEXTS[:6],
        TEXTS[:11],
        DATES,
        PRICES,
        WHOLE_NUMBERS,
    ),
    "products": (IDS, TEXTS, TEXTS[:9], TEXTS[:7], PRICES),
    "transactions": (IDS, IDS[:16], IDS[:13], WHOLE_NUMBERS, PRICES, DATES),
    "suppliers": (IDS, TEXTS, EMAILS, TEXTS[:7]),
}

_NEAR_DUPLICATE_CUSTOMERS = [
    (f"N{n}", first_name, "Lee", age, "F", "Ely", "X", None, None, None)
    for n, (first_name, age) in enumerate(
        zip([*TEXTS, "An", "nAn", "Annex", "Annexe"], cycle(["40", "040"]))
    )
]

_NOON = datetime(2023, 3, 12, 12)

EDGE_CASE_TABLES = {
    **{
        f"raw_{name}": _generate_rows_from_pools(*pools)
        for name, pools in _VALUE_POOLS.items()
    },
    **{
        f"prior_{name}": _clear_some_values(_generate_rows_from_pools(*pools, shift=20))
        for name, pools in _VALUE_POOLS.items()
    },
    "audit_history": [
        (
            -n,
            run_id,
            "customers",
            record_id,
            "age",
            "Odd",
            original,
            "",
            severity,
            _NOON,
            "STAGING_TO_ODS",
        )
        for n, run_id, record_id, original, severity in zip(
            range(1, 80),
            cycle([None, "", "007", "7", "a/b=c%", "Run", "run", "none", "ä"]),
            cycle(["", "X1", "x1", "X2", " X1", "X3", "X4"]),
            cycle(BLANKS),
            cycle(["LOW", "CRITICAL"]),
        )
    ],
    "summary_history": [
        (
            -n,
            None,
            "staging_odd",
            1,
            1,
            0,
            0,
            0,
            0,
            0,
            percentage and Decimal(percentage),
            _NOON + timedelta(days=n // 3),
        )
        for n, percentage in enumerate(
            [None, "90.00", None, "85.00", "100.00", "0.00", None, None], start=1
        )
    ],
    "control_log_history": [
        (
            -n,
            "ODD",
            status,
            start,
            seconds is not None and start + timedelta(seconds=seconds) or None,
            0,
            None,
            _NOON,
        )
        for n, status, start, seconds in zip(
            range(1, 40),
            cycle(["COMPLETED", "FAILED", "COMPLETED", "RUNNING", "completed"]),
            cycle(
                [
                    datetime(2021, 3, 14, 1, 59),
                    datetime(2021, 3, 14, 2, 0),
                    datetime(2021, 2, 28, 23, 59, 59),
                ]
            ),
            cycle([None, 0, 1.9, 60, -7.5, 3, 7200]),
        )
    ],
}
EDGE_CASE_TABLES["raw_customers"] += make_raw_rows(
    _NEAR_DUPLICATE_CUSTOMERS, first_id=10**9
)
