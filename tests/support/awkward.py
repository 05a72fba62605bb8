"""Synthetic input tables in which nearly every row is an edge case."""

import datetime as dt
import gzip
import json
import random

from tests.support.builders import (
    make_tar_gz,
    make_gender_xml,
    july,
    make_master_workbook,
    make_tar,
)
from tillgate.plans.toll.layout import FILE_NAMES
from tillgate.schemas import DIMENSIONS, LABEL_DIMENSIONS, SHEET_DIMENSIONS

IDS = [None, 0, 1, 1, 1, 2, 3, 4, -5, 2**63 - 1, -(2**63)]
DATES = [
    None,
    dt.date(1970, 1, 1),
    july(1),
    july(16),
    july(17),
    july(17),
    july(18),
    july(31),
]
NAMES = [None, "", "Ana", "Ana B", "B C", "C", " pad ", "Zoë", "～", "\U0001f600"]
LABELS = [
    None,
    "Food & Beverage",
    "Food and Beverage",
    " food  AND beverage",
    "Food & Beverages",
    "É",
    "é",
    'a,\n"b"',
    "\tx",
    "x",
    "x ",
]
PRICES = [
    *("4.5", "4.5", "4.50", " 4.5 ", "+4.5", "45e-1", ".5", "5.", "120", "1E2"),
    *(None, "", "  ", "NaN", " nan ", "0", "-0.0", "-3", "1e-999"),
    *(
        "1e999",
        "Infinity",
        "inf",
        "4,5",
        "4.5d",
        "0x1p2",
        "1_0",
        "4.5\n",
        "\t4.5",
        ".",
        "٤",
    ),
]

VEHICLE_LINES = [
    "{n},Mon Jul 3 08:04:05 2023,v{n},car,2,k",
    "{n},sun Sep  3 00:30:00 2023,V1,großer café van,2,k\r",
    ' {n},Tue Feb 29 08:04:05 2023,,"car, towing",2,k',
    "{n},Mon Jul 3 08:04:60 2023,v1,CAR\r",
    "{n},Mon Jul 03 24:00:00 2023",
    "{n},Mon Jul   3 08:04:05 2023,v1,car",
    "0{n},Xyz Jul 3 08:04:05 2023,v1,ıſ",
    "1234567890123456789,,,",
    "\N{BYTE ORDER MARK}record,time,vehicle,type",
    "{n}",
    "",
]
PLAZA_LINES = [
    "{n}\tt\tv\tcar\t2\t7101\tkra\r",
    "{n}\tt\tv\tcar\t+2\t 7102\tk r\ra\tmore",
    "  {n}\tt\tv\tc r\t\t7101\ta,b",
    "{n}\tt\tv\tcar\t3\t7103",
    "{n}\tt\r",
    "lane closed\r",
    "",
]
PAYMENT_LINES = [
    "   {n} Mon Jul  3 08:04:05 2023 v 7101 kra  tag k2",
    "   {n} Mon Jul  3 08:04:05 2023 v 7101 kra  crd k2\r",
    "{n} Mon Jul 3 08:04:05 2023 v 7101 kra tag k2",
    " {n} Mon Jul 3 08:04:05 2023 v 7101 kra a,b k2   ",
    " {n} Mon Jul 3 08:04:05 2023 v 7101 kra app\tk2",
    " {n} Mon \r Jul 3 08:04:05 2023 v 7101 kra tag k2",
    " {n} short",
    "void ",
    " ",
]
TOLL_LINES = dict(zip(FILE_NAMES, (VEHICLE_LINES, PLAZA_LINES, PAYMENT_LINES)))

EDGE_CASE_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>",
    "null",
    '{"users": null}',
    '{"users": {"id": 1}}',
    '{"Users": []}',
    '{"users": []}',
    '[{"users": [{"id": 1}]}]',
    '{"users": [{"id": 1, "firstName": "cut',
    '{"users": [{"id": 1}]} trailing',
    '{"users": [{"id": 1}]}, {"users": []}',
    "{'users': [{'id': 1}]}",
    '{"users": [7, null, "x", [], {"id": "7"}, {"id": 7.0}, {"id": 9223372036854775808},'
    ' {"ID": 7}, {"home": {"id": 7}}, {"lastName": "\\u00e9\\n", "firstName": 5, "id": 77}]}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice
    invoices = [None, None, "", "A", "a", "A ", *(f"N{n}" for n in range(60))]

    def make_dimension_ids() -> dict:
        return {f"{name}_id": choice(IDS) for name in DIMENSIONS}

    def make_timestamp() -> dt.datetime:
        start = choice(
            [dt.datetime(2023, 7, 16, 23, 50), dt.datetime(2023, 9, 3, 0, 0)]
        )
        return start + dt.timedelta(
            days=choice([0, 0, 1, 7, -14]), seconds=rng.randrange(8) * 150
        )

    def make_dimension_rows(count: int) -> list[tuple]:
        return [(choice([*IDS, 6, 7, 8]), choice(LABELS)) for _ in range(count)]

    def make_toll_lines(file_name: str) -> list[str]:
        count = rng.randrange(25)
        return [
            choice(TOLL_LINES[file_name]).format(n=choice([n, n, n, 1]))
            for n in range(1, count)
        ]

    def make_line_item(**overrides) -> dict:
        quantity = choice([None, -2, 0, 1, 1, 3])
        return {
            "invoice_date": choice(DATES),
            "quantity": quantity,
            **make_dimension_ids(),
            **overrides,
        }

    sales = [
        make_line_item(invoice_no=choice(invoices), price=choice(PRICES))
        for _ in range(300)
    ]
    sales += [
        make_line_item(invoice_no=no, price="7")
        for no in (None, "A", "recurring")
        for _ in DATES * 2
    ]
    sales += [
        {**row, "price": choice([row["price"], "4.50"])}
        for row in rng.choices(sales, k=120)
    ]
    fact_rows = [
        make_line_item(
            invoice_no=choice(invoices[:25]),
            price=choice([0.125, 1.0, 4.5, 19.99, 2000.0]),
            full_name=choice(NAMES),
            **{name: choice(LABELS) for name in LABEL_DIMENSIONS},
        )
        for _ in range(120)
    ]
    users = [(choice(IDS[1:]), choice(NAMES), choice(NAMES)) for _ in range(8)]
    users += [
        (1, "Ana B", "C"),
        (1, "Ana", "B C"),
        *((n, choice(NAMES), "C") for n in range(10, 25)),
    ]
    api_users = [
        {
            "id": choice([*IDS, *range(10, 30)]),
            "firstName": choice(NAMES),
            "lastName": choice(NAMES),
        }
        for _ in range(30)
    ]
    bodies = [
        *EDGE_CASE_BODIES,
        json.dumps({"users": api_users}),
        json.dumps({"users": api_users[:9]}),
    ]

    def make_workbook(num_rows: int, without: str | None = None) -> bytes:
        return make_master_workbook(
            without,
            **{name: make_dimension_rows(num_rows) for name in SHEET_DIMENSIONS},
        )

    def make_archive_members() -> list[tuple[str, bytes]]:
        return [
            (name, "\n".join(make_toll_lines(name)).encode() + b"x")
            for name in FILE_NAMES
        ]

    duplicate_members = make_archive_members()
    archives = [
        make_tar_gz(*make_archive_members()),
        make_tar_gz(*duplicate_members),
        make_tar_gz(
            (".", None),
            *((f"./{name}", text + b"\n") for name, text in duplicate_members[::-1]),
        ),
        make_tar_gz(
            *make_archive_members(), ("notes.txt", b"\n\n"), *duplicate_members
        ),
        make_tar_gz(*make_archive_members()[:2]),
        make_tar_gz(*make_archive_members()[1:]),
        make_tar_gz((FILE_NAMES[0], b"")),
        make_tar_gz((FILE_NAMES[0], b""), (FILE_NAMES[1], b"")),
        make_tar_gz((FILE_NAMES[0], b"\n")),
        make_tar_gz(
            (
                FILE_NAMES[0],
                b"\xef\xbb\xbf1,\xff,\xed\xa0\x80,\xe2\x82\nlone\rreturn\n\n",
            )
        ),
        make_tar_gz((".", None)),
        make_tar_gz(("notes.txt", b"only")),
        make_tar_gz(*make_archive_members())[:-5],
        gzip.compress(make_tar(duplicate_members)[:700]),
        gzip.compress(b"not a tar"),
        make_tar(duplicate_members),
        b"",
    ]

    return {
        "customer_transaction": [
            {**row, "received_at": make_timestamp()} for row in sales
        ],
        "stored_fact": fact_rows + rng.choices(fact_rows, k=60),
        "master_user": users,
        "master_gender": make_dimension_rows(6),
        **{
            f"master_{name}": [(*row, None) for row in make_dimension_rows(8)]
            + [(*row, choice(DATES[2:])) for row in make_dimension_rows(30)]
            for name in SHEET_DIMENSIONS
        },
        "master_files": [
            ("initial/Master_Data.xlsx", make_workbook(8)),
            (
                "initial/Master_Gender.xml",
                make_gender_xml((1, "F"), ("01", "f "), ("x", "?"), (2, "")),
            ),
            ("daily/2023-07-01/Master_Data.xlsx", b""),
            ("daily/2023-07-16/master_data.xlsx", make_workbook(2)),
            ("daily/2023-07-17/Master_Data.xlsx", make_workbook(7)),
            ("daily/2023-07-17/Master_Gender.xml", make_gender_xml((1, "ignored"))),
            (
                "daily/2023-07-18/Master_Data.xlsx",
                make_workbook(7, without="payment_method"),
            ),
            (
                "daily/2023-07-18/Master_Gender.xml",
                make_gender_xml((1, "cut off"))[:-4],
            ),
            ("daily/2023-07-19/Master_Data.xlsx", make_workbook(7)[:400]),
            ("daily/2023-07-20/Master_Data.xlsx", make_workbook(0)),
            ("daily/2023-07-31/Master_Data.xlsx", make_workbook(7)),
        ],
        "user_responses": [(n, f"page-{n % 9}", body) for n, body in enumerate(bodies)],
        "toll_archives": [
            (n - 3, make_timestamp(), content) for n, content in enumerate(archives)
        ],
        "toll_lines": [
            (
                delivery_id,
                name,
                line_no * (1 + (delivery_id == 4)),
                text,
                make_timestamp(),
            )
            for delivery_id in (-1, 1, 2, 3, 4, 5, 2**63 - 1)
            for name in FILE_NAMES[delivery_id == 5 :]
            for line_no, text in enumerate(make_toll_lines(name), start=1)
        ]
        + [
            (9, "notes.txt", 1, "1,2", make_timestamp()),
            (1, "Vehicle-Data.csv", 99, "1,2", make_timestamp()),
        ],
    }
