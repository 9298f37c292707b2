"""Generate edge-case input tables. All data is synthetic and intentionally malformed."""

import random
from pathlib import Path

from tests.samples import SUMMARY_FILES
from tests.support import line, write_table

_CLIENTS = ["192.0.2.1"] * 6 + [
    "192.0.2.2",
    "192.0.2.3",
    "203.0.113.5",
    "0.0.0.0",
    "255.255.255.255",
]
_CLIENTS += [
    "-",
    "2001:DB8::1",
    "2001:db8::1",
    'a,"b"\\',
    "null",
    "IP",
    "#서버\U0001f600",
    "\uffee",
]
_ADDRESSES = [*_CLIENTS, " 192.0.2.1\u3000", "::ffff:192.0.2.2", "", " ", None]
_NUMBERS = [
    "0",
    "1",
    "7",
    "50",
    "60",
    "100",
    " 99.5 ",
    "-3",
    "1e2",
    "nan",
    "1e999",
    "5d",
    "",
    None,
]
_TIMES = [
    "2025-12-01",
    "2025-12-01 09:00",
    " 2025-12-02T10:00:30.5",
    "2025-02-30",
    "soon",
    None,
]
_NETWORKS = [
    "0.0.0.0/0",
    "192.0.2.0/24",
    "192.0.2.2/31",
    "192.0.2.2",
    "203.0.113.9/255.255.255.0",
]
_NETWORKS += ["255.255.255.255/32", "::/0", " 10.0.0.0/8", "", None]
_LOGS = [
    "20251004_access.log",
    "_20251005 a+b%20=c.log",
    ".hidden",
    "007",
    "서버[1].log",
]


def write_edge_case_tables(folder: Path) -> str:
    """Write all raw tables with nulls, malformed values, duplicates, extreme values and unusual names."""
    choice = random.Random(0).choice

    def generate_rows(count: int, *column_values: list) -> list[tuple]:
        return [tuple(map(choice, column_values)) for _ in range(count)]

    seconds = [
        0,
        0,
        0,
        1,
        59,
        60,
        1861,
        43_199,
        43_200,
        9 * 86400,
        -(10**9),
        -2 * 10**9,
    ]
    urls = ["/", "/", "?", "/A?b", "/안내", *(f"/probe/{n}" for n in range(12))]
    statuses = [200, 401, 404, 404, 404, 500, "000", 999]
    requests = generate_rows(
        1500, _CLIENTS, seconds, urls, statuses, ["-", -5, 10**15], ["", "inf", -1.5, 7]
    )
    log_lines = [line(*request) for request in requests] + [
        "",
        "junk",
        "junk",
        line().replace("Oct", "Foo"),
    ]
    log_lines += [line("198.51.100.1", 300 * i) for i in range(30)]

    summary_paths = [
        f"s{site}/ip_summary_202512{day:02d}.csv"
        for site in (1, 2)
        for day in (1, 2, 3, 8, 32)
    ]
    metrics = [_NUMBERS, _TIMES, _TIMES, *[_NUMBERS] * 6]
    summaries = generate_rows(
        300, summary_paths, ["IP,hits", "IP,dur_min"], _ADDRESSES, *metrics
    )
    booleans = ["True", "false", "1", "no", None]
    notes = [None, "", ' "a",\r\nb\\ ']
    export_names = [
        "20251004_a.csv",
        "20251005.csv",
        "20251013_b.csv",
        "latest.csv",
        " 20251006.csv",
    ]
    owner_values = (
        _NETWORKS,
        ["1", "4294967295", "1.5", None],
        ["KT", " Desk, Inc ", "Far", None],
    )
    reputation_values = [
        booleans,
        _NUMBERS,
        booleans,
        _NUMBERS,
        *[notes] * 4,
        booleans,
        _NUMBERS,
        _NUMBERS,
    ]

    tables = {
        "access_log": [
            (7**9 * (n - 99), choice(_LOGS), text) for n, text in enumerate(log_lines)
        ],
        "log_files": [
            (f"a/{name}", "\r".join(log_lines[-40:]).encode() + b"\xff")
            for name in _LOGS
        ],
        "asn_blocks": generate_rows(20, *owner_values),
        "asn_blocks_next": generate_rows(9, *owner_values),
        "daily_summaries": summaries
        + [("copy.csv", *row[1:]) for row in summaries[:150]],
        "summary_files": [
            *SUMMARY_FILES.items(),
            ("_a.csv", "IP"),
            (".b/c.csv", ""),
            ("d.csv", ""),
        ],
        "ip_table": generate_rows(40, _ADDRESSES, *metrics, notes),
        "reputation": generate_rows(12, _ADDRESSES, *reputation_values, _TIMES, notes)
        * 2,
        "reputation_updates": generate_rows(
            80, export_names, _ADDRESSES, _NUMBERS, _NUMBERS
        ),
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)
