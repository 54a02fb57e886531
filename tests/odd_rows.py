"""Synthetic edge-case rows for the tests. Malformed records are intentional."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources.tables import TABLE_SCHEMAS

# Daylight saving time skips this hour in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30)
FIRST_OFFSET = 10**12


def _make_event_payload(
    event_time: str = "2025-03-30T02:30:00Z", rest: str = "", event_id: str = '"odd"'
) -> str:
    return f'{{"id":{event_id},"user_id":"usr_odd","event_type":"odd","event_time":"{event_time}"{rest}}}'


EVENT_PAYLOADS = [
    _make_event_payload(),
    f" \n{_make_event_payload()} ",
    _make_event_payload() + " trailing",
    _make_event_payload() + _make_event_payload(),
    f"{_make_event_payload()},{_make_event_payload()}",
    f"[{_make_event_payload()}]",
    _make_event_payload().replace('"', "'"),
    _make_event_payload().upper(),
    _make_event_payload()[:-1],
    _make_event_payload("2025-03-30T02:30:00"),
    _make_event_payload("2025-03-30T08:04:59.999999999+05:30"),
    _make_event_payload("2025-03-30T24:00:00Z"),
    _make_event_payload("2025-03-30T02:30:60Z"),
    _make_event_payload("2025-03-30 02:30:00"),
    _make_event_payload("2025-03-30T02:30Z"),
    _make_event_payload("2025-03-30T02:30:00Z\\n"),
    _make_event_payload("2025-03-30"),
    _make_event_payload(rest=',"value":7'),
    _make_event_payload(rest=',"value":-1.5e3'),
    _make_event_payload(rest=',"value":"7"'),
    _make_event_payload(rest=',"value":"NaN"'),
    _make_event_payload(rest=',"value":[7]'),
    _make_event_payload(rest=',"extra":{"id":null}', event_id="12345678901234567"),
    _make_event_payload(event_id="true"),
    _make_event_payload(event_id='""'),
    _make_event_payload(event_id=f'"{"é" * 9000}"'),
    '{"event_time":"2025-03-30T02:30:00Z","event_type":""}',
    '{"event_time":"2025-03-30T02:30:00Z","event_type":[1,"a"]}',
    '{"event_time":"2025-03-30T02:30:00Z","event_type":"null"}',
    '{"event_time":1743301800}',
    "{}",
    "null",
    '"text"',
    " ",
]

SHOP_MESSAGES = [
    ("orders", 0, "odd", '{"order_id":9223372036854775807,"item":"odd","price":1}'),
    ("orders", 0, "odd", '{"order_id":9223372036854775808,"item":"odd","price":"1"}'),
    ("orders", 0, "odd", '{"order_id":5.0,"item":5,"price":true}'),
    ("orders", 0, "odd", '{"order_id":"5","item":""}'),
    ("orders", 0, "gone", "[]"),
    ("orders", 1, "gone", None),
    ("orders", 0, None, "{}"),
    ("payments", -0.000001, "odd", '{"amount":1}'),
    ("payments", 0, "odd", '{"amount":"2"}'),
    ("payments", 3600, "odd", '{"amount":3}'),
    ("payments", 3600.000001, "odd", '{"amount":4}'),
    ("payments", 0, None, '{"amount":5}'),
    ("views", 0, None, '{"user_id":7,"product":""}'),
    ("commits", 0, None, '{"group":"odd","partition":99,"offset":5}'),
    ("commits", 0, None, '{"group":"odd","partition":0,"offset":9000000000000}'),
    ("commits", 1, None, '{"group":"odd","partition":0,"offset":"1"}'),
    ("commits", 1, None, '{"group":"odd","partition":0.0,"offset":1}'),
    ("commits", 1, None, '{"group":"odd","partition":4294967296,"offset":1}'),
]

LOG_LINES = [
    '::1 - usr_7 [x] "GET /" 404 1234567890123456',
    '::1\t- usr_7 usr_1 "GET /a" 500 12x "ref" 200 7',
    '::1  usr_7 "GET /" 399 ',
    '::1 - - "GET /" 400',
    '::1 - - "GET /" 4040 1 " 007 5',
    '\t::1 - usr_7 "GET /" 404 9',
    '" 503 ',
]

LANDED_FILES = {
    "retail/odd file.csv": [
        "1,first line is a header whatever it holds,1,1,1,99,1",
        "9223372036854775807,,,,,,",
        "9223372036854775808,,,,,,",
        "+1,x,1,1,1,1,1",
        "007,x,1,-0,1,50.01,1",
        "7,x,1,1,1,50,1",
        "7,x,1,1,1,1e3,1",
        "7,x,1,1,1,.5,1",
        "7,x,1,1,1,NaN,x",
        "7,x, 1,1,1,5.,1",
        '"7","a,b",1,1,1,1',
        " 7,x,1,a\tb,1,12345678.25\t",
        ",,,,,60,",
        "٧,x,1,1,1,1,1",
        "\t",
        "   ",
    ],
    "retail/header only.csv": ["SalesID"],
    "retail/odd.csv.tmp": ["SalesID", "oops"],
    "invoices/odd.csv": [
        "InvoiceNo",
        '"1","2","a ""b"", c","-2","1000",""',
        '1,2,"",,1000.5," Odd, ""land"" "',
        '1,2,12" wide,1,2000,Odd',
        '1,2,"a"b,1,2000,Odd',
        "1,2,x,1,999.999,Odd",
        "1,2,x,1.0,2000,Odd",
        "1,2,x,1,2000,Odd,",
        f'1,2,"{"long, " * 20000}",1,2000,Odd',
    ],
    "companies/odd.csv": [
        "COMPANY_ID",
        "only an id",
        " ",
        'c1,"NULL",null,Null,"",,,,,"[ 1, ""a b"" ]",5,true,extra,"more"',
        'c2,Odd Foods,,AAAAAA,,,,,,"[1] x"',
        "c3,Odd Foods,,AAAAAA",
        'c4,"Odd ""Foods"", Inc.",,AAAAAA',
        "c5,odd foods,,AAAAAA",
    ],
    "weather/odd.txt": [
        ",,,-5",
        "1 9\t9,x,y,-0",
        "2999,1,1,-7",
        "2999,1,1,",
        "2999,1,1,3.0",
    ],
    "patents/odd.txt": [
        "-1,99999",
        "-01,99998",
        "5, 99999",
        "5,99999,",
        ",99999",
        "6,99999",
    ],
    "students/odd.txt": ["-7,", "-07, padded ", "-7,a,b"],
    "grades/odd.txt": ["-7,", "-7,A", "-7,A", ",A"],
    "order_feed/odd.txt": [":", "a:b:c", ' k : {"x": "\\"} ', "", "no colon"],
}

FILINGS = [
    ("index", '[{"CIK":"odd"}] trailing'),
    ("index", '{"CIK":"odd"}'),
    ("index", "null"),
    (
        "index",
        '[null, 5, "{\\"CIK\\":\\"x\\"}", [{"CIK":"x"}], {"CIK":7,"COMPANY_NAME":[1]}]',
    ),
    ("index", ' [{"CIK":"odd","TIMESTAMP_ACCEPTED":"2025-03-30"}] '),
    (
        "index",
        '[{"CIK":"odd","COMPANY_NAME":"O","TIMESTAMP_ACCEPTED":"2025-03-30 02:30:00.5"}]',
    ),
    ("index", '[{"CIK":"void","TIMESTAMP_ACCEPTED":"2025-03-30T02:30:00-08:00"}]'),
    (
        "attributes",
        '[{"CIK":"odd","TAG":"Revenues","VALUE":1e21,"PERIOD_END_DATE":"2024-2-9"}]',
    ),
    ("attributes", '[{"CIK":"void","TAG":"Revenues","VALUE":"1e3"},{"VALUE":true}]'),
    (
        "attributes",
        '[{"CIK":7,"TAG":"Revenues","VALUE":"-0.5","PERIOD_END_DATE":"2024-02-29"}]',
    ),
]

TEXTS = [
    None,
    "",
    " ",
    "\t",
    "\r",
    "a\r\nb\rc\nd",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    "null",
    " padded\t",
    "#1, 007 ٧",
    "no break here\x0bor\x0cthere\x85",
    "ÉCOLE École 🙂",
    "Lan\ntern sLanterns",
]

SNAPSHOT_FILES = [
    ("s1", "/odd/a", "same"),
    ("s1", "/odd/b", "same"),
    ("s1", "/odd/c", "same"),
    ("s1", "/odd/open", None),
    ("s1", "/odd/moved", "moved"),
    ("s1", "/at root", "root"),
    ("s2", "/odd/Z", "same"),
    ("s2", "/odd/é", "same"),
    ("s2", "/odd/still open", None),
    ("s2", "/odd//deeper/moved", "moved"),
    ("s2", "/renamed at root", "root"),
    ("s2", "/odd/trailing/", "slash"),
    ("backup", "/odd/still open", None),
]


def _make_messages(rows: list[dict]) -> list[dict]:
    defaults = {"partition_no": 0, "arrived_at": DST_GAP_TIMESTAMP}
    return [
        defaults | {"msg_offset": FIRST_OFFSET + i} | row for i, row in enumerate(rows)
    ]


def _write(
    sequence_no: int, target: str, op: str, seconds_ago: float = 5, **values
) -> dict:
    return {
        "write_id": FIRST_OFFSET + sequence_no,
        "target": target,
        "op": op,
        "written_at": datetime(2025, 3, 31) - timedelta(seconds=seconds_ago),
        "user_id": "usr_odd",
        "set_columns": list(values),
    } | values


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows keyed by table name. Omitted columns default to null."""
    vectors = [
        None,
        [],
        [1.0] * 19,
        [0.0] * 20,
        [1.0] * 19 + [None],
        [1.0] * 19 + [math.nan],
    ]
    vectors += [[-math.inf] + [1.0] * 19, [math.inf] * 20] + [[1.0, -1.0] * 10] * len(
        TEXTS
    )
    prices = [None, None, math.nan, math.nan, 0.0, -1.0, math.inf]
    stock_defaults = {"ticker": "AAAAAA", "variable_name": "Post-Market Close"}
    file_defaults = {
        "size_bytes": 2**27,
        "replication": 100,
        "modified_at": DST_GAP_TIMESTAMP,
    }
    return {
        "event_topic": _make_messages(
            [{"msg_key": "", "payload": text} for text in EVENT_PAYLOADS]
        ),
        "shop_topics": _make_messages(
            [
                {"topic": topic, "msg_key": key, "payload": payload}
                | {"arrived_at": DST_GAP_TIMESTAMP + timedelta(seconds=delay)}
                for topic, delay, key, payload in SHOP_MESSAGES
            ]
        ),
        "framed_topic": _make_messages(
            [
                {"payload": frame}
                for frame in (b"", b"\0" * 4, b"\0" * 5, b"\0\xff\xff\xff\xff\0")
            ]
        ),
        "access_log": [
            {"file_path": "/logs/odd", "line_no": line_no, "line": line}
            for line_no, line in enumerate(LOG_LINES, start=1)
        ],
        "landing_lines": [
            {
                "folder": path.split("/")[0],
                "file_path": path,
                "line_no": line_no,
                "line": line,
            }
            for path, lines in LANDED_FILES.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        "filing_files": [
            {"file_path": f"odd-{i}", "kind": kind, "content": content}
            for i, (kind, content) in enumerate(FILINGS)
        ],
        "stock_prices": [
            stock_defaults | {"trade_date": date(2025, 1, day), "value": value}
            for day, value in [
                (1, 100.0),
                (2, 110.0),
                (2, None),
                (5, 0.0),
                (6, 5.0),
                (7, None),
            ]
        ],
        "user_profiles": [
            {
                "user_id": "usr_odd",
                "username": "🙂é",
                "email": " A@B@É.Org\n",
                "age": 121,
            },
            {"user_id": "-", "username": "  ", "email": "@", "age": -1, "addr": {}},
            {
                "user_id": "TEST",
                "username": "\t",
                "email": "a@b\n",
                "age": 61,
                "hobbies": [],
            },
            {"user_id": "", "username": "", "email": "", "age": 0, "country": ""},
            {
                "user_id": "nulls inside",
                "hobbies": [None, "coding", "coding"],
                "tags": ["b", None, "B", "b"],
                "metadata": [("version", None), ("a", "")],
                "phones": [None, {"kind": "mobile"}, {"digits": "1"}],
            },
        ],
        "row_writes": [
            _write(1, "users", "insert", username="first", age=1),
            _write(2, "users", "delete", username="ignored"),
            _write(3, "users", "update", age=2, ttl_seconds=6) | {"email": "not named"},
            _write(0, "users", "update", user_id="expired", age=3, ttl_seconds=5),
            _write(
                4, "users", "update", 4.5, user_id="last moment", age=4, ttl_seconds=5
            ),
            _write(
                5, "users", "update", user_id="only nulls", age=None, ttl_seconds=-1
            ),
            _write(6, "groups", "insert", group_id=-1, group_name="named by a leaver"),
            _write(7, "groups", "delete", group_id=-1, group_name="ignored"),
            _write(8, "groups", "upsert", group_id=-1, user_id="stays"),
            _write(9, "groups", "insert", group_name="no group"),
            *[_write(10, "counters", "delete", delta=2**62)] * 3,
            _write(11, "counters", "update", delta=2**62),
            _write(12, "counters", "update", delta=-(2**62)),
            _write(13, "profiles", "update", 15 * 86_400, user_id="nulls inside"),
            _write(14, "profiles", "delete", user_id="never there"),
        ],
        "blog_posts": [
            {
                "post_id": f"odd{i}",
                "user_id": "",
                "posted_at": DST_GAP_TIMESTAMP,
                "embedding": vector,
            }
            | {
                "title": text,
                "content": text,
                "tags": [text, text],
                "sentiment": "Positive",
            }
            for i, (text, vector) in enumerate(zip(TEXTS, vectors))
        ],
        "documents": [
            {"doc_id": (i - 8) * 10**6 - 1, "text": text}
            for i, text in enumerate(TEXTS)
        ]
        + [
            {"doc_id": doc_id, "text": "odd odd"}
            for doc_id in (-10, -9, 10**10, 2 * 10**6)
        ],
        "file_snapshots": [
            file_defaults
            | {"snapshot_name": name, "file_path": path, "checksum": checksum}
            for name, path, checksum in SNAPSHOT_FILES
        ],
        "events": [
            *[{"event_id": 1, "ts": DST_GAP_TIMESTAMP, "user_id": -1, "event_type": ""}]
            * 3000,
            {"event_id": 1, "ts": DST_GAP_TIMESTAMP, "user_id": -1, "value": math.nan},
            {"event_id": 0, "user_id": -1},
            {"event_id": 2, "ts": DST_GAP_TIMESTAMP},
        ],
        "orders": [
            {"o_orderkey": -1 - i, "o_custkey": -i or None, "o_totalprice": price}
            for i, price in enumerate(prices)
        ],
        "lineitem": [
            *[{"l_orderkey": -1, "l_suppkey": 1, "l_quantity": 11.0}] * 5000,
            {"l_orderkey": -99, "l_quantity": 10.5, "l_shipdate": datetime(1997, 1, 1)},
            {
                "l_orderkey": -99,
                "l_quantity": 12.0,
                "l_shipdate": datetime(1997, 12, 31, 23, 59),
            },
        ],
        "part": [
            {"p_partkey": -1 - i, "p_retailprice": p} for i, p in enumerate(prices * 3)
        ],
    }


def write_tables_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    rows_by_table = make_edge_case_rows()
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows_by_table.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
