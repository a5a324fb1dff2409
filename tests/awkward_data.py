"""A small dataset of edge cases. All of it is made up for the tests, and much is broken on purpose."""

import json
import random
from math import inf, nan

from tests.support import at, make_plug_reading

PAYLOADS = [
    b'{"sensorType":"a","x":1}',
    b'{"sensorType":null,"type":"b"}',
    b'{"sensorType":12,"name":"c","value":false}',
    b'{"sensor_type":" b "}',
    b'{"sensor_type":"","type":"c"}',
    b'{"sensor_type":5,"type":"\\t c "}',
    b'{"sensor_type":null,"ts":null}',
    b'{"sensor_type":{"deep":[1,{"x":null}]}}',
    b'{"type":" ","name":"d","sensor":"e"}',
    '{"sensor":" 温度　","a.b":1,"":2,"A":3,"a":4,"q\\"\\\\":5}'.encode(),
    b'{"house_id":1,"household_id":"2","plug_id":3.9,"property":1.0,"value":"5.5"}',
    b'{"value":1e3,"ts":"2025-03-03T05:45:00+05:45"}',
    b'{"value":"7","ts":"2025-03-03T00:00:00"}',
    b'{"value":12345678901234567890123,"ts":"2025-02-30T00:00:00Z"}',
    b'{"a":1,"a":{"b":1,"b":2},"type":"x","type":"y"}',
    b'{"_meta":{"u":1,"kafka":{"topic":"old","z":2}}}',
    b'{"_meta":{}}',
    b'{"_meta":{"kafka":{}}}',
    b'{"_meta":null}',
    b'{"\\u005fmeta":3}',
    b'{"_meta":{"kafka":[]}}',
    b'{"_meta":{"kafka":null}}',
    b'{"_meta":1,"_meta":{}}',
    b'{"_Meta":1,"note":"_meta","inner":{"_meta":1,"ts":1,"sensorType":1}}',
    b'{"_meta":null} trailing',
    b'{"note":"a\xffb"}',
    b'{"value":NaN}',
    b'{"value":1,}',
    b"{'value':1}",
    b'{"value":',
    b" \n{ \t}\r\n",
    b'{"a":1}{"a":2}',
    b'[1,"a",null,{"n":2},[{}]]',
    b"[]",
    b"1,2",
    b"1]",
    b"0",
    b"-1.50",
    b"false",
    b"null",
    b" null ",
    b'"hi \\"there\\""',
    b'""',
    b'"{}"',
    b"12 abc",
    b"a\xffb\x00\xed\xa0\x80",
    b"\xef\xbb\xbf{}",
    b" ",
    b"",
    None,
]
KEYS = [b"k", None, b"  ", b" 1-1-0\t", b"", b"k\xff", " ".encode()]

PLUG_LINES = [
    "1,1000,10.0,1,0,0,1",
    "1,1000,10.0,1,0,0,1",
    '"2,b"," 1001 ","2e1","1","0","0","1"',
    ",, -.5 , +1 ,007,-0,1",
    '"say ""hi""",x"y,3.,0,0,0,1',
    "zähler,\\,104,0,0,0,1",
    "4,1000,5,2,0,0,2",
    "5,1000,5,4294967297,0,0,3",
    "6,1000,5,0,-9223372036854775808,0,9223372036854775807",
    "",
    "   ",
    "\t",
    "id,timestamp,value,property,plug_id,household_id,house_id",
    "1,1000,10.0,1,0,0",
    "1,1000,10.0,1,0,0,1,",
    '"1,1000,10.0,1,0,0,1',
    "1,1000,,1,0,0,1",
    "1,1000,NaN,1,0,0,1",
    "1,1000,1e999,1,0,0,1",
    "1,1000,12d,1,0,0,1",
    "1,1000,0x10,1,0,0,1",
    "1,1000,1,1.0,0,0,1",
    "1,1000,1,1,0,0,",
    "1,1000,1,1,0,0,9223372036854775808",
    "1,1000,1,1,0,0,٣",
]

RESULT_FILES = {
    "results_a.csv": "maps,reduces,executors,iter_total_s,mapreduce_s\n10,2,5,1,1\n"
    + "".join(f"99,2,{n % 3 + 1},{n},{n / 2}\n" for n in range(2, 11)),
    "results_b.csv": "ITER_TOTAL_S,R,M\r\n\r\n2,5,50\r\n2,5\r\n  \r\n4,5,50\r\noops,5,50",
    "results_c.csv": "\n\niter_total_s\n7\n",
    "results_d.csv": "maps,iter_total_s\n",
    "results_e.csv": "maps,iter_total_s\n,3\n4,3\n",
    "results_f.csv": "maps,iter_total_s\n1,2\n1,2,3\n",
    "results_g.csv": "",
    "results_h.csv": 'm,Maps,e,r,"iter_total_s"\n1,10.9,"2",1e1," 3.5 "\n1,10.0,4,10,"1,5"\n',
    "results_i.csv": "executors,iter_total_s,mapreduce_s\n-0.5,NaN,inf\n",
    "results_j.csv": "iter_total_s,reduces\n5\n",
    "results_k.csv": "m,r,e,iter_total_s\n10,2,1,9\n10,2,1,-1\n10,2,0,3\n10,2,2.5,3\n20,4,2.0,6\n",
    "results_.csv": "iter_total_s\n8\n",
    "Results_x.csv": "iter_total_s\n1\n",
    "resultsx.csv": "iter_total_s\n1\n",
    "results_x.csv.bak": "iter_total_s\n1\n",
}

PROFILES = [
    {
        "sensors": [
            {"name": "temp", "lo": 5},
            7,
            {"hz": 2},
            {"name": "temp", "lo": 0, "burst": 2.9},
        ]
    },
    {
        "sensors": [
            {"name": "soil", "lo": 0, "hi": 1, "units": "frac", "hz": 0, "burst": 0}
        ]
    },
    {
        "sensors": [
            {"name": "soil", "lo": 0},
            {"name": "temp", "hi": "9", "units": 1, "hz": None},
        ]
    },
    {"sensors": {"name": "temp"}},
    {"topics": [{"name": "temp"}], "Sensors": [{"name": "temp"}]},
]


def _make_plug_readings(choice) -> list[tuple]:
    plugs = [(1, 0, 0)] * 4 + [
        (1, 1, 0),
        (1, 0, 1),
        (1, 0, 2),
        (2, 0, 0),
        (-3, 0, 0),
        (None, 0, 0),
    ]
    values = [
        0.0,
        0.0,
        -2.5,
        3.0,
        10.0,
        10.5,
        80.0,
        80.0,
        1250.25,
        4096.0,
        None,
        nan,
        inf,
        -inf,
    ]
    shards = [f"readings_shard{n}" for n in range(1, 7)] + ["readings"]
    rows, seconds = [], 0
    for _ in range(900):
        seconds += choice([0, 0, 1, 30, 60, 61, 450, 900])
        house, household, plug = choice(plugs)
        rows.append(
            (
                choice([1, 2, None]),
                choice([at(seconds)] * 12 + [None]),
                choice(values),
                choice([1, 1, 1, 1, 0, 0, 0, 2, None]),
                plug,
                household,
                house,
                choice(["site", "Site", None]),
                choice(shards),
                at(seconds + choice([-1, 0.25, 60, 60.5, 90_000])),
            )
        )
    gap_boundary_cases = [
        (0, 20.0),
        (7200, 30.0),
        (14_401, 40.0),
        (15_300, 10.0),
        (86_399.999999, 11.0),
    ]
    rows += [
        make_plug_reading(s, value, plug=(4, 0, 0)) for s, value in gap_boundary_cases
    ]
    rows += [
        make_plug_reading(0, nan, 0, (5, 0, 0)),
        make_plug_reading(0, 7.0, 0, (6, 0, 0)),
    ]
    rows += [make_plug_reading(0, inf, 0, (7, 0, 0))]
    return rows + rows[::9]


def _make_sensor_readings(choice) -> list[tuple]:
    rows, seconds = [], 0
    for _ in range(700):
        seconds += choice([0, 0.000001, 5, 5, 30, 30, 300, 600])
        ts = at(seconds).isoformat()
        zoned_timestamps = [
            ts,
            ts,
            ts,
            ts.replace("+00:00", "Z"),
            ts.replace("+00:00", "-01:30"),
        ]
        rows.append(
            (
                choice(["d0", "d0", "d0", "d1", "d2", "stray"]),
                choice(["temp", "temp", "temp", "Temp", "soil", None]),
                choice(
                    [0.5] * 12 + [-10.0, -11.0, 40.0, 55.0, 60.0, 70.0, None, nan, -inf]
                ),
                choice(["C", "C", "frac", "µg", None]),
                choice(zoned_timestamps * 3 + [None, "", "not-set", ts[:19], ts[:10]]),
                choice(["site", "site", "Site"]),
            )
        )
    gap_boundary_cases = [0, 600, 1200.000001, 1201, 1202]
    rows += [
        ("d3", "temp", 99.0, "C", at(s).isoformat(), "lab") for s in gap_boundary_cases
    ]
    return rows + rows[::11]


def _make_broker_messages(choice) -> list[tuple]:
    topics = [
        "sensors",
        "plug-sensors",
        "weather.x",
        "Sensors",
        "sensors2",
        "power.w",
        "power\n",
    ]
    records = [(key, payload) for payload in PAYLOADS for key in KEYS]
    return [
        (
            choice(topics),
            choice([0, 0, 2**33]),
            2**32 + 700 * n,
            key,
            payload,
            at(choice(range(40)) * 17),
        )
        for n, (key, payload) in enumerate(records)
    ]


def _make_offset_commits(choice) -> list[tuple]:
    return [
        (
            choice(["ingest", "ingest", "archive"]),
            choice(["sensors", "plug-sensors", "Sensors", "deleted"]),
            choice([0, 2**33]),
            2**32 + 350 * choice(range(-50, 800)),
            at(choice(range(-2, 20)) * 34),
        )
        for _ in range(150)
    ]


def _make_ingest_requests() -> list[tuple]:
    bodies = [None if p is None else p.decode(errors="replace") for p in PAYLOADS]
    bodies += [f"[{body}, 2, {body}]" for body in bodies] + [
        " [{}] ",
        "[{}] x",
        "[{},]",
    ]
    routes = ["/update_data", "/bulk_update", "/bulk_update/"]
    requests = [(route, body) for body in bodies for route in routes]
    return [
        (n - 5, route, body, at(-n % 7 + n / 1e6))
        for n, (route, body) in enumerate(requests)
    ]


def _make_stored_documents(choice, records: list[tuple]) -> list[tuple]:
    mixed_values = [
        1,
        1,
        1,
        0,
        0,
        "1",
        1.0,
        1.7,
        -1.7,
        0.5,
        True,
        False,
        None,
        "n/a",
        "true",
        " 1",
        [1],
        1e30,
    ]
    docs = []
    for _ in range(300):
        topic, partition, offset, *_ = choice(records[:120])
        lineage = {"topic": choice([topic] * 9 + [3]), "partition": partition}
        fields = {
            "sensorType": choice(["temp", None, 12]),
            "ts": choice(["2025-03-03T00:00:00Z", None, 5]),
            "source": choice(["depot-north", "Depot-North", " ", None, 3]),
            "raw": choice(["x" * 300, "\U0001f50c\n"]),
            "a.b": {},
            "_meta": {
                "kafka": lineage | {"offset": choice([offset] * 9 + [str(offset), 1.5])}
            },
        } | {
            name: choice(mixed_values)
            for name in ("house_id", "household_id", "plug_id", "property", "value")
        }
        docs.append(
            json.dumps(
                {key: value for key, value in fields.items() if choice(range(8))}
            )
        )
    docs += [
        "{}",
        "{}",
        "[1]",
        "oops",
        '{"source": "cut',
        '{"source": "x"} y',
        '{"plug_id": null}',
    ]
    docs += [
        '{"house_id": 9223372036854775807, "plug_id": "9223372036854775808", "property": 3e9}'
    ]
    shards = [f"readings_shard{n}" for n in (1, 1, 2, 3, 5, 7, " a/b=%")]
    shards += ["readings", "readingsXshard1", "Readings_shard1", "007", ""]
    return [
        (f"{n * 7919 % 1009:024x}", choice(shards), doc) for n, doc in enumerate(docs)
    ]


def _make_replica_documents(choice, stored_docs: list[tuple]) -> list[tuple]:
    replicas = [
        (
            doc_id,
            choice([shard] * 5 + ["readings_shard2", "notes"]),
            doc + choice(["", "", "", " "]),
        )
        for doc_id, shard, doc in stored_docs[::2]
        if shard != "readings_shard3"
    ]
    extra_doc_shards = ["readings_shard4", "readings_shard6", "readings", "notes"]
    return replicas + [
        (f"f{n:023x}", shard, "{}") for n, shard in enumerate(extra_doc_shards)
    ]


def _make_publisher_configs() -> list[tuple]:
    profiles = [json.dumps(profile, indent=1) for profile in PROFILES] + [
        None,
        '{"sensors": [{"na',
    ]
    modes = ["per-sensor", "shared", None, "Per-Sensor"]
    strategies = ["random", "device", "sensor", None]
    multipliers = [2.0, 0.0, None]
    return [
        (f"d{n}", "site", modes[n % 4], strategies[n % 4], multipliers[n % 3], profile)
        for n, profile in enumerate(profiles)
    ]


def tables() -> dict[str, list[tuple]]:
    choice = random.Random(7).choice
    records = _make_broker_messages(choice)
    stored_docs = _make_stored_documents(choice, records)
    lines = [("mixed.csv", n + 1, text) for n, text in enumerate(PLUG_LINES)]
    lines += [
        ("reversed.csv", n + 1, text) for n, text in enumerate(reversed(PLUG_LINES))
    ]
    lines += [
        ("long.csv", 100 * n + 1, f"{n},0,{n},{n % 2},{n % 3},0,9") for n in range(1001)
    ]
    return {
        "plug_readings": _make_plug_readings(choice),
        "plug_lines": lines,
        "broker_messages": records,
        "offset_commits": _make_offset_commits(choice),
        "ingest_requests": _make_ingest_requests(),
        "stored_documents": stored_docs,
        "replica_documents": _make_replica_documents(choice, stored_docs),
        "sensor_readings": _make_sensor_readings(choice),
        "sensor_presets": [("temp", -10.0, 40.0, "C"), ("unused", 0.0, 1.0, "x")],
        "publisher_configs": _make_publisher_configs(),
        "result_files": list(RESULT_FILES.items()),
    }
