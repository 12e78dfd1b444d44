"""Generate a small test dataset with many edge cases. All data, including corruption, is synthetic.

Timestamps cluster around midnight, month end, time block boundaries and the hour skipped by
daylight saving. Sampling intervals fall exactly on and just beyond the 15- and 30-minute thresholds.
"""

import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from plantlog.queries.dataset import TABLES
from tests.support.builders import make_archive, event

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

MACHINES = [
    ("KVR", "007"),
    ("KVR", "7"),
    ("KVR", "12"),
    ("AB", "007"),
    ("AB", "3"),
    ("ZZ", "0"),
]
STARTS = [
    datetime(2024, 1, 5, 3),
    datetime(2024, 3, 10, 1),
    datetime(2024, 6, 30, 22),
    datetime(2024, 11, 2, 23),
]
STEPS = (
    [MINUTE] * 6
    + [5 * MINUTE] * 8
    + [TICK, 10 * MINUTE, 15 * MINUTE, 30 * MINUTE - TICK, 30 * MINUTE + TICK]
)
SENSORS = {
    "shaft_speed": [0, 0, 600, 1500, 1502, 3000],
    "motor_load": [0, 8, 50, 52.5, 90],
    "vib_rms": [0.5, 1.25, 2, 2.5, 3],
    "bearing_temp": [60, 74.9, 75, 77, 80, 80.1, 85],
    "ambient_temp": [18, 20, 25.5],
    "energy_total": [1, 5, 9.5, 1999.9],
    "run_state": ["STOP", "IDLE", "RUN", "run"],
    "Vib_RMS": [0.1],
    "vib.peak`|温度": [-1, 0, "-0.0", 1],
}
EDGE_CASE_VALUES = [
    None,
    "",
    "ERR",
    " 5\t",
    "5.",
    ".5",
    "1_0",
    "1__0",
    "1,5",
    "3d",
    "0x1F",
    "１２",
]
EDGE_CASE_VALUES += ["-Inf", "+nan", "1e999", "4e3"]

CSV_HEADER = (
    ',C1,C2, C2,C3,C3,,C4\n,motor_load,温度,温度 ,-,-,"a,b",-\n,%,℃,℃,-,-,5",V\n'
)
CSV_BODY_TEMPLATE = (
    '{day} {hour}:10:00,1,2,2,0,0,x,\n\n \t\n{day}T{hour}:11,NA,"N/A", NA,0,0,"two\nlines,,\n""q"""tail\n'
    "{day} {hour}:11:30.1234567,3\n{day} 25:00,4,4\n,5\n{day} {hour}:10:00,1,2,2,0,0,x,,,\n"
)


def write(output_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    events = _make_events()
    stored, staged = _make_readings(rng)
    log_files = _make_log_files(rng)
    paths = sorted(
        {row["source_file"] for row in stored}
        | {file["file_path"] for file in log_files}
    )
    ledger = {
        (mark["source_file"], mark["event"]): mark
        for mark in _make_marks(rng, paths, events, 500)
    }
    tables = {
        "log_files": log_files,
        "event_windows": events,
        "stored_readings": stored,
        "staged_readings": staged,
        "load_ledger": list(ledger.values()),
        "staged_marks": _make_marks(
            rng, [*paths[:6], "no date in this name"], events[:4], 120
        ),
        "extract_requests": _make_extract_requests(rng, events),
        "ingest_requests": _make_ingest_requests(rng, events),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def _path(machine: tuple[str, str], start: datetime, sensor_type: str) -> str:
    return f"logs/{machine[0]}/{machine[0]}#{machine[1]}{start:%d%m%y%H%M%S}_{sensor_type}.csv"


def _make_events() -> list[dict]:
    first_start, spring_forward, month_end, fall_back = STARTS
    windows = [
        ("endurance_run", first_start, first_start + 100 * HOUR),
        ("summer_campaign", month_end - 200 * HOUR, month_end + 3 * HOUR),
        ("overspeed_trial", first_start + 2 * HOUR, first_start + 5 * HOUR),
        ("twice", spring_forward + HOUR + TICK, spring_forward + 2 * HOUR),
        ("twice", spring_forward, spring_forward + 2 * HOUR),
        ("Twice ", spring_forward - HOUR, spring_forward),
        ("", fall_back, fall_back),
        ("inverted", fall_back + 40 * MINUTE, fall_back + 20 * MINUTE),
        ("open ended", fall_back + 90 * MINUTE, datetime(9999, 12, 31)),
        ("long ago", datetime(1900, 1, 1), datetime(1970, 1, 2)),
    ]
    return [event(*window, seq=seq) for seq, window in enumerate(windows)]


def _make_readings(rng: random.Random) -> tuple[list[dict], list[dict]]:
    rows = []
    for machine in MACHINES:
        for start in STARTS:
            ts = (
                datetime(1969, 12, 31, 22)
                if machine == MACHINES[-1] and start == STARTS[1]
                else start
            )
            current_values = {
                name: rng.choice(values) for name, values in SENSORS.items()
            }
            for _ in range(45):
                for sensor_index, (name, values) in enumerate(SENSORS.items()):
                    current_values[name] = (
                        rng.choice(values)
                        if rng.random() < 0.3
                        else current_values[name]
                    )
                    sensor_type = ("Cond", "Vib", "Tmp")[sensor_index % 3]
                    row = {
                        "ts": ts,
                        "parameter_id": (
                            "C1" if name == "motor_load" else f"P{sensor_index}"
                        ),
                        "parameter_name": name,
                        "unit": "-" if name == "run_state" else "u",
                        "value": (
                            rng.choice(EDGE_CASE_VALUES)
                            if rng.random() < 0.06
                            else str(current_values[name])
                        ),
                        "source_file": _path(machine, start, sensor_type),
                        "sensor_type": sensor_type,
                        "plant_code": machine[0],
                        "machine_no": machine[1],
                        "file_date": start.date(),
                    }
                    rows += [row] * (rng.random() < 0.93)
                    # Keep the first machine free of conflicting readings so its data can be extracted.
                    if machine != MACHINES[0] and rng.random() < 0.04:
                        rows.append({**row, **_random_overrides(rng, values)})
                ts += (
                    rng.choice(STEPS)
                    if rng.random() < 0.95
                    else rng.choice([30 * MINUTE, 13 * HOUR])
                )
    rows = list({tuple(row.items()): row for row in rows}.values())
    stored = [row for row in rows if rng.random() < 0.9]
    corrected = [
        {**row, "value": rng.choice(EDGE_CASE_VALUES)} for row in rng.sample(rows, 60)
    ]
    return stored, rng.choices(rows, k=2500) + corrected


def _random_overrides(rng: random.Random, values: list) -> dict:
    return rng.choice(
        [
            {"ts": None},
            {"value": str(rng.choice(values))},
            {"value": None},
            {"unit": "U"},
            {"parameter_id": f"P{rng.randrange(40)}"},
            {"parameter_name": "-"},
        ]
    )


def _make_log_files(rng: random.Random) -> list[dict]:
    def make_csv(start: datetime) -> str:
        return CSV_HEADER + CSV_BODY_TEMPLATE.format(
            day=f"{start.year}/{start.month}/{start.day}", hour=start.hour
        )

    mutations = [
        lambda text: text.encode("utf-8-sig"),
        lambda text: text.encode("shift_jis") + b"\x87\x40",
        lambda text: text.replace("C1", "V1")
        .replace("\n", ",,\r\n")
        .encode("shift_jis"),
        lambda text: text.replace("C4", "T4").replace("\n", "\r").encode("shift_jis"),
        lambda text: (text + '1,"open').encode("shift_jis"),
        lambda text: (text + "1,2,3,4,5,6,7,8,9").encode("shift_jis"),
        lambda text: text.replace(",V\n", "\n").encode("shift_jis"),
        lambda text: CSV_HEADER.encode("shift_jis"),
        lambda text: b"",
    ] + [lambda text: text.encode("shift_jis")] * 4
    files, members = [], []
    for machine in MACHINES[1:]:
        for start in STARTS:
            for sensor_type in ("Cond", "Vib", "Tmp", "Aux"):
                path, data = _path(machine, start, sensor_type), rng.choice(mutations)(
                    make_csv(start)
                )
                mtime_offset = rng.choice(
                    [-HOUR, 20 * MINUTE + TICK, 2 * HOUR, 9000 * HOUR]
                )
                files += [(path, start + mtime_offset, data)] * (rng.random() < 0.8)
                if rng.random() < 0.3:
                    members.append(
                        (
                            rng.choice(["", "Vib/", "保存/"]) + path,
                            rng.choice(mutations)(make_csv(start)),
                        )
                    )
    trial_start = STARTS[0] + 2 * HOUR
    valid_csv = make_csv(trial_start).encode("shift_jis")
    bad_checksum_zip = make_archive(
        ("AB#1050124050000_Vib.csv", valid_csv), compression=zipfile.ZIP_STORED
    ).replace(b"C3", b"C9")
    extra_files = {
        _path(MACHINES[0], trial_start, "Cond"): valid_csv,
        "logs/_hidden/.a b%20c/AB#1050124050000_Vib_Y.v2.CSV": valid_csv,
        "AB#1010169000000_Tmp.csv": valid_csv,
        "logs/AB#1311268235959_Tmp.csv": valid_csv,
        "logs/AB#1310224000000_Tmp.csv": valid_csv,
        "logs/AB#1050124050060_Tmp.csv": valid_csv,
        "logs/AB#050124050000_Tmp.csv": valid_csv,
        "logs/ab#1050124050000_Tmp.csv": valid_csv,
        "logs/AB#1050124050000_Tmp.csv.bak": valid_csv,
        "logs/AB/one.zip": make_archive(
            *members,
            ("Vib/", b""),
            ("AB#2050124050000_Tmp.zip", make_archive(*members[:1])),
        ),
        "logs/AB/two.ZIP": make_archive(
            *((name, valid_csv) for name, _ in members[:6]),
            (members[0][0], b"last entry wins"),
        ),
        "logs/KVR/checksum.zip": bad_checksum_zip,
        "logs/KVR/cut.zip": make_archive(*members)[:200],
        "logs/KVR/AB#9050124050000_Tmp.zip": b"",
        "logs/KVR/empty.zip": make_archive(),
    }
    files += [
        (path, rng.choice([STARTS[-1], datetime(2025, 1, 1)]), data)
        for path, data in extra_files.items()
    ]
    return [
        dict(zip(("file_path", "modified_at", "file_bytes"), file)) for file in files
    ]


def _make_marks(
    rng: random.Random, paths: list[str], events: list[dict], count: int
) -> list[dict]:
    offsets = [-HOUR, HOUR] + [0 * HOUR] * 4
    return [
        {
            "mark_no": 3 * i - 50,
            "source_file": rng.choice(paths),
            "source_zip": rng.choice([None, "a.zip", "b.zip"]),
            "event": window["event"],
            "start_time": window["start_time"] + rng.choice(offsets),
            "end_time": window["end_time"] + rng.choice(offsets),
        }
        for i, window in enumerate(rng.choices(events + events[:2], k=count))
    ]


def _make_extract_requests(rng: random.Random, events: list[dict]) -> list[dict]:
    time_bounds = [None] * 8 + [
        start + minutes * MINUTE for start in STARTS for minutes in (0, 70)
    ]
    sensor_filters = [
        None,
        [],
        [None],
        ["vib_rms", None, "vib_rms", "nothing"],
        ["Vib_RMS", "run_state"],
        ["shaft_speed"],
    ]
    return [
        {
            "request_id": request_id,
            **dict(
                zip(
                    ("plant_code", "machine_no"), rng.choice([*MACHINES, ("KVR", None)])
                )
            ),
            "start_time": rng.choice(time_bounds),
            "end_time": rng.choice(time_bounds),
            "event": rng.choice(
                [None, "", "unknown", rng.choice(events)["event"], events[0]["event"]]
            ),
            "sensor_names": rng.choice(sensor_filters),
            "row_limit": rng.choice([None, -1, 0, 1, 7, 60, 60, 2**31 - 1]),
        }
        for request_id in range(150)
    ]


def _make_ingest_requests(rng: random.Random, events: list[dict]) -> list[dict]:
    valid_events = [
        {
            **window,
            "start_time": window["start_time"].isoformat(),
            "end_time": f"{window['end_time']:%F %H:%M}",
        }
        for window in events
    ]
    invalid_times = [
        None,
        "",
        " 2024-01-05",
        "2024/01/05",
        "2024-02-30",
        "2024-01-05T24:00",
        "2024-01-05T03",
        "0000-01-01",
    ]
    invalid_events = [
        None,
        {**valid_events[0], "description": None},
        {**valid_events[0], "start_time": "2024-01-05T03:00:00Z"},
    ]
    invalid_events += [{**valid_events[0], "end_time": text} for text in invalid_times]
    patterns = [
        None,
        [],
        [""],
        ["Vib", None],
        ["Vib"],
        ["Cond", ".csv"],
        ["Cond", ".csv"],
    ]
    event_lists = [
        None,
        [],
        valid_events,
        valid_events,
        valid_events[:1],
        valid_events[3:6],
    ]
    return [
        {
            "run_id": run_id,
            "target_folder": rng.choice(
                [None, "", "logs", "logs", "logs/A", "logs/AB", "logs/KVR"]
            ),
            "name_patterns": rng.choice(patterns),
            "text_encoding": "utf-8",
            "run_label": None if run_id == 5 else "",
            "event_list": event_list,
        }
        for run_id, event_list in enumerate(
            [[valid_events[1], entry] for entry in invalid_events]
            + rng.choices(event_lists, k=80)
        )
    ]
