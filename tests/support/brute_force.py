"""Reference implementation of cataloguing, parsing and loading, one file and one character at a time.

SQL cannot unzip or decode, so the file jobs are compared against this slow but simple implementation.
"""

import io
import re
import zipfile
import zlib
from collections import defaultdict, namedtuple
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from plantlog.functions.csv_text import MISSING_VALUES
from plantlog.queries.dataset import ENCODING, NAME_PATTERNS
from plantlog.schemas import READINGS

Reading = namedtuple("Reading", READINGS.names)


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_filename_prefix(path: str) -> str:
    return path.rpartition("/")[2].partition("_")[0]


def build_datetime(*parts) -> datetime | None:
    try:
        return datetime(*(int(part or 0) for part in parts))
    except ValueError:
        return None


def parse_log_timestamp(text: str | None) -> datetime | None:
    pattern = r"(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?)?"
    match = re.fullmatch(pattern, (text or "").strip(" "), re.ASCII)
    return match and build_datetime(
        *match.groups()[:6], (match[7] or "").ljust(6, "0")[:6]
    )


def parse_number(text: str | None) -> float | None:
    try:
        return (
            float(text)
            if text and all(" " <= char <= "~" or "\t" <= char <= "\r" for char in text)
            else None
        )
    except ValueError:
        return None


def split_csv(text: str) -> list[list[str]] | None:
    """Split cleaned CSV text into records, or return None if a quote is unterminated."""
    records = []
    cells = [""]
    raw_record = ""
    state = "start"
    for char in text + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            cells[-1] += "" if char == '"' else char
        elif char == "\n":
            records += [cells] if raw_record.strip(" \t") else []
            cells, raw_record, state = [""], "", "start"
            continue
        elif char == ",":
            cells, state = [*cells, ""], "start"
        elif char == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        else:
            cells[-1], state = cells[-1] + char, "plain"
        raw_record += char
    return None if state == "quoted" else records


@dataclass
class ParsedLog:
    """The possibly partial result of parsing one log; `stage` names the stage that failed, if any."""

    stage: str | None = None
    lines: list[str] | None = None
    columns: list[dict] = field(default_factory=list)
    rows: list[list] = field(default_factory=list)


def parse_text(text: str) -> ParsedLog:
    lines = [re.sub(",*$", "", line) for line in text.splitlines()]
    records = split_csv("\n".join(lines))
    field_counts = [len(record) for record in records or []]
    if len(field_counts) < 3 or field_counts[:3] != [max(field_counts)] * 3:
        return ParsedLog("parse", lines)
    parsed, seen_headers = ParsedLog(None, lines), []
    for column_no in range(field_counts[0]):
        header = [
            records[level][column_no] or f"Unnamed: {column_no}_level_{level}"
            for level in range(3)
        ]
        column = dict(
            zip(
                ("parameter_id", "parameter_name", "unit"),
                (text.strip() for text in header),
            )
        )
        status_checks = {
            "time": column_no == 0,
            "duplicate": header in seen_headers,
            "placeholder": column["parameter_name"] == column["unit"] == "-",
            "kept": True,
        }
        parsed.columns.append(
            {
                **column,
                "column_no": column_no,
                "status": next(filter(status_checks.get, status_checks)),
            }
        )
        seen_headers.append(header)
    for record in records[3:]:
        padded = record + [""] * (field_counts[0] - len(record))
        parsed.rows.append(
            [None if cell in MISSING_VALUES else cell for cell in padded]
        )
    return parsed


@dataclass
class Log:
    source_file: str
    source_zip: str | None
    data: bytes | None
    plant_code: str
    machine_no: str
    sensor_type: str
    start_time: datetime | None
    end_time: datetime | None
    parses: dict = field(default_factory=dict)

    @property
    def key(self) -> dict:
        return {"source_file": self.source_file, "source_zip": self.source_zip}

    @property
    def prefix(self) -> str:
        return get_filename_prefix(self.source_file)

    def matches(self, patterns) -> bool:
        match_target = (
            self.source_file if self.source_zip else self.source_file.rpartition("/")[2]
        )
        return any(pattern in match_target for pattern in patterns)

    def events(self, events: list[dict], until: datetime | None = None) -> list[dict]:
        until = until or self.end_time
        return [
            event
            for event in events
            if not (event["start_time"] > until or event["end_time"] <= self.start_time)
        ]

    def parse(self, encoding: str = ENCODING) -> ParsedLog:
        if self.data is None:
            return ParsedLog("read")
        if encoding not in self.parses:
            try:
                self.parses[encoding] = parse_text(
                    self.data.decode(encoding.replace("utf-8", "utf-8-sig"))
                )
            except UnicodeDecodeError:
                self.parses[encoding] = ParsedLog("decode")
        return self.parses[encoding]

    def readings(self, encoding: str = ENCODING) -> list[Reading]:
        parsed = self.parse(encoding)
        metadata = (
            self.source_file,
            self.sensor_type,
            self.plant_code,
            self.machine_no,
            self.start_time.date(),
        )
        return [
            Reading(
                ts,
                col["parameter_id"],
                col["parameter_name"],
                col["unit"],
                row[col["column_no"]],
                *metadata,
            )
            for row in parsed.rows
            for ts in [parse_log_timestamp(row[0])]
            for col in parsed.columns
            if col["status"] == "kept"
        ]


class Folder:
    def __init__(self, files: list[dict]):
        self.members = []
        self.broken_archives = []
        self.named = []
        for file in files:
            path = file["file_path"]
            if path.lower().endswith(".zip"):
                self._open_archive(path, file["file_bytes"])
            if path.lower().endswith(".csv"):
                self._add(path, None, file["file_bytes"], file["modified_at"])
        self.named.sort(key=lambda log: (log.source_file, log.source_zip or ""))

    def catalog(self, patterns=NAME_PATTERNS) -> list[Log]:
        """Return the logs that have a valid start time and match `patterns`, in order of precedence."""
        return [log for log in self.named if log.start_time and log.matches(patterns)]

    def sets(self) -> dict[str, list[Log]]:
        return group_by(self.catalog(), lambda log: log.prefix)

    def _open_archive(self, path: str, data: bytes) -> None:
        if not zipfile.is_zipfile(io.BytesIO(data)):
            self.broken_archives.append(path)
            return
        archive = zipfile.ZipFile(io.BytesIO(data))
        for name in {name for name in archive.namelist() if not name.endswith("/")}:
            size = archive.getinfo(name).file_size
            self.members.append(
                {"source_zip": path, "internal_path": name, "member_bytes": size}
            )
            try:
                self._add(name, path, archive.read(name), datetime.max)
            except (zipfile.BadZipFile, zlib.error):
                self._add(name, path, None, datetime.max)

    def _add(
        self,
        path: str,
        archive_path: str | None,
        data: bytes | None,
        modified_at: datetime,
    ) -> None:
        prefix, _, suffix = path.rpartition("/")[2].partition("_")
        plant_code, _, digits = prefix.partition("#")
        sensor_type = suffix.partition(".")[0]
        if (
            re.fullmatch("[A-Z]+", plant_code)
            and re.fullmatch("[0-9]{13,}", digits)
            and sensor_type
        ):
            day, month, year, *time_parts = re.findall("..", digits[-12:])
            start = build_datetime(
                1969 + (int(year) - 69) % 100, month, day, *time_parts
            )
            end = start and min(modified_at, start + timedelta(hours=2))
            self.named.append(
                Log(
                    path,
                    archive_path,
                    data,
                    plant_code,
                    digits[:-12],
                    sensor_type,
                    start,
                    end,
                )
            )


@dataclass
class Run:
    pending: list[Log]
    rejected: list[Log]
    productive: set[str]
    added: set[Reading]
    marks: list[dict]


class MemoryStore:
    def __init__(self, readings=(), ledger=()):
        self.readings = {Reading(**row) for row in readings}
        self.ledger = {(row["source_file"], row["event"]): row for row in ledger}

    def covers(self, log: Log, event: dict) -> bool:
        entry = self.ledger.get((log.source_file, event["event"]))
        return (
            bool(entry)
            and entry["start_time"] <= event["start_time"]
            and event["end_time"] <= entry["end_time"]
        )

    def pending(self, logs: list[Log], events: list[dict]) -> list[Log]:
        return [
            log
            for log in logs
            if not all(self.covers(log, event) for event in log.events(events))
        ]

    def ingest(
        self, folder: Folder, events: list[dict], encoding: str = ENCODING
    ) -> Run:
        pending = self.pending(folder.catalog(), events)
        file_sets = folder.sets()
        new_readings = {
            reading for _, reading in self.owned_readings(pending, encoding)
        } - self.readings
        self.readings |= new_readings
        nonempty_prefixes = {log.prefix for log in pending if log.readings(encoding)}
        updates = [
            {**event, **log.key, "mark_no": event["seq"]}
            for log in pending
            if log.prefix in nonempty_prefixes and not log.parse(encoding).stage
            for event in log.events(
                events, until=max(sibling.end_time for sibling in file_sets[log.prefix])
            )
        ]
        for update in sorted(updates, key=lambda update: update["seq"]):
            key = update["source_file"], update["event"]
            entry = self.ledger.setdefault(key, update)
            if update["end_time"] > entry["end_time"]:
                self.ledger[key] = {**update, "source_zip": entry["source_zip"]}
        return Run(
            pending,
            [log for log in pending if log.parse(encoding).stage],
            nonempty_prefixes,
            new_readings,
            updates,
        )

    def owned_readings(
        self, logs: list[Log], encoding: str = ENCODING
    ) -> list[tuple[Log, Reading]]:
        stored_sources = defaultdict(set)
        owners = {}
        selected = []
        for source_file, parameter_id in {
            (reading.source_file, reading.parameter_id) for reading in self.readings
        }:
            stored_sources[get_filename_prefix(source_file), parameter_id].add(
                source_file
            )
        for log in logs:
            for reading in log.readings(encoding):
                parameter_key = log.prefix, reading.parameter_id
                if (
                    stored_sources[parameter_key] <= {log.source_file}
                    and owners.setdefault(parameter_key, log) is log
                ):
                    selected.append((log, reading))
        return selected
