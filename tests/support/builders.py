"""Builders for small synthetic test inputs."""

import io
import warnings
import zipfile
from datetime import date, datetime, timedelta

# A time zone with daylight saving exposes results that wrongly depend on the session time zone.
SESSION_TIME_ZONE = "America/New_York"

NOON = datetime(2024, 11, 21, 12)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_archive(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_reading(
    ts, value, name: str = "vib_rms", machine: str = "007", **overrides
) -> dict:
    return {
        "ts": ts,
        "parameter_id": f"P_{name}",
        "parameter_name": name,
        "unit": "u",
        "value": None if value is None else str(value),
        "source_file": f"AB#{machine}211124120000_Vib.csv",
        "sensor_type": "Vib",
        "plant_code": "AB",
        "machine_no": machine,
        "file_date": date(2024, 11, 21),
        **overrides,
    }


def event(name: str, start, end, seq: int = 0) -> dict:
    return {
        "seq": seq,
        "event": name,
        "description": "",
        "start_time": start,
        "end_time": end,
    }
