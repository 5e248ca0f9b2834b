"""Schemas for the motion and weather feeds and their recorded tables."""

from __future__ import annotations

from collections.abc import Mapping


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


AXES = ("x", "y", "z")
ACCELEROMETERS = ("phone_accel", "watch_accel")

# Maps each log directory, relative to the recording root, to its sensor.
SENSOR_FOLDERS = {
    "raw/phone/accel": "phone_accel",
    "raw/phone/gyro": "phone_gyro",
    "raw/watch/accel": "watch_accel",
    "raw/watch/gyro": "watch_gyro",
}
SENSORS = tuple(SENSOR_FOLDERS.values())

# Motion message fields: sensor, user ID, activity label, device time in nanoseconds and three axes.
MOTION_FIELDS = {
    "sensor": "string",
    "usid": "int",
    "action": "string",
    "ts": "bigint",
    "x": "double",
    "y": "double",
    "z": "double",
}

# Weather message fields: station code, name and province, altitude, mean temperature, precipitation,
# wind direction, mean wind speed, maximum gust, mean humidity and hours of sunshine.
WEATHER_FIELDS = {
    "indicativo": "string",
    "nombre": "string",
    "provincia": "string",
    "altitud": "int",
    "tmed": "double",
    "prec": "double",
    "dir": "int",
    "velmedia": "double",
    "racha": "double",
    "hrmedia": "int",
    "sol": "double",
}

MOTION_SCHEMA = to_ddl(MOTION_FIELDS)
WEATHER = to_ddl(WEATHER_FIELDS)

# Topic message schema: offset, arrival timestamp and payload.
MESSAGES = "msg_id bigint, arrival_ts timestamp, payload string"

# Text file schema, with one row per line.
LINES = "file_path string, line_no bigint, raw_line string"

MOTION_SAMPLES = f"msg_id bigint, {to_ddl({**MOTION_FIELDS, 'usid': 'bigint'})}, arrival_ts timestamp"
WEATHER_READINGS = f"msg_id bigint, {WEATHER}, arrival_ts timestamp"
WEATHER_CELLS = "row_no bigint, " + to_ddl(
    dict.fromkeys(
        ["fecha", *WEATHER_FIELDS, "tmin", "tmax", "horaracha", "presmax", "presmin"],
        "string",
    )
)
