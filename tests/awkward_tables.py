"""Small test tables covering edge cases: nulls, ties, boundary values, extreme numbers and unsorted rows.

All data is synthetic, including the deliberately corrupted lines and payloads.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stridewind.schemas import SENSOR_FOLDERS, SENSORS, WEATHER_FIELDS
from stridewind.sources.tables import TABLE_SCHEMAS

# Shortly before midnight UTC on the night of the European daylight saving time transition.
START = datetime(2024, 3, 30, 23, 50, tzinfo=UTC)
TENTH_SECOND_NS = 100_000_000
HARD_SPACE, WIDE_SPACE, LINE_SEPARATOR, BYTE_ORDER_MARK = map(
    chr, (0xA0, 0x3000, 0x2028, 0xFEFF)
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ACTIONS = ["A", "A", "B", "a", "", None, "Ñ", "😀", "ｚ"]
_PROVINCES = ["MADRID", "MADRID", "A CORUÑA", "Madrid", "", None]
_CELLS = [
    *"12,5|-3,2|007|+4|,5|5,|1_000|1__0|NULL|none|NaN|-|Varias|Ip|<0,1|inf|12,5 mm|14:30|5.x|1.234,5|1e3".split(
        "|"
    ),
    *"1,5e3|1.5e3d|1,0e999|2147483647,9|2147483648|-2147483648,9|-0,4|+|٣|0x10|1_0 mm||  ".split(
        "|"
    ),
    f"{HARD_SPACE}8,1{WIDE_SPACE}",
    f"3{LINE_SEPARATOR}4",
    None,
]


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write the named table as Parquet. Row values must follow the column order of its schema."""
    fields = [
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, TABLE_SCHEMAS[name].split(","))
    ]
    columns = [[row[index] for row in rows] for index in range(len(fields))]
    pq.write_table(
        pa.table(columns, schema=pa.schema(fields)), folder / f"{name}.parquet"
    )


def write_files(root: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def _generate_arrivals(rng: random.Random, count: int) -> list[tuple[int, datetime]]:
    """Generate topic offsets with gaps, and timestamps with ties, minute boundaries and hours-long delays."""
    offset, current_time, arrivals = -5, START, []
    for _ in range(count):
        offset += rng.choice([1, 1, 1, 7, 2**45])
        current_time += timedelta(
            seconds=rng.choices([0, 5, 30, 600], [60, 30, 9, 1])[0]
        )
        delay = rng.choices([0, 1e-6, 120, 180, 5 * 3600], [85, 6, 4, 4, 1])[0]
        arrivals.append((offset, current_time - timedelta(seconds=delay)))
    return arrivals


def _generate_recording(
    rng: random.Random, sensor: str | None, usid: int | None, ts: int, length: int
) -> list[tuple]:
    intervals_ns = [
        TENTH_SECOND_NS // 2,
        TENTH_SECOND_NS,
        TENTH_SECOND_NS + 1,
        3 * TENTH_SECOND_NS // 2,
        5 * TENTH_SECOND_NS,
        50 * TENTH_SECOND_NS,
        50 * TENTH_SECOND_NS + 1,
        2**37,
    ]
    action = "A"
    reading = (0.0, 0.0, 0.0)
    repeats_left = 0
    samples = []
    for _ in range(length):
        if rng.random() < 0.04:
            action = rng.choice(_ACTIONS)
        repeats_left = (
            rng.choice([3, 4, 9]) if rng.random() < 0.02 else max(repeats_left - 1, 0)
        )
        if not repeats_left:
            signal = 3 * math.sin(ts % 2**40 / TENTH_SECOND_NS) + (
                40 if rng.random() < 0.02 else 0
            )
            reading = (
                rng.choice([0.0, -0.0, 1.5]),
                round(10 + signal, 2),
                round(rng.gauss(0, 1), 2),
            )
        samples.append((sensor, usid, action, ts, *reading))
        ts = min(
            ts + rng.choices(intervals_ns, [55, 36, 3, 3, 1, 0.7, 0.7, 0.6])[0],
            2**63 - 1,
        )
    return samples


def _generate_motion_samples(rng: random.Random) -> list[tuple]:
    samples = []
    start_times = {
        1: -30 * TENTH_SECOND_NS,
        2: 2**36 - 40 * TENTH_SECOND_NS,
        -5: 2**50 - 20 * TENTH_SECOND_NS,
        2**40: 2**63 - 90 * TENTH_SECOND_NS,
    }
    for sensor in SENSORS:
        for usid, ts in start_times.items():
            samples += _generate_recording(rng, sensor, usid, ts, 110)
    samples += _generate_recording(rng, "phone_accel", 2**40, -(2**63), 40)
    samples += _generate_recording(rng, "Phone_Accel", 1, 0, 30) + _generate_recording(
        rng, None, None, 0, 10
    )
    samples += [
        (
            "watch_accel",
            3,
            "A",
            index * TENTH_SECOND_NS,
            0.0,
            50.0 if index == 0 else 9.8,
            0.0,
        )
        for index in range(30)
    ]
    samples += [
        ("phone_accel", 4, "B", 0, float(index % 3), 1.0, 1.0) for index in range(200)
    ]
    samples += [(*row[:4], 99.0, *row[5:]) for row in rng.sample(samples, 60)]
    samples = [
        tuple(None if rng.random() < 0.005 else value for value in row)
        for row in samples
    ]
    rng.shuffle(samples)
    return [
        (offset, *row, arrival_ts)
        for row, (offset, arrival_ts) in zip(
            samples, _generate_arrivals(rng, len(samples))
        )
    ]


def _messages(
    rng: random.Random, records: list[dict], numeric_fields: list[str]
) -> list[tuple]:
    values = [
        '"7"',
        '""',
        '"NaN"',
        "true",
        "[1]",
        "{}",
        "NaN",
        "-Infinity",
        "1e999",
        "7.0",
        "81.6",
        "-0.9",
        "1e2",
    ]
    values += [
        "null",
        "01",
        "+1",
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
    ]
    payloads = [
        None,
        "",
        " \t\r\n",
        HARD_SPACE,
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{}",
        "\n{ }\n",
        "{",
        '{"a": 1,}',
    ]
    payloads += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": "NaN"}',
        '{"a": "\t"}',
        '{"": [], "_unread": "x", "X": false}',
    ]
    payloads += ['{"meta": {"x": "deep", "more": [1, {"a": null}]}, "\\u0061": 1.5}']
    payloads += [
        f'{{"{name}": {value}}}' for name in numeric_fields for value in values
    ]
    payloads += [
        json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records
    ]
    rng.shuffle(payloads)
    return [
        (*envelope, payload)
        for envelope, payload in zip(_generate_arrivals(rng, len(payloads)), payloads)
    ]


def _generate_weather_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for offset, arrival_ts in _generate_arrivals(rng, 400):
        station = rng.choice(["0076", "0076", "76", "B", "", None, f"once {offset}"])
        name = rng.choice(['EL "ALTO"\\\n', "", None])
        altitude = rng.choice([-3, None])
        station_metadata = station, name, rng.choice(_PROVINCES), altitude
        gust = rng.choice([9.9, 10.0, 15.0, 22.0, None])
        wind = rng.choice([*range(38), 99, None]), rng.choice([2.5, None]), gust
        measurements = rng.choice([1e-7, 12.5, None]), rng.choice([0.0, 0.1, None])
        rows.append(
            (
                offset,
                *station_metadata,
                *measurements,
                *wind,
                rng.choice([81, None]),
                None,
                arrival_ts,
            )
        )
    return rows + rng.choices(rows, k=40) + rows[:1] * 100


def _generate_daily_cells(rng: random.Random) -> list[tuple]:
    dates = ["2023-02-30", "0000-01-01", "2023-1-05", "05/01/2023", "2023-01", "", None]
    dates += ["2023-12-01T00", " 2023-12-01\t"]
    rows = []
    for station_index, station in enumerate(["0076", "76", "a", "A", "Ñ1"]):
        for day_offset in range(130):
            if rng.random() < 0.06 or 40 < day_offset < 44 + station_index:
                continue
            cells = {
                "fecha": str(date(2023, 10, 1) + timedelta(days=day_offset)),
                "indicativo": station,
                "nombre": (
                    f"site {station_index + day_offset // 50 % 2}"
                    if station_index != 2
                    else "alone"
                ),
                "provincia": "MADRID",
                "altitud": str(300 * station_index),
                "tmed": f"{rng.gauss(12 - 2 * station_index, 3):.1f}".replace(".", ","),
                "prec": rng.choices(["0,0", "0,9", "1", "Ip"], [85, 7, 6, 2])[0],
                **{
                    name: str(rng.randrange(20))
                    for name in ("dir", "velmedia", "racha", "hrmedia", "sol")
                },
            }
            for name in cells:
                if rng.random() < 0.02:
                    cells[name] = rng.choice(dates if name == "fecha" else _CELLS)
            rows.append(tuple(cells.values()))
    rows += [(*row[:5], rng.choice(_CELLS), *row[6:]) for row in rng.sample(rows, 30)]
    rows += [
        (f"{year}-10-10", "old", *[cell] * 10) for year, cell in enumerate(_CELLS, 1570)
    ]
    for day in range(1, 20):
        rows += [
            (f"2023-05-{day:02d}", f"flat {n}", "-", "FLAT", str(n), "0,1", *[""] * 6)
            for n in (1, 2)
        ]
    return [(3 * index - 7, *row, *[None] * 5) for index, row in enumerate(rows)]


def _to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    rows = []
    for file_index, (path, lines) in enumerate(files.items()):
        start, step = [(1, 1), (5, 3), (99_990, 1)][file_index % 3]
        rows += [(path, start + step * index, line) for index, line in enumerate(lines)]
    return rows


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    lines = ["1600,A,250000000000001,-0.36,8.79,1.05;", "\t1600 , B , 1 ,1,2,3 ; "]
    lines += ["1600,,1,1,2,3", "+7,A,-1,1e3,.5,5.;"]
    lines += ["1_600,A,1,1_0.5,2e1_0,3;", '7,"Ñ\\",9223372036854775807,1e-320,2,3']
    lines += ["7,null,1,1,2,3;", "-0,😀,007,1,2,3"]
    lines += ["", ";", " x ", ";;", "1,A,1,1,2,3;;", "1,A,1,1,2;", "1,A,1,1,2,3,"]
    lines += ["usid,action,ts,x,y,z", "7.0,A,x,1,2,3"]
    invalid_axis_values = (
        "",
        "1.5f",
        "0x1p3",
        "nan",
        "Infinity",
        "1e999",
        "1__0",
        "_1",
        ".",
        "٣",
    )
    lines += [f"1,A,1,{value},2,3;" for value in invalid_axis_values]
    lines += ["2147483648,A,1,1,2,3", "1,A,9223372036854775808,1,2,3"]
    lines += [f"{HARD_SPACE}1,a{LINE_SEPARATOR}b,1,1,2,3;{WIDE_SPACE}"]
    filenames = [
        "w_9.txt",
        "w_10.txt",
        "W 1 (copy).log",
        "_first",
        ".hidden",
        "a+b%20c.gz",
        "k=v",
        "[x]*{y}?",
        "año:1~2",
    ]
    filenames += ["ñ" * 120, "_spark_metadata"]
    files = {
        f"{rng.choice([*SENSOR_FOLDERS])}/{name}": rng.sample(lines, len(lines))
        for name in filenames
    }
    files["raw/watch/gyro/long.txt"] = [f"{BYTE_ORDER_MARK}{lines[0]}", *lines * 8]
    files["raw/phone/accel/old"] = lines[:2]
    unrecognized_paths = [
        "raw/phone/accel/old/a",
        "raw/phone/accel/k=1/a",
        "raw/Phone/accel/a",
        "raw/phone/baro/a",
    ]
    unrecognized_paths += [
        "x/raw/phone/gyro/a",
        "/raw/phone/gyro/a",
        "raw/phone/baro/../gyro/a",
    ]
    files |= dict.fromkeys(unrecognized_paths, lines[:3])
    return _to_line_rows(files)


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def generate_record() -> str:
        cells = rng.choices(
            [*_CELLS[:-1], 'EL "ALTO", SUR', '"', "a\\"], k=rng.choice([2, 11, 11, 14])
        )
        return ",".join(
            '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"') else cell
            for cell in cells
        )

    headers = [
        ",".join(WEATHER_FIELDS),
        f'{BYTE_ORDER_MARK}"Sol", HRMEDIA{HARD_SPACE},provincia',
    ]
    headers += ['TMED,"a, tmed",tmed,,prec', "lote,turno", "", "nombre"]
    files = {
        f"exports/{index}.csv": [
            header,
            *(generate_record() for _ in range(25)),
            "",
            "  ",
            ",,,",
            '"",""',
            header,
        ]
        for index, header in enumerate(headers)
    }
    return _to_line_rows(
        {
            **files,
            "exports/pending.csv": headers[:1],
            "_other/a b.CSV": [headers[0], generate_record()],
        }
    )


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    samples = _generate_motion_samples(rng)
    readings = _generate_weather_readings(rng)
    sample_records = [
        dict(zip(("sensor", "usid", "action", "ts", "x", "y", "z"), row[1:]))
        for row in samples[:400]
    ]
    reading_records = [dict(zip(WEATHER_FIELDS, row[1:])) for row in readings]
    tables = {
        "motion_samples": samples,
        "motion_messages": _messages(rng, sample_records, ["usid", "ts", "x"]),
        "motion_log_lines": _generate_log_lines(rng),
        "weather_readings": readings,
        "weather_messages": _messages(rng, reading_records, ["dir", "tmed"]),
        "weather_daily_cells": _generate_daily_cells(rng),
        "weather_csv_lines": _generate_csv_lines(rng),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))
