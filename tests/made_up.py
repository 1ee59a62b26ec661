"""Builders for small raw test tables. All people, places and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlens import domain
from wardlens.sources import raw
from wardlens.sources.feeds import FEEDS

NBSP, EM_SPACE = chr(0xA0), chr(0x2003)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TABLES = {
    "admissions": raw.ADMISSIONS,
    "visits": raw.ER_VISITS,
    "figures": raw.WAIT_TIMES,
    "requests": raw.SCORING_REQUESTS,
    "lines": raw.LANDING_LINES,
}


def write_parquet_file(table: raw.RawTable, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in table.columns.items()
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_raw_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all five raw tables, leaving a table empty if no rows are given for it."""
    for name, table in _TABLES.items():
        write_parquet_file(table, rows.get(name, []), Path(table.location(data_dir)))
    return str(data_dir)


def make_admission(source_row: int, **overrides) -> dict:
    """Build a raw admission record whose defaults pass every quality check."""
    return {
        "source_row": source_row,
        "name": "Ada Quill",
        "age": 40,
        "gender": "Female",
        "blood_type": "O+",
        "medical_condition": "Asthma",
        "date_of_admission": "2023-03-01",
        "doctor": "Bo Larch",
        "hospital": "North Clinic",
        "insurance_provider": "Fern Mutual",
        "billing_amount": 1000.0,
        "room_number": 101,
        "admission_type": "Urgent",
        "discharge_date": "2023-03-05",
        "medication": "Calmexin",
        "test_results": "Normal",
        "received_at": datetime(2023, 3, 6),
    } | overrides


def make_visit(source_row: int, **overrides) -> dict:
    """Build a raw ER visit record whose defaults pass every quality check."""
    return {
        "source_row": source_row,
        "visit_id": f"V{source_row}",
        "patient_id": "P1",
        "hospital_id": "H1",
        "hospital_name": "North Clinic",
        "region": "Urban",
        "visit_datetime": "2023-03-01 09:30:00",
        "day_of_week": "Wednesday",
        "season": "Spring",
        "time_of_day": "Morning",
        "urgency_level": "Medium",
        "nurse_patient_ratio": 3,
        "specialist_count": 2,
        "facility_beds": 100,
        "time_to_registration_min": 5,
        "time_to_triage_min": 10,
        "time_to_doctor_min": 20,
        "total_wait_time_min": 35,
        "patient_outcome": "Discharged",
        "patient_satisfaction": 4,
        "received_at": datetime(2023, 3, 2),
    } | overrides


def make_wait_time(source_row: int, **overrides) -> dict:
    """Build a raw procedure wait time record whose defaults pass every quality check."""
    return {
        "source_row": source_row,
        "reporting_level": "Provincial",
        "province": "Eastmark",
        "indicator": "Hip Replacement",
        "metric": "50th Percentile",
        "data_year": "2015",
        "unit_of_measurement": "Days",
        "indicator_result": "100",
        "received_at": datetime(2016, 4, 1),
    } | overrides


def make_scoring_request(request_id: int, **overrides) -> dict:
    """Build a scoring request with the default field values from :func:`make_admission`."""
    request_fields = {
        "request_id": request_id,
        "requested_at": datetime(2025, 1, 1),
        "length_of_stay_days": 4,
    }
    return make_admission(0) | request_fields | overrides


_BLANKS = [None, "", " ", f"\t{NBSP}"]
_EDGE_CASE_DATES = [
    *_BLANKS,
    "2023-02-30",
    "0000-01-01",
    "03/01/2023",
    "2023-3-1",
    f" 2023-03-02{NBSP}",
    "1500-01-01",
]
_ADMISSION_EDGE_CASES = {
    "name": [
        *_BLANKS,
        "o'neil-SMITH",
        f"{EM_SPACE}zoë  DUPONT ",
        "иван ПЕТРОВ",
        "パエラ ito",
        "x" * 150,
        "4you",
    ],
    "age": [None, -1, 0, 17, 18, 34, 35, 54, 55, 74, 75, 120, 121],
    "gender": [*_BLANKS, "MALE ", "unknown"],
    "blood_type": [*_BLANKS, "ab+", " ab- ", "c+"],
    "medical_condition": [*_BLANKS, "CANCER", "type-2 diabetes"],
    "date_of_admission": _EDGE_CASE_DATES,
    "discharge_date": [*_EDGE_CASE_DATES, "2025-01-01"],
    "hospital": [*_BLANKS, "north clinic", 'The "Elm", Ward', "h" * 201],
    "insurance_provider": [*_BLANKS, "OakCare", "elm & o'ash \\ co"],
    "billing_amount": [
        None,
        float("nan"),
        float("inf"),
        -5.0,
        -0.004,
        0.0,
        0.125,
        2.675,
        1.005,
        99999999.99,
        1e8,
    ],
    "admission_type": [*_BLANKS, "elective", "Transfer"],
    "medication": [*_BLANKS, "calmexin XR"],
    "test_results": [*_BLANKS, "ABNORMAL", "pending"],
}
_VISIT_EDGE_CASES = {
    "visit_id": [None, "", "null", "v" * 60],
    "patient_id": [None, "p" * 21],
    "hospital_name": [None, "", "Visits Only"],
    "region": [*_BLANKS, " rural", "Eastmark"],
    "visit_datetime": [
        *_BLANKS,
        "2023-03-01 24:00:00",
        "2023-03-01T09:30:00",
        f"{NBSP}2023-03-12 02:30:00 ",
    ],
    "day_of_week": [None, "MONDAY", "Someday Soon"],
    "season": [None, "autumn"],
    "time_of_day": [None, "late night"],
    "urgency_level": [None, "low ", "other"],
    "nurse_patient_ratio": [None, -1],
    "facility_beds": [None, -1],
    "time_to_triage_min": [None, -999],
    "time_to_doctor_min": [None, -5, 0, 1, 15, 16, 30, 31, 60, 61],
    "total_wait_time_min": [None, -5, 0, 30, 31, 120, 121, 240, 241, 1441],
    "patient_outcome": [None, "left without being seen", "remark " * 10],
    "patient_satisfaction": [None, 0, 6],
}
_WAIT_TIME_EDGE_CASES = {
    "reporting_level": [*_BLANKS, "REGIONAL", "Hospital", "Clinic"],
    "province": [*_BLANKS, "île-verte", "CANADA"],
    "region": [" ", "north shore"],
    "indicator": [*_BLANKS, "cabg", "Ct Scan", "mri scan ", "KNEE replacement"],
    "metric": [*_BLANKS, "50TH PERCENTILE", "% meeting benchmark", "mean wait"],
    "data_year": [*_BLANKS, "2019FY", "2018.0", " 2012\t", "2007", "2030", "2031"],
    "unit_of_measurement": [None, "%", "DAYS", "weeks"],
    "indicator_result": [
        *_BLANKS,
        "n/a",
        ".",
        "1,204",
        "NaN",
        "<5",
        "1.2e2",
        "-3",
        "0",
        "+.125",
        "5.",
        "1e9",
    ],
}


def _inject_edge_cases(
    rows: list[dict], edge_cases: dict[str, list], rng: random.Random
) -> list[dict]:
    """Write each edge-case value into three random rows in place and return the rows shuffled."""
    for column, values in edge_cases.items():
        for value in values * 3:
            rng.choice(rows)[column] = value
    return rng.sample(rows, len(rows))


def odd_admissions(count: int = 1500) -> list[dict]:
    """Generate skewed admissions with duplicates and edge cases; a third share a name and a third a hospital."""
    rng, rows = random.Random(1), []
    for i in range(count):
        admission_date = date(2022, 11, 1) + timedelta(days=rng.randrange(500))
        discharge_date = admission_date + timedelta(days=rng.randrange(-1, 12))
        new_row = make_admission(
            0,
            name=rng.choice(
                [
                    "Unknown Patient",
                    *[f"Pat {rng.choice('ABCDEFGHIJ')} No {rng.randrange(30)}"] * 2,
                ]
            ),
            age=rng.randrange(30, 90),
            gender=rng.choice(domain.GENDERS),
            medical_condition=rng.choice(domain.CONDITIONS),
            date_of_admission=str(admission_date),
            discharge_date=str(discharge_date),
            hospital=rng.choice(["North Clinic", *[f"Clinic {rng.randrange(40)}"] * 2]),
            billing_amount=rng.lognormvariate(8, 1),
            admission_type=rng.choice(domain.ADMISSION_TYPES),
            medication=rng.choice(["Calmexin", "Dolorin"]),
            test_results=rng.choice(domain.TEST_RESULTS),
        )
        received_at = datetime(2023, 12, 25) + timedelta(hours=rng.randrange(336))
        is_duplicate = rows and rng.random() < 0.05
        rows.append(
            (rng.choice(rows) if is_duplicate else new_row)
            | {"source_row": 3 * i + 1, "received_at": received_at}
        )
    null_age_row = make_admission(2**40, name="Never Plausible", age=None)
    return [*_inject_edge_cases(rows, _ADMISSION_EDGE_CASES, rng), null_age_row]


def odd_visits(count: int = 900) -> list[dict]:
    """Generate skewed ER visits with corrections and edge cases; a third share a visit ID."""
    rng, rows = random.Random(2), []
    for i in range(count):
        arrived_at = datetime(2023, 2, 20) + timedelta(minutes=rng.randrange(30_000))
        urgency = rng.randrange(4)
        rows.append(
            make_visit(
                2 * i + 5,
                visit_id=rng.choice(["V0", *[f"V{rng.randrange(2000)}"] * 2]),
                hospital_name=f"Clinic {rng.randrange(30, 50)}",
                region=rng.choice(domain.VISIT_REGIONS),
                visit_datetime=str(arrived_at),
                day_of_week=domain.WEEKDAYS[min(arrived_at.weekday(), 5)],
                time_of_day=rng.choice(domain.TIMES_OF_DAY),
                urgency_level=domain.URGENCY_LEVELS[urgency],
                facility_beds=rng.randrange(50, 500),
                time_to_doctor_min=rng.randrange(70),
                total_wait_time_min=50 * urgency + rng.randrange(30),
                received_at=datetime(2023, 4, 1 + rng.randrange(3)),
            )
        )
    return _inject_edge_cases(rows, _VISIT_EDGE_CASES, rng)


def make_edge_case_wait_times(count: int = 1200) -> list[dict]:
    """Generate skewed wait times with gaps, conflicting reporting levels and edge cases; a third share a key."""
    rng, rows = random.Random(3), []
    for i in range(count):
        province = rng.choice(
            ["Eastmark", "Westmark", "Canada", f"Shire {rng.randrange(20)}"]
        )
        key_fields = {
            "province": province,
            "reporting_level": (
                "National"
                if province == "Canada"
                else rng.choice(["Provincial", "Regional"])
            ),
            "indicator": rng.choice(
                [*domain.JOINT_REPLACEMENTS * 2, "CABG", "Cardiac Repair"]
            ),
            "metric": rng.choice([*[domain.MEDIAN_METRIC] * 4, "Volume"]),
            "data_year": str(rng.choice([2008, 2024, *range(2008, 2025)])),
        }
        value_fields = {
            "indicator_result": f"{rng.uniform(40, 240):.1f}",
            "received_at": datetime(rng.randrange(2019, 2023), 1, 1),
        }
        rows.append(
            make_wait_time(
                5 * i, **value_fields, **(key_fields if rng.random() > 1 / 3 else {})
            )
        )
    return _inject_edge_cases(rows, _WAIT_TIME_EDGE_CASES, rng)


def make_edge_case_requests() -> list[dict]:
    cases = [
        {},
        {"age": None},
        {"age": -1},
        {"gender": "female"},
        {"medication": None, "blood_type": "Z"},
    ]
    cases += [
        {"billing_amount": float("nan")},
        {"billing_amount": float("inf")},
        {"length_of_stay_days": None},
    ]
    rows = [make_scoring_request(i, **overrides) for i, overrides in enumerate(cases)]
    return rows + [rows[0]] * 5


def make_edge_case_csv_lines() -> list[dict]:
    """Generate CSV lines for each feed with reordered, duplicate, missing and invalid headers and malformed records."""
    rng, lines = random.Random(4), []
    field_values = [
        "7",
        "-12",
        "3.50",
        " 4",
        "1234567890",
        "",
        '""',
        '"a,b"',
        '"say ""hi"""',
        "n/a",
        "é",
    ]
    for feed in FEEDS.values():
        columns = list(feed.headers.values())
        if feed.any_spelling:
            columns = [f" {column.replace('_', ' ').title()}* " for column in columns]
        headers = {
            "plain.csv": columns,
            "shuffled.csv": [
                *(f'"{column}"' for column in rng.sample(columns, len(columns))),
                "",
                "Extra",
                columns[0],
            ],
            "short.csv": columns[2:],
            "shouting.csv": [column.upper() for column in columns],
            "unclosed.csv": ['"' + columns[0], *columns[1:]],
        }
        files = {
            "null header.csv": [None, None, "1,2"],
            "one line.csv": [",".join(columns)],
        }
        for name, header in headers.items():
            records = [
                ",".join(rng.choices(field_values, k=len(header))) for _ in range(12)
            ]
            malformed = [
                None,
                "",
                records[0] + ",1",
                "1,2",
                '"open' + records[1].replace('"', ""),
                records[2] + 'x"y',
            ]
            blank_record = "," * (len(header) - 1)
            files[name] = ['"A title'] * feed.title_lines + [
                ",".join(header),
                *records,
                *malformed,
                blank_record,
            ]
        for name, texts in files.items():
            lines += [
                (i, {"feed": feed.name, "file_name": name, "line_text": text})
                for i, text in enumerate(texts)
            ]
    interleaved = sorted(lines, key=lambda line: line[0])
    rows = [line | {"line_id": 2 * i} for i, (_, line) in enumerate(interleaved)]
    return rng.sample(rows, len(rows))
