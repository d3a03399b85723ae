"""Random test tables with a high density of edge cases. All values are synthetic.

Timestamps are built from a few anchors plus offsets that match the jobs' thresholds, so ties and
exact boundary values are frequent. Strings are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

from wardmill.clinical import vocabulary
from wardmill.sources.schemas import SCHEMAS

ANCHOR_TIMESTAMPS = [
    datetime(2011, 12, 31),
    datetime(2019, 12, 31, 16),
    datetime(2021, 3, 14, 2, 30),
    datetime(2023, 6, 1),
    datetime(2023, 12, 31, 12),
    datetime(2024, 1, 1),
    datetime(2024, 5, 31),
]
DAY_OFFSETS = [
    0,
    0,
    0,
    0,
    1,
    2,
    3,
    7,
    8,
    29,
    30,
    31,
    32,
    60,
    61,
    179,
    180,
    181,
    270,
    271,
    365,
]
HOUR_OFFSETS = [0, 0, 0, 4, 8, 12, 16, 24]
TIME_JITTERS = [timedelta(0)] * 5 + [
    timedelta(microseconds=step) for step in (-1, 1, 59_999_999)
]
DELIVERY_DAYS = [
    date(2020, 1, 2),
    date(2023, 12, 31),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 3, 31),
    date(2024, 4, 1),
    date(2024, 5, 30),
]

PATIENT_IDS = [f"P{i}" for i in range(30)] + ["", " P1", "p1", "NA", "Ｐ1", "𝐏1"]
PROVIDER_IDS = [f"E{i}" for i in range(8)]
CODES = [f"F1{digit}.20" for digit in range(10)] + [
    "F11.10",
    "f11.2",
    "T40.2X1A",
    "t40.1",
    "T.40",
]
CODES += ["T40.5", "T35.0", "T36.0", "T65.9", "T66", "I10", "Z"]
DESCRIPTIONS = [
    "heroin use",
    "Heroin use",
    "methamphetamine use",
    "METHAMP",
    "cough",
    "",
    "pain",
]
REASONS = [
    "OVERDOSE",
    "Overdose?",
    "fall",
    "FALL",
    "Refill",
    "ÉTAT",
    "état",
    "PAIN",
    "\tPAIN",
    "X",
]
NOTES = [
    'said "ouch"\tand\nleft',
    "",
    "  ",
    "脚が痛い",
    "lost the prescription",
    "sore ribs " * 900,
]
MISSING_MARKERS = ["", "NA", "N/A", "NULL"]


class _RandomDataGenerator(random.Random):
    def pick(self, *values, null: float = 0.08):
        return None if self.random() < null else self.choice(values)

    def label(self, *values: str):
        text = self.pick(*values)
        transform = self.choice(
            [str] * 12 + [str.upper, str.lower, "{} ".format, " {}".format]
        )
        return None if text is None else transform(text)

    def patient(self):
        return "P0" if self.random() < 1 / 3 else self.pick(*PATIENT_IDS, null=0.05)

    def listing(self, values: list[str]):
        items = [self.choice(values + [""]) for _ in range(self.randint(1, 4))]
        return self.pick(self.choice([",", ", ", "  ,"]).join(items))

    def time(self) -> datetime:
        return self.near(
            self.choice(ANCHOR_TIMESTAMPS) + timedelta(days=self.choice(DAY_OFFSETS))
        )

    def near(self, time: datetime) -> datetime:
        return (
            time
            + timedelta(hours=self.choice(HOUR_OFFSETS))
            + self.choice(TIME_JITTERS)
        )

    def later(self, time: datetime, null: float = 0.08):
        return self.pick(
            self.near(time) + timedelta(days=self.choice([-1, *DAY_OFFSETS])), null=null
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(
    seed: int, encounter_count: int = 700
) -> dict[str, list[dict]]:
    """Generate rows for every upstream table, keyed by table name."""
    make = _RandomDataGenerator(seed)
    visits = [
        (encounter_id, make.patient(), make.time())
        for encounter_id in range(encounter_count)
    ]
    encounters = [
        _make_encounter(make, *visit) | {"loaded_at": load_date}
        for visit in visits
        for load_date in make.sample(DELIVERY_DAYS, make.choice([1, 1, 2, 3]))
    ]

    def make_child_rows(row_factory, count: int, parent_visits: list) -> list[dict]:
        return [
            row_factory(make, time)
            | {
                "pat_id": make.choice([patient_id] * 6 + [make.patient()]),
                "pat_enc_csn_id": make.pick(*[encounter_id] * 20, -5),
                "loaded_at": make.choice(DELIVERY_DAYS),
            }
            for encounter_id, patient_id, time in make.choices(parent_visits, k=count)
        ]

    tables_allowing_duplicates = {
        "encounters": encounters,
        "diagnoses": make_child_rows(_make_diagnosis, encounter_count // 2, visits),
        "medications": make_child_rows(
            _make_medication_order, encounter_count, visits[: encounter_count // 3]
        ),
        "flowsheets": make_child_rows(
            _make_flowsheet_score, encounter_count * 2, visits[: encounter_count // 8]
        ),
        "patients": [_make_patient(make) for _ in range(45)],
        "bridge_enrollment": [
            _make_bridge_contact(make, make.time()) for _ in range(40)
        ],
        "bridge_snapshots": _make_snapshots(make),
        "id_registry": [
            {
                "pat_id": make.pick(*PATIENT_IDS, "Q1", "Q2"),
                "pat_mrn_id": _make_mrn(make),
                "registry": make.choice(["hcv", "hiv", "HIV"]),
            }
            for _ in range(25)
        ],
        "clinic_visits": [_make_clinic_visit(make) for _ in range(250)],
    }
    return {
        name: make.with_repeats(rows)
        for name, rows in tables_allowing_duplicates.items()
    } | {
        "providers": [
            {
                "prov_id": provider_id,
                "specialty_list": make.listing(["Pain", "pain", "Unknown", "ÓPTICA"]),
            }
            for provider_id in PROVIDER_IDS
        ],
        "death_manifest": [
            _make_death_record(make) | {"line_no": 3 * i} for i in range(1, 160)
        ],
        "visit_file_lines": [
            line for i in range(12) for line in _make_visit_file(make, i)
        ],
    }


def _make_encounter(
    make: _RandomDataGenerator,
    encounter_id: int,
    patient_id: str | None,
    time: datetime,
) -> dict:
    time = make.choice([time] * 5 + [make.time()])
    departments = ["START"] * 7 + [
        "EMERGENCY",
        "URGENT CARE CENTER MAIN",
        "orla m venn chc",
    ]
    products = [
        value for rule in vocabulary.INSURANCE_CLASS.rules for value in rule.equals
    ]
    return {
        "pat_enc_csn_id": encounter_id,
        "pat_id": make.choice([patient_id] * 5 + [make.patient()]),
        "hsp_account_id": make.pick(1, 2**62),
        "contact_date": make.pick(time),
        "enc_type_nm": make.label(*vocabulary.FACE_TO_FACE_TYPES, "Letter"),
        "department_name": make.label(
            *departments, "watauga at magnolia", "northeast", ""
        ),
        "department_specialty": make.label("Addiction", "Family"),
        "appt_time": make.pick(make.near(time), null=0.2),
        "appt_status_nm": make.label("Completed", "Completed", "No Show", "Scheduled"),
        "rsn_for_visit_list": make.listing(REASONS),
        "other_rsn_list": make.pick(*NOTES, null=0.6),
        "adt_arrival_time": make.pick(make.near(time), null=0.4),
        "hosp_admsn_time": make.pick(make.near(time), null=0.4),
        "inp_adm_date": make.pick(make.near(time), null=0.7),
        "op_adm_date": make.pick(time, null=0.8),
        "emer_adm_date": make.pick(make.near(time), null=0.5),
        "hosp_disch_time": make.choice([make.near(time), make.later(time, null=0.3)]),
        "tot_chgs": make.pick(
            "0.00", "-12.50", "100.01", "733.19", "9999999999999999.99"
        ),
        "product_type_nm": make.label(*products, "self-pay", "Self"),
        "payor_name": make.label("county jail", "inmate fund", "a", "b", "c"),
    } | {
        f"{role}_prov_id": make.pick(*PROVIDER_IDS, "", "E99")
        for role in ("visit", "pcp", "admission", "bill_attend")
    }


def _make_diagnosis(make: _RandomDataGenerator, time: datetime) -> dict:
    return {
        "contact_date": make.pick(time),
        "current_icd10_list": make.listing(CODES),
        "dx_name": make.pick(*DESCRIPTIONS, null=0.2),
    }


def _make_medication_order(make: _RandomDataGenerator, time: datetime) -> dict:
    return {
        "order_inst": make.pick(make.near(time)),
        "start_date": make.pick(time, time, make.time(), null=0.2),
        "end_date": make.choice(
            [make.later(time, null=0.3)] * 9 + [datetime(2099, 12, 31)]
        ),
        "discon_time": make.later(time, null=0.4),
        "order_status_nm": make.label("Sent", "Sent", "Sent", "Canceled"),
        "atc_code": make.label("N07BC01", "N07BC51", "V03AB15", "N02"),
    }


def _make_flowsheet_score(make: _RandomDataGenerator, time: datetime) -> dict:
    scores = [str(value) for value in range(0, 16)]
    return {
        "recorded_time": make.pick(make.near(make.near(time))),
        "flo_meas_id": make.pick(907040, 907040, 907040, 398011, 25822, 7),
        "flo_meas_name": make.label("total"),
        "adt_department_name": make.label("unit"),
        "meas_value": make.label(
            *scores, "07", "99", "999", "-1", "8.5", "１２", "12\n", "\t3", ""
        ),
    }


def _make_mrn(make: _RandomDataGenerator) -> int:
    return make.choice([*range(70), -4, 1234567, 12345678])


def _make_patient(make: _RandomDataGenerator) -> dict:
    return {
        "pat_id": make.pick(*PATIENT_IDS, "P0"),
        "pat_mrn_id": _make_mrn(make),
        "birth_date": make.pick(
            datetime(1850, 12, 31, 23), datetime(1980, 1, 1), make.time()
        ),
        "pat_sex": make.label("Female", "Male", ""),
        "ethnic_group_nm": make.label(
            "Hispanic, Latino or Spanish ethnicity", "No", "No"
        ),
        "patient_race": make.listing(["black", "asian", "Asian", "caucasian", "other"]),
        "language_nm": make.label(
            "English", "Spanish", "Deaf (none ASL)", "Unknown", "French"
        ),
        "marital_status_nm": make.label(
            "Single", "Widowed", "Windowed", "Married", "Other"
        ),
        "loaded_at": make.choice(DELIVERY_DAYS),
    }


def _make_bridge_contact(make: _RandomDataGenerator, time: datetime) -> dict:
    return {
        "pat_id": make.pick(*PATIENT_IDS, "P0"),
        "enroll_status_name": make.label(*vocabulary.BRIDGE_STATUSES, ""),
        "enroll_start_dt": make.pick(time),
        "enroll_end_dt": make.later(time, null=0.5),
        "loaded_at": date(2024, 5, 31),
    }


def _make_snapshots(make: _RandomDataGenerator) -> list[dict]:
    rows = []
    for patient_id in [*PATIENT_IDS, None]:
        states = [
            _make_bridge_contact(make, make.choice(ANCHOR_TIMESTAMPS[:2]))
            for _ in range(2)
        ]
        for load_date in DELIVERY_DAYS:
            snapshot_states = make.choices(
                [states[0]] * 4 + [states[1], {}], k=make.choice([0, 1, 1, 1, 2])
            )
            rows += [
                state | {"pat_id": patient_id, "loaded_at": load_date}
                for state in snapshot_states
            ]
    return [*rows, {"loaded_at": date(2022, 2, 2)}]


def _make_death_record(make: _RandomDataGenerator) -> dict:
    death_date = make.time()
    return {
        "pat_mrn_id": _make_mrn(make),
        "ndi_year_death_full": make.pick(
            *[str(death_date.year)] * 12, "21", "NULL", null=0.02
        ),
        "ndi_month_death": make.pick(
            *[str(death_date.month), f"{death_date:%m}"] * 6, "13", "2", null=0.02
        ),
        "ndi_day_death": make.pick(
            *[str(death_date.day)] * 12, "30", " 5", "N/A", null=0.02
        ),
        "ndi_exact_match": make.pick(
            "*", "* ", "**", '"', "a\tb", "\\", "#", *MISSING_MARKERS
        ),
        "ndi_prob_score": make.pick(-3, 40, 41, null=0.3),
        "ndi_status_code": make.pick(0, 1, 1, 2),
    }


def _make_clinic_visit(make: _RandomDataGenerator) -> dict:
    dates = [
        "2020-01-05 00:00:00",
        "2023/1/5 0:00",
        "2024-2-29",
        "2023-2-29",
        " 2020-01-05",
    ]
    dates += [
        "1/5/2020",
        "2020",
        "2020-01-05T00",
        "2020-01-05\n",
        "20200-1-1",
        "2011-1-1",
    ]
    clinics = [
        "MAGNOLIA",
        "MAGNOLIA ",
        'THE "ANNEX"',
        "A\tB",
        "A\nB",
        "CLÍNICA",
        "NA",
        " ",
    ]
    clinics += ["A\r", "A\r\nB"]
    return {
        "pat_id": make.patient(),
        "pat_enc_csn_id": make.randint(-2, 200),
        "contact_date": make.pick(*dates, *MISSING_MARKERS),
        "department_name": make.pick(*clinics),
    } | {flag: make.pick(0, 0, 1, 2) for flag in vocabulary.RACE_FLAGS}


def _make_visit_file(make: _RandomDataGenerator, file_index: int) -> list[dict]:
    columns = [name.upper() for name in SCHEMAS["clinic_visits"].names] + [
        "EXTRA",
        "PAT_ID",
    ]
    columns = make.sample(columns, len(columns) - (file_index % 4 == 1))
    integers = ["0", "1", "-7", "007", "9" * 18] * 12 + [
        "9" * 19,
        "1.0",
        " 1",
        "+1",
        "１",
        *MISSING_MARKERS,
    ]
    texts = ["x", ' "x" ', "a\rb", *MISSING_MARKERS]
    lines = ["\t".join(columns)]
    for _ in range(25):
        fields = [
            make.choice(integers if name.endswith(("FLAG", "CSN_ID")) else texts)
            for name in columns
        ]
        lines.append(
            "\t".join(make.choice([fields] * 9 + [fields[1:], [*fields, ""], []]))
        )
    return [
        {
            "file_name": f"visits_{file_index}.txt",
            "line_no": line_no,
            "line_text": line + make.choice(["", "", "\r"] + ["\r\r"] * (line_no > 20)),
        }
        for line_no, line in enumerate(lines, start=1 + (file_index == 2))
    ]
