"""Complete data directories of edge-case rows. All data is synthetic, and much of it is
intentionally malformed."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from paylens.domain import PROFILE_FIELDS, SKILLS
from paylens.operators.categories import RuleSet
from paylens.sources.csv_files import SALARY_CSV

HEADER = ",".join(SALARY_CSV.header)

TEXT = pa.string()
NUMBER = pa.float64()
ID = pa.int64()
TEXTS = pa.list_(pa.string())
TIME = pa.timestamp("us", "UTC")
FIELDS = {
    "job_title": TEXT,
    "experience_years": NUMBER,
    "education_level": TEXT,
    "location": TEXT,
}
REPORT = FIELDS | {"skills": TEXT, "salary_inr": NUMBER}
FORM = FIELDS | {"skills": TEXTS}
SPLITS = pa.list_(pa.struct({"feature": TEXT, "threshold": NUMBER}))
OPTIONS = [
    "feature_columns",
    "all_skills",
    "job_titles",
    "locations",
    "education_levels",
]
COLUMNS = {
    "salary_raw": {"row_id": ID} | REPORT,
    "salary_csv_lines": {"line_id": ID, "file_id": ID, "line_text": TEXT},
    "salary_submissions": (
        {"submission_id": ID, "row_id": ID, "submitted_at": TIME, "received_at": TIME}
        | REPORT
    ),
    "profiles": {"profile_id": ID} | FORM,
    "profile_requests": (
        {"request_id": ID, "profile_id": ID, "requested_at": TIME, "received_at": TIME}
        | FORM
    ),
    "category_rules": {
        "rule_id": ID,
        "column_name": TEXT,
        "needle": TEXT,
        "class_name": TEXT,
    },
    "model_metadata": (
        {"model_id": ID, "model_name": TEXT}
        | dict.fromkeys(["intercept", "median_exp", "mae", "r2"], NUMBER)
        | dict.fromkeys(OPTIONS, TEXTS)
    ),
    "model_trees": {
        "tree_id": ID,
        "model_id": ID,
        "round_no": pa.int32(),
        "splits": SPLITS,
        "leaves": pa.list_(NUMBER),
    },
}

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
SPECIAL_CHARS_TITLE = "O'Brien's \\ ${env:HOME} `Guru` = 🚀"

TITLES = [
    None,
    "",
    "nan",
    " AI ENGINEER ",
    "HTML Engineer",
    "NLP Data Scientist",
    "\tqa",
]
TITLES += [
    "Software Development Engineer",
    "PM, development",
    f"{NBSP}Qa",
    "c++ (r&d)",
    "o'b\\x",
]
DEGREES = [
    None,
    "",
    " ",
    "MSc",
    "M.S.",
    "PhD in Systems",
    "Ph.D",
    "phd",
    "B.Tech",
    "mxtech",
]
CITIES = [
    None,
    None,
    "",
    "Pune",
    "pune",
    "Pune ",
    "Noida, Delhi NCR",
    "Bombay",
    "मुंबई",
    "MUMBAI",
]
SKILL_TEXTS = [
    None,
    "",
    ",",
    "Go, go,,Go",
    "JavaScript, Django, NoSQL",
    "ＡＷＳ; 🚀",
    "c++,C++ ,",
]
SKILL_TEXTS += [
    f"{EM_SPACE}SQL{NBSP},\tSystem  Design",
    "Java, JavaScript",
    "Spark, " * 500,
]
YEARS = [
    None,
    nan,
    inf,
    -inf,
    -1.5,
    -0.0,
    0.0,
    0.5,
    3.0,
    3.0,
    3.25,
    4.5,
    20.0,
    20.5,
    99.0,
]
SALARIES = [
    None,
    nan,
    inf,
    -inf,
    -250_000.0,
    0.0,
    12.5,
    500_000.0,
    500_000.0,
    2_750_000.0,
]

CSV_LINES = [
    HEADER,
    HEADER.lower(),
    '"' + HEADER.replace(",", '","') + '"',
    "",
    " ",
    ",,,,,",
    ",,,,,,",
    "short",
    '""',
    'QA,1,PhD,Pune,"x, ""y"", z",100',
    '"NA","2.5","None"," NA ","back\\slash\\","1e6"',
    "# no comment, .5 ,\tB.E.\t,मुंबई,'quoted',+5.",
    'nul,3,"in\0side",cr\rinside,,700000',
    'QA,1,PhD,Pune,"unclosed,100',
    'QA,1,Ph"D,Pune,Go,100',
    '"QA" ,1,PhD,Pune,Go,100',
    'QA,x,PhD,Pune,Go,y,"broken',
    "QA,x,PhD,Pune,Go,y,extra",
    "QA,5 yrs,PhD,Pune,Go,much",
    *[
        f"QA,1,PhD,Pune,Go,{pay}"
        for pay in ["1e999", "inf", "0x10", "5d", "१२", "\t5", " ", "1_0"]
    ],
]

START = datetime(2025, 3, 3, 23, tzinfo=UTC)


def report(chance):
    pay = (
        chance.choice(SALARIES)
        if chance.random() < 0.4
        else chance.randrange(3, 15) * 50_000.0
    )
    return (*map(chance.choice, [TITLES, YEARS, DEGREES, CITIES, SKILL_TEXTS]), pay)


def form(chance):
    skills = [None, [], ["Go", "Go"], ["Rust", *SKILLS], chance.sample(SKILLS, 4)]
    valid = [
        [None, "QA Engineer", SPECIAL_CHARS_TITLE],
        [None, nan, 0.0, 3.0, 4.5, 20.0],
        [None, "PhD"],
        [None, "Pune"],
        skills,
    ]
    invalid = [
        ["", "qa engineer"],
        YEARS,
        ["PhD "],
        ["Goa"],
        [[None], ["go"], ["Go", "COBOL"]],
    ]
    choices = [
        bad if chance.random() < 0.1 else good for good, bad in zip(valid, invalid)
    ]
    return tuple(map(chance.choice, choices))


def feed(chance, count, keys, make_payload):
    """Generate messages with tied timestamps, late arrivals, a hot key and duplicate deliveries."""
    messages = []
    for message_id in range(count):
        sent_at = START + timedelta(minutes=30 * chance.randrange(-3, 60))
        received_at = sent_at + timedelta(hours=chance.choice([0, 0, 0, -1, 300]))
        key = keys[0] if chance.random() < 0.3 else chance.choice(keys)
        messages.append((message_id, key, sent_at, received_at, *make_payload(chance)))
    messages += chance.sample(messages, count // 5)
    chance.shuffle(messages)
    return messages


def _build_config_tables():
    rng = random.Random(7)
    standard_rules = RuleSet.standard().rules
    rules = [
        (10 * r.rule_id, r.column_name, r.needle, r.class_name) for r in standard_rules
    ]
    rules += [
        (-5, "job_title", "o'b\\", SPECIAL_CHARS_TITLE),
        (7, "job_title", "c++ (", "C++ Engineer"),
    ]
    rules += [(999, "job_title", "qa", "Tester"), (998, "location", "मुंबई", "Mumbai")]
    options = (
        [*PROFILE_FIELDS, *SKILLS],
        ["Rust", *reversed(SKILLS)],
        ["Data Scientist", "QA Engineer", SPECIAL_CHARS_TITLE],
        ["Bangalore", "Pune"],
        ["Bachelor's", "PhD"],
    )
    features = ["experience_years"] * 3 + [
        f"job_title={SPECIAL_CHARS_TITLE}",
        "job_title=QA Engineer",
    ]
    features += [
        "location=Pune",
        "location=Mumbai",
        "education_level=PhD",
        "salary_inr",
    ]
    features += [
        f"skill={skill}" for skill in ["Rust", "Go", "Java", "C++", "SQL", "Spark"]
    ]
    trees = []
    for model_id, round_nos in [(9, range(0, 40, 2)), (4, range(5)), (77, range(2))]:
        for round_no in round_nos:
            sampled = rng.sample(features, rng.randrange(5))
            splits = [
                (name, rng.choice([0.5, 0.5, 0.5, 0.0, -1.0, 3.0])) for name in sampled
            ]
            leaves = [rng.randrange(-40, 41) * 1_000.0 for _ in range(2 ** len(splits))]
            trees.append((len(trees), model_id, round_no, splits, leaves))
    return {
        "category_rules": rules,
        "model_metadata": [
            (9, "Deployed", 400_000.5, 3.0, 412_500.0, 0.81205, *options),
            (2, "No trees", 500_000.0, 3.0, 0.0, -0.00004, *options),
            (4, "Earlier", 350_000.0, 3.0, 1_234.565, 0.5, *options),
        ],
        "model_trees": trees[::-1],
    }


def awkward():
    """Build tables with nulls, non-finite numbers, ties, hot keys and unusual rules and models."""
    rng = random.Random(1)
    lines = [(file_id, line) for file_id in (-3, 5) for line in CSV_LINES * 2]
    lines += [(6, " 1 ,+2,9223372036854775807,9223372036854775808,,-0"), (7, HEADER)]
    return _build_config_tables() | {
        "salary_raw": [(row_id, *report(rng)) for row_id in range(390, -10, -1)],
        "salary_csv_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "salary_submissions": feed(rng, 300, range(300, 500), report),
        "profiles": [(profile_id, *form(rng)) for profile_id in range(150)],
        "profile_requests": feed(rng, 200, [100, None, *range(120, 180)], form),
    }


def bare():
    """Build tables with a constant salary and all-null features, so nothing can be imputed."""
    nulls = (None,) * 5
    return _build_config_tables() | {
        "salary_raw": [(row_id, *nulls, 500_000.0) for row_id in range(3)],
        "salary_csv_lines": [(1, 1, ",,,,,500000")],
        "salary_submissions": [(1, 0, START, START, *nulls, None)],
        "profiles": [(1, *nulls)],
        "profile_requests": [(1, None, START, START, "unknown", *nulls[1:])],
    }


def empty():
    """Build the rule and model tables, leaving all data tables empty."""
    return dict.fromkeys(COLUMNS, ()) | _build_config_tables()


def write_table(path, name, rows):
    records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[name])), path)


def write(data_dir, tables):
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
