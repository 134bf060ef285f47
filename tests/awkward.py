"""Generate small synthetic tables covering the edge cases their schemas allow.

Values are sampled from short lists so that ties, duplicates, nulls and near matches are common. A
few hot keys are frequent enough to trigger salting.
"""

import gzip
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from molharbor.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

LAYERS = [
    "",
    "",
    "/t1-",
    "/t1+/m0",
    "/b2-",
    "/b2+/t1-",
    "/t1-/b2-",
    "/i1+1",
    "/t1-/i1+1",
    " ",
]
INCHIS = [f"InChI=1S/C{n}{layer}" for n in range(25) for layer in LAYERS]
INCHIS += [
    None,
    "",
    "/t1",
    "inchi=1s/c1",
    "NA",
    "InChI=1S/Cé",
    "InChI=1S/C\U0001d11e",
] * 4
INCHIS += [
    "1S/C2",
    "\u00a0InChI=1S/C3\t",
    "InChI=",
    "InChI=1S/C4/q+1",
    "InChI=1S/C5/p-1/t1",
] * 2
KEYS = [f"{letter * 14}-{'B' * 10}-N" for letter in "ABCDEFGHIJKLMNOP"]
KEYS += [None, "", "short", KEYS[0] + " ", KEYS[0].lower(), "\U0001d11e" * 27]
SMILES = [
    None,
    "",
    "C",
    "C ",
    "C/C=C\\C",
    "C#N",
    '"C"',
    'C\t"N',
    "NA",
    "￮",
    "\U0001d11e",
]
PATENTS = [None, "", "XA-1", "XA-2", "xa-2"]
SETS = [None, "", "leads", "Leads", "échantillons", "￮", "\U0001d11e"]
TIMES = [
    None,
    *(datetime(year, 1, 1, 2, tzinfo=timezone.utc) for year in (1969, 2013, 2019)),
]
IDS = [None, None, 0, -5, 2**40, 2**63 - 1, *range(1, 300)]

DAYS = [
    date(2018, 12, 30) + timedelta(days)
    for days in (0, 1, 2, 4, 26, 27, 28, 40, 41, 74, 75)
]
DAILY_FILE_NAMES = [
    "a.chemicals.tsv.gz",
    "B.chemicals.tsv.gz",
    "c_supp.chemicals.tsv.gz",
    "d [1]+%20é.chemicals.tsv.gz",
    "_e.chemicals.tsv.gz",
    "f.chemicals.tsv.gz.tmp",
    "g.CHEMICALS.tsv.gz",
    "old/h.chemicals.tsv.gz",
]
ARCHIVE_DIRS = (
    "1949 1950_1969 1970 2009 2012 2012_2013 2013 2013_ 2013_b 2018_h2 2019 20130 misc"
)
ARCHIVE_FILE_NAMES = [
    "2.tsv.gz",
    "10.tsv.gz",
    "supp.tsv.gz",
    "x:y.tsv.gz",
    "plain.tsv",
    "old/1.tsv.gz",
]
INVALID_PATHS = [
    "readme",
    "frontfile/2019/02/30/a.chemicals.tsv.gz",
    "frontfile/2019/1/26/a.chemicals.tsv.gz",
    "frontfile/incoming/a.chemicals.tsv.gz",
    "frontfile/2019/02/20/old/a.chemicals.tsv.gz",
    "backfile/1997/about.txt",
]
HEADERS = [
    ["Compound ID", "SMILES", "Standard InChi", "Standard InChiKey"],
    ["Standard InChiKey", "Names", "Standard InChi", "SMILES", "Compound ID", "SMILES"],
    ["Compound ID", "SMILES", "Standard InChi", "Standard InChiKey", "odd\t|name", ""],
    ["Compound ID", "Smiles", "Standard InChi|Standard InChiKey"],
    [""],
]
ID_TEXTS = [
    "7",
    "8",
    "0009",
    " 12 ",
    "1" * 18,
    "",
    " ",
    "X1",
    "1.0",
    "-3",
    "1" * 19,
    "٣",
]
HOT_KEY_ROWS = 2500


def generate_tables(seed):
    """Return the rows for each table as tuples in schema order."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_structure(chem_id):
        return chem_id, choice(SMILES), choice(INCHIS), choice(KEYS)

    def generate_feed_rows(paths):
        row_counts = {path: choice([0, 1, 8, 25]) for path in paths} | {
            paths[0]: HOT_KEY_ROWS
        }
        return [
            (
                path,
                line_no,
                *generate_structure(choice(IDS) if num_rows < HOT_KEY_ROWS else 1),
                choice(PATENTS),
            )
            for path, num_rows in row_counts.items()
            for line_no in rng.sample(range(-70, 70_000), num_rows)
        ]

    daily_paths = [
        f"frontfile/{d:%Y/%m/%d}/{name}"
        for d in DAYS
        for name in rng.sample(DAILY_FILE_NAMES, 5)
    ]
    archive_paths = [
        f"backfile/{folder}/{name}"
        for folder in ARCHIVE_DIRS.split()
        for name in rng.sample(ARCHIVE_FILE_NAMES, 3)
    ]
    lines_by_path = {
        f"in/{n} é.tsv": _generate_file_lines(rng, n % 7 * 6 if n else HOT_KEY_ROWS)
        for n in range(25)
    }
    compounds = [
        (choice(IDS[:150]), choice(INCHIS), choice(SETS), choice(TIMES))
        for _ in range(300)
    ]
    compounds += [
        (-100 - n, inchi, choice(SETS), choice(TIMES)) for n, inchi in enumerate(INCHIS)
    ]
    compounds += [
        (1000 + n, "InChI=1S/hot/t1", choice(SETS), None) for n in range(HOT_KEY_ROWS)
    ]
    compounds += [(999, choice(INCHIS[:3]), "leads", None) for _ in range(HOT_KEY_ROWS)]
    structures = [generate_structure(chem_id) for chem_id in rng.sample(IDS[2:], 170)]
    structures += [(5000 + n, "C", "InChI=1S/hot", KEYS[0]) for n in range(2)]
    return {
        "feed_files": _generate_listing(rng, daily_paths, archive_paths),
        "daily_rows": generate_feed_rows(
            [
                *daily_paths,
                *INVALID_PATHS[:-1],
                "frontfile/2019/01/26/z.chemicals.tsv.gz",
            ]
        ),
        "archive_rows": generate_feed_rows(
            [*archive_paths, "backfile/2013/unlisted.tsv.gz"]
        ),
        "structures": structures,
        "unkeyed_structures": [
            (position, *generate_structure(choice([1, 1, 1, choice(IDS)])))
            for position in rng.sample(range(-100, 10**6), HOT_KEY_ROWS + 900)
        ],
        "house_compounds": compounds + compounds[:40],
        "raw_lines": [
            (path, 3 * n - 4, line)
            for path, lines in lines_by_path.items()
            for n, line in enumerate(lines)
        ],
        "gzip_files": [
            (path + choice([".gz", ""]), _generate_gzip_bytes(rng, lines))
            for path, lines in lines_by_path.items()
        ],
        "backlog_lines": list(enumerate(_backlog(rng), start=-2)),
        "load_requests": [
            _generate_request(rng, request_id)
            for request_id in rng.sample(range(-50, 50), 40)
        ],
        "charged_compounds": [
            (
                choice(IDS),
                f"InChI=1S/C{n % 30}{choice(['/p+1', '/q-1', ''])}{choice(LAYERS)}",
            )
            for n in range(200)
        ],
        "patent_dates": [
            (n, choice([*PATENTS, " XA-1"]), choice([None, date(2012, 5, 5), *DAYS]))
            for n in range(9)
        ],
    }


def write_tables(data_dir, rows_by_table):
    """Write every table to ``data_dir``. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def write_rows(path, table_name, rows):
    """Write rows to a single Parquet file using the named table's schema."""
    fields = dict(field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {name: ARROW_TYPES[type_name] for name, type_name in fields.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema), path
    )


def _generate_listing(rng, daily_paths, archive_paths):
    def generate_arrival_time(day):
        delay = timedelta(
            hours=rng.choice([-30, 0, 1, 2, 3, 4, 5, 6, 23.9, 24, 27 * 24])
        )
        return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + delay

    rows = [
        (path, generate_arrival_time(DAYS[0]), None)
        for path in archive_paths + INVALID_PATHS
    ]
    for day_index, day in enumerate(DAYS):
        day_dir = f"frontfile/{day:%Y/%m/%d}"
        day_files = [path for path in daily_paths if path.startswith(day_dir)]
        rows += [(path, generate_arrival_time(day), None) for path in day_files]
        manifest_entries = [
            *day_files,
            *day_files[:2],
            *rng.sample(daily_paths + INVALID_PATHS, 3),
            f"{day_dir}/z.chemicals.tsv.gz",
        ]
        lines = [path.removeprefix("frontfile") for path in manifest_entries]
        lines += ["", lines[0][1:], f"/{lines[1]}", f"/../frontfile{lines[2]}"]
        manifest = rng.choice(["\n", "\r\n"]).join(rng.sample(lines, len(lines) - 2))
        if day_index % 4 != 3:
            rows.append(
                (
                    f"{day_dir}/newfiles.txt",
                    generate_arrival_time(day),
                    {1: None, 4: ""}.get(day_index, manifest),
                )
            )
    return rows


def _generate_file_lines(rng, num_rows):
    header = HEADERS[0] if num_rows == HOT_KEY_ROWS else rng.choice(HEADERS)
    values_by_column = {
        "Compound ID": ID_TEXTS,
        "Standard InChi": INCHIS,
        "Standard InChiKey": KEYS,
    }

    def format_line(fields):
        unquoted_mask = [
            rng.random() < 0.8 and not {'"', "\t"} & set(field) for field in fields
        ]
        quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        return "\t".join(
            raw if is_unquoted else quoted
            for raw, quoted, is_unquoted in zip(fields, quoted_fields, unquoted_mask)
        )

    def generate_data_line():
        fields = [
            rng.choice(values_by_column.get(name, SMILES)) or "" for name in header
        ]
        return format_line(
            rng.choice([fields] * 8 + [fields[1:], [*fields, ""], header, []])
        )

    return [format_line(header), *(generate_data_line() for _ in range(num_rows))]


def _generate_gzip_bytes(rng, lines):
    """Gzip the lines, randomly returning a corrupt or missing payload instead."""
    newline = rng.choice(["\n", "\r\n"])
    raw_bytes = (newline.join(lines) + rng.choice(["", newline])).encode()
    compressed = gzip.compress(raw_bytes)
    two_members = gzip.compress(raw_bytes[:41]) + gzip.compress(raw_bytes[41:])
    wrong_checksum = compressed[:-8] + bytes([compressed[-8] ^ 1]) + compressed[-7:]
    corrupt_payloads = [
        None,
        b"",
        raw_bytes,
        compressed[:-3],
        wrong_checksum,
        gzip.compress(raw_bytes + b"\xff"),
    ]
    return rng.choice([compressed, two_members] * 6 + corrupt_payloads)


def _backlog(rng):
    days = [*DAYS, date(2019, 1, 2), date(2019, 1, 5), date(2020, 1, 1)]
    lines = [f"frontfile/{day:%Y/%m/%d}" for day in rng.choices(days, k=10)]
    return [
        *lines,
        "",
        "frontfile/2019/02/30",
        "frontfile/2019/01/06 ",
        "frontfile/2019/01/07\n",
    ]


def _generate_request(rng, request_id):
    choice = rng.choice
    custom_date_parts = (
        choice([None, None, 26, 30]),
        choice([None, 1, 2, 13]),
        choice([None, 2018, 2019, 2019]),
    )
    year_range = choice([None, -5, 1970, 2013, 2**31 - 1]), choice(
        [None, 1970, 2013, 2**31 - 1]
    )
    return (
        request_id,
        choice(DAYS),
        choice([None, True, False]),
        *custom_date_parts,
        *year_range,
    )
