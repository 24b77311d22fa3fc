"""A complete test dataset of edge cases. All rows, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.datasets import SCHEMAS
from tests.support import make_tar_gz, encode_upload_body, make_tar

NOON = datetime(2024, 3, 15, 12, 0, 0, 999_999, timezone.utc)
YEAR_END = datetime(2024, 12, 31, 23, 59, 59, 500_000, timezone.utc)
NAN, INFINITY = float("nan"), float("inf")
PLAIN = "text/plain"
ARCHIVE = "application/x-gzip"

ARCHIVE_MEMBERS = [
    ("x/", None),
    ("x/b.txt", b"the cat\n"),
    ("x/._b.txt", b"\x00\x05"),
    ("link", None),
    ("y/b.txt", b"hello happy"),
    ("y/b.txt", b"the cat\n"),
    ("empty", b""),
    ("d" * 120 + "/Café.v2.txt", b"upon\xe2\x80a\xff\xf0mat"),
]

TEXTS = [
    "The cat's happy,\nupon a mat.\n",
    "'Tis 'hello' merrily upon o' 'n' ''tis tis'' ' '' 's 's's cat's's it'sy",
    "cat\r\n\r\nsat\rmat\tsun-set",
    "the NNN cat 'nnn' nnn' 'nnn ''nnn nnnn nnn's",
    "\ufeffcafé don’t İstanbul \u212aat ΟΔΟΣ 🌿the",
    "hmm",
    "hmm\nhmm hmm",
    "\n\n",
    "1234 !!",
    "",
    None,
    "the blorp snarf\nthe 'blorp' zzyzx understand",
    "upon upon upon upon upon\nupon upon upon upon upon a\nhappy happy cat\nhappy happy\nmerrily merrily cat",
    "a upon a upon a\nmerrily merrily",
    "the happy cat sat upon a blorp\n" * 1500,
]

PAGES = [
    "<!DOCTYPE html><HTML><HEAD><title>no</title></HEAD><BODY><H1>The Cat</H1><P>sat<BR/>upon\r\n a<br >mat",
    '<p>hap<em>py</em><!-- <p>no <script> --> cat<script>if (1 < 2) show("</p><!--");</script> sat</p>',
    "<nav>no<nav>no</nav>no</nav><header>hello</header><footer>no</footer><pre>the</pre> <param>sun",
    "<p title=\"a > b\" class='<!--'>1 < 2 &amp;amp; &lt;p&gt; &#39;tis &#x2019;&eacute;&nbsp; &nbsp;x &bogus;</p>",
    "<head><title>no</title><body><li>one<li>&nbsp;<li>two</li><style>p > q {}</style><!-- never closed <p>no",
    "<p> </p>",
    "",
    None,
]

FEED = [
    '{"name": "a.txt", "text": " caf\\u00e9\\n\\ud83c\\udf3f \\"x\\" "}',
    ' {"text": "", "meta": {"name": 1}, "name": ""}\r\n',
    '{"name": "a", "text": "b"} {"name": "c", "text": "d"}',
    '{"name": "a", "text": "b"},{"name": "c"}',
    '{"name": "a", "text": "b"}]}',
    '{"name": "a", "text": "b",}',
    "{'name': 'a', 'text': 'b'}",
    '{"name": "a", "text": "b", "n": NaN}',
    '{"name": "a", "text": "raw\ttab"}',
    '{"name": "a", "text": "b", "other": "bad \\x escape"}',
    '{"name": "a", "text": "cut',
    '[{"name": "a", "text": "b"}]',
    '{"name": "a", "text": 12}',
    '{"name": "12", "text": ["b"]}',
    '{"name": null, "text": "b"}',
    '{"Name": "a", "text": "b"}',
    "{}",
    "null",
    '"text"',
    " \t\r\n",
    "",
    None,
]

SILVER = [
    ("the cat nnn", "019"),
    ("hmm", ""),
    ("", "1"),
    ("The  cat, nnn nnn ", "1.01001E+40"),
    ("cat\n", "911111"),
    ("upon blorp 'tis tis zzyzx", "0100219101"),
    ("a", "01" * 100),
    ("a", "100" * 67),
    ("nnn nnn", "99"),
    (" ".join(["upon"] * 20_000), "01" * 20_000),
]

RATES = [
    (0.1, 0.1, 0.1, 0.2, 0.3),
    (0.1, 0.1, 0.1, 0.2, 0.3),
    (0.1, 0.1, 0.1, 0.201, 0.301),
    (0.1, 0.1, 0.1, 0.204, 0.301),
    (0.1, 0.1, 0.1, 0.2070001, 0.301),
    *[(0.0, 0.0, 0.0, 0.0, 0.0)] * 8,
    (0.5, 0.0, 0.02, 0.0, 0.01),
    (0.02, 0.3, 0.3, 0.33, 0.32),
    (0.05, 0.01, 0.0, 0.45, 0.5),
    (0.07, 0.11, 0.13, 0.27, 0.23),
    (NAN, NAN, NAN, NAN, NAN),
    (0.1, None, 0.1, 0.1, 0.1),
    (None, None, None, None, None),
    (0.1, 0.1, 0.1, 0.1, INFINITY),
]

BATCHES = [
    "20240315093000",
    "20240315093001",
    "20220601000000",
    "20240315093000",
    "",
    "rush/job=1",
]
TITLES = ["untitled", "", "Untitled", "0042", ' a,"b"\\ \r\n', "untitled"]
GENRES = [
    "poetry",
    "fiction",
    "nonfiction",
    None,
    "fiction",
    "",
    "nonfiction",
    "007",
    "a/b=c%20 ",
]


def _make_upload_rows() -> list[tuple]:
    archive = make_tar_gz(ARCHIVE_MEMBERS)
    uploads = [
        ("a.txt", PLAIN, encode_upload_body(b"the cat sat")),
        ("dir/b.txt", PLAIN, " aGVs\r\nbG8=\t"),
        ("dir/", PLAIN, encode_upload_body(b"mat")),
        ("dir/._a.txt", PLAIN, encode_upload_body(b"sun")),
        ("empty.txt", PLAIN, ""),
        ("._books.tar.gz", ARCHIVE, encode_upload_body(archive)),
        ("cut.tar.gz", ARCHIVE, encode_upload_body(archive[:-6])),
        (
            "cut-inside.tar.gz",
            ARCHIVE,
            encode_upload_body(gzip.compress(make_tar(ARCHIVE_MEMBERS)[:1030])),
        ),
        ("none.tar.gz", ARCHIVE, encode_upload_body(make_tar_gz([("x/", None)]))),
        ("no-tar.gz", ARCHIVE, encode_upload_body(gzip.compress(b"the cat" * 200))),
        ("no-gzip.tar", ARCHIVE, encode_upload_body(make_tar(ARCHIVE_MEMBERS))),
        ("nothing.tar.gz", ARCHIVE, ""),
        (None, None, None),
        ("", PLAIN, "YQ=="),
        *[
            ("body.txt", "image/png", body)
            for body in (None, "YQ", "YQ=", "Y===", "YQ==YQ==", "Y_-a", "YQ==\f")
        ],
        *[
            ("type.txt", content_type, "YQ==")
            for content_type in (None, "Text/Plain", "text/plain; charset=utf-8")
        ],
    ]
    rows = [
        (i, *upload, NOON if i < 12 else YEAR_END) for i, upload in enumerate(uploads)
    ]
    return rows + rows[::5]


def _cycle_value(values: list, i: int):
    return values[i % len(values)]


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[:4] + rows[:1]


ROWS_BY_TABLE = {
    "uploads": _make_upload_rows(),
    "bronze_texts": _with_duplicates(
        [
            (
                i,
                _cycle_value(BATCHES, i),
                f"store://b/{i}/{_cycle_value(['a.v2.txt', '.txt', 'b%20c'], i)}",
                text,
                stored_at,
            )
            for i, (text, stored_at) in enumerate(
                zip(TEXTS, [NOON, YEAR_END] * len(TEXTS))
            )
        ]
        + [(-1, "20250101000000", "alone", None, NOON)]
    ),
    "stress_dictionary": [
        *[(word, "0") for word in ("the", "a", "tis", "o", "n", "cat", "")],
        *[
            (word, "1")
            for word in (
                "cat",
                "cat",
                "sat",
                "mat",
                "sun",
                "set",
                "'tis",
                "o'",
                "THE",
                "the ",
                None,
            )
        ],
        *[
            ("upon", "01"),
            ("hello", "01"),
            ("happy", "10"),
            ("merrily", "100"),
            ("understand", "201"),
        ],
        *[
            ("'n'", "2"),
            ("'tis", "2"),
            ("hmm", ""),
            ("hmm", "1"),
            ("nnn", "1"),
            ("cat", None),
            ("snarf", None),
        ],
        ("warning: slow", " retrying"),
    ],
    "pronunciations": [
        ("HELLO", ["HH", "AH0", "L", "OW1"]),
        ("HELLO(1)", ["HH", "EH1", "L", "OW0"]),
        ("CAT(10)", ["K", "AE0", "T"]),
        ("CAT(2)", ["K", "AE1", None, "T"]),
        ("BLORP", ["B", "L", "AO1", "R", "P"]),
        ("blorp", ["B", "L", "AO0", "R", "P"]),
        ("SNARF", ["S", "N", "AA1", "R", "F"]),
        ("SHH ", [None]),
        ("(1)", ["AH0"]),
        ("NONE", None),
        ("EMPTY", []),
    ],
    "predictor_lines": list(
        enumerate(
            [
                "blorp,10",
                "blorp,01",
                "snarf,",
                "cat,2",
                "'blorp',2",
                "nnn,1",
                "ZZYZX,10",
                "zzyzx,1\r",
                "zzyzx,1\n",
            ]
            + [
                "zzyzx, 1",
                "zzyzx,1,0.9",
                "zzyzx,9",
                ",1",
                ",",
                "Loading weights.",
                "\t",
                "  ",
                "",
                None,
            ]
        )
    ),
    "silver_texts": _with_duplicates(
        [
            (
                100 + i,
                _cycle_value(BATCHES, i),
                f"s://b/{_cycle_value(TITLES, i + 1)}.txt",
                *row,
            )
            for i, row in enumerate(SILVER)
        ]
        + [(120, "20230101000000", "new.title", "cat", "0")]
    ),
    "gold_profiles": _with_duplicates(
        [
            (200 + i, _cycle_value(BATCHES, i // 2), _cycle_value(TITLES, i), *rates)
            for i, rates in enumerate(RATES)
        ]
    ),
    "genre_labels": [
        (i, _cycle_value(GENRES, i)) for i in [*range(100, 109), *range(201, 222), 999]
    ],
    "online_works": [
        (i, f"https://works.example/{i % 7}", page)
        for i, page in enumerate([*PAGES, PAGES[0]])
    ],
    "json_feed": list(enumerate(FEED)),
    "documents": [
        (i, _cycle_value(["web", None, "", " a,b "], i), text)
        for i, text in enumerate(
            [
                *TEXTS,
                '"',
                '""',
                'a\\"b,\\',
                "007",
                "\r",
                "\ufeff",
                " x \r\n",
                "#a\x00b",
                "null",
            ]
        )
    ],
}


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table's rows to a Parquet file and return the output directory."""
    schemas = {**SCHEMAS, "stress_dictionary": "word STRING, stress STRING"}
    for name, rows in rows_by_table.items():
        schema = to_arrow_schema(StructType.fromDDL(schemas[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
